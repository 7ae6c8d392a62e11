"""Tests for table operators against brute-force results, mostly on large-input code paths."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby
from statistics import median_high, median_low

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc_nulls_last, expr, spark_partition_id

from quayside import Table
from quayside.operators import constraints, graphs, joins, merge, ordering, sequences
from quayside.operators.clustering import k_means
from quayside.operators.dimensions import insert_with_surrogate_keys
from quayside.operators.regression import fit_segmented_regression
from quayside.plans.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

START = datetime(2016, 3, 12)


@pytest.fixture
def chance():
    return random.Random(11)


def generate_skewed_key(rng) -> str:
    return rng.choice(["hot", "hot", "warm", f"cold {rng.randrange(30)}"])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_identical_rows_across_partitions(
    spark, at_scale, hot_key
):
    key_expr = f"IF(id % 4 > 0, {hot_key}, id) AS key"
    facts_df = spark.range(16_000, numPartitions=16).selectExpr(key_expr)
    dimension_df = spark.range(0, 8000, 7).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(facts_df, dimension_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)

    rows = joined_df.selectExpr("*", "spark_partition_id()").collect()
    assert_same_rows(
        [row[:2] for row in rows], facts_df.join(dimension_df, "key", "left").collect()
    )
    assert max(Counter(row[2] for row in rows).values()) < 8000


def test_salted_join_splits_hot_key_concentrated_in_one_partition(spark, at_scale):
    facts_df = (
        spark.range(16_000)
        .selectExpr("id", "IF(id % 4 > 0, 7, id) AS key")
        .repartition("key")
    )
    joined_df = joins.lookup_join(facts_df, spark.range(8).toDF("key"), ["key"])
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 8000
    )


def test_bloom_filter_prunes_history_before_shuffle(spark, at_scale):
    history_df = spark.range(500_000)
    batch_df = spark.range(490_000, 510_000)
    candidates_df = merge.apply_bloom_filter(history_df, batch_df, ["id"])
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n *:- Range \(0, 500000",
        get_physical_plan(candidates_df),
    )
    assert 10_000 <= candidates_df.count() < 10_100
    assert collect_sorted_rows(
        merge.find_new_rows(batch_df, candidates_df, ["id"]), "min(id)", "count(*)"
    ) == [(500_000, 10_000)]


def test_only_small_dimensions_are_broadcast(spark):
    facts_df = spark.range(10**6)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts_df, spark.range(10), ["id"])
    )
    assert not joins.fits_broadcast(spark.range(10**9))
    assert not joins.fits_broadcast(facts_df.selectExpr("explode(sequence(1, 5))"))
    assert joins.fits_broadcast(
        materialize(spark.range(10**7).groupBy(expr("id % 9 k")).count())
    )


def test_prefix_lookup_returns_longest_match(spark, at_scale):
    codes_df = create_df(
        spark, "code string", zip(["abcdef", "abcxyz", "abx", "abc", "ax", None])
    )
    keys_df = create_df(spark, "key string", zip(["abcd", "abc", "ab", "a"]))
    matched_df = joins.prefix_lookup(codes_df, "code", keys_df, "key", [4, 2])
    assert dict(collect_sorted_rows(matched_df, "code", "member.key")) == {
        "abcdef": "abcd",
        "abcxyz": "ab",
        "abx": "ab",
        "abc": "abc",
        "ax": None,
        None: None,
    }


def test_updates_and_deletes_follow_sql_null_semantics(spark):
    target_df = create_df(spark, "id int, value int", [(1, 10), (2, 20), (3, None)])
    source_df = create_df(spark, "id int, value int", [(1, None), (4, 40)])
    assert collect_sorted_rows(merge.update_matched(target_df, source_df, ["id"])) == [
        (1, None),
        (2, 20),
        (3, None),
    ]
    assert collect_sorted_rows(merge.find_new_rows(source_df, target_df, ["id"])) == [
        (4, 40)
    ]
    assert collect_sorted_rows(merge.delete_where(target_df, "value < 15")) == [
        (2, 20),
        (3, None),
    ]
    assert collect_sorted_rows(
        merge.update_where(target_df, "value > 15", id="0"), "id"
    ) == [(0,), (1,), (3,)]


def test_key_constraint_violations_are_detected_and_raise(spark):
    df = create_df(spark, "id int", zip([1, 1, 2, None]))
    assert collect_sorted_rows(constraints.find_duplicate_keys(df, ["id"])) == [
        (None, 1),
        (1, 2),
    ]
    with pytest.raises(constraints.ConstraintError, match="'missing_key': 2"):
        constraints.require_no_violations(
            constraints.find_orphan_keys(df, {"id": spark.range(2)}), "id"
        )
    with pytest.raises(PySparkException, match="no parent"):
        constraints.enforce_foreign_keys(df, ["id"]).collect()


def test_row_numbers_are_consecutive_across_partitions(spark, at_scale):
    df = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 5) AS kind")
    numbered = ordering.number_rows(df, [desc_nulls_last("kind"), "id"], "n", after=100)
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.kind is None, -(row.kind or 0), row.id)
    )
    assert numbered.total == 5000
    assert numbered.rows.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered.rows, "n", "id") == [
        (n, row.id) for n, row in enumerate(sorted_rows, 101)
    ]


@pytest.mark.parametrize("large", [100, 10_000])
def test_rows_are_numbered_per_key_regardless_of_group_size(spark, at_scale, large):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN -2 ELSE id % 50 END AS key"
    )
    df = spark.range(3000).selectExpr("nullif(id % 11, 4) AS step", key_expr)
    sorted_rows = sorted(
        df.collect(), key=lambda r: (r.key, r.step is not None, r.step or 0)
    )
    expected = [
        (*row, row_number)
        for _, group in groupby(sorted_rows, lambda row: row.key)
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        ordering.number_rows_per_key(df, ["key"], ["step"], "n", large).collect(),
        expected,
    )


def test_identical_rows_of_hot_key_are_numbered_in_parallel(
    spark, at_scale, monkeypatch
):
    slices = []
    original_sorted_slices = ordering.sorted_slices
    monkeypatch.setattr(
        ordering,
        "sorted_slices",
        lambda *args: slices.append(original_sorted_slices(*args)) or slices[-1],
    )
    df = spark.range(8000, numPartitions=8).selectExpr(
        "id DIV 8000 AS key", "id * 0 AS step"
    )
    numbered_df = ordering.number_rows_per_key(df, ["key"], ["step"], "n", large=100)
    assert collect_sorted_rows(numbered_df, "n") == list(zip(range(1, 8001)))
    assert (
        max(size for _, size in slices[0].groupBy("_slice").count().collect()) <= 2000
    )


def test_task_retries_do_not_change_keys_or_duplicate_rows(spark, warehouse, at_scale):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    table = Table(
        "crm", "members", {"id": "bigint", "key": "bigint"}, defaults={"key": "id + 1"}
    )
    flaky_df = spark.range(300, numPartitions=2).mapInArrow(fail_once, "id bigint")
    warehouse.append(table, flaky_df.filter("id < 100"))
    assert insert_with_surrogate_keys(warehouse, table, flaky_df, ["id"], "key") == 200
    assert collect_sorted_rows(warehouse.read(table)) == [
        (n, n + 1) for n in range(300)
    ]


def test_running_weight_is_equal_for_ties(spark, at_scale, chance):
    rows = [
        (chance.choice([None, generate_skewed_key(chance)]), chance.randrange(60))
        for _ in range(600)
    ]
    ranked_df = ordering.with_running_weight(
        create_df(spark, "k string, v int", rows), ["k"], ["v"], "1"
    )
    assert_same_rows(
        ranked_df.collect(),
        [
            (k, v, sum(k == j and w < v for j, w in rows), sum(k == j for j, _ in rows))
            for k, v in rows
        ],
    )


def test_medians_are_exact(spark, at_scale, chance):
    values_by_key = defaultdict(list)
    for _ in range(2000):
        values_by_key[generate_skewed_key(chance)].append(
            chance.choice([5, chance.randrange(1000)])
        )
    counts = [
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in Counter(values).items()
    ]
    histogram_df = create_df(spark, "k string, v int, n int", counts)
    median_bounds_df = ordering.compute_median_bounds(histogram_df, ["k"], "v", "n")
    assert_same_rows(
        median_bounds_df.collect(),
        [
            (key, len(values), median_low(values), median_high(values))
            for key, values in values_by_key.items()
        ],
    )


def test_median_side_is_zero_in_narrow_range_containing_low_and_high_medians(
    spark, chance
):
    rows = [(generate_skewed_key(chance), chance.uniform(1, 9)) for _ in range(2000)]
    rows += [("apart", 0.001), ("apart", 1000.0)]
    sides_df = ordering.with_median_side(
        create_df(spark, "k string, v double", rows), ["k"], "v"
    )
    for _, group in groupby(collect_sorted_rows(sides_df), key=lambda row: row[0]):
        sides = [side for *_, side in group]
        assert sides == sorted(sides)
        assert median_low(sides) == median_high(sides) == 0
        assert sides.count(0) < 30


def test_sessions_span_days_and_count_overlaps_once(spark, at_scale, chance):
    quarter_hour_intervals = []
    for _ in range(500):
        start = chance.randrange(4000)
        length = chance.choice([0, 1, 2, 8] * 9 + [250])
        quarter_hour_intervals.append(
            (generate_skewed_key(chance), start, start + length)
        )

    expected = []
    for key, start, end in sorted(quarter_hour_intervals):
        if (
            not expected
            or expected[-1]["key"] != key
            or start >= expected[-1]["end"] + 8
        ):
            expected.append(
                {"key": key, "start": start, "end": end, "n": 0, "covered": set()}
            )
        current_session = expected[-1]
        current_session.update(
            end=max(current_session["end"], end), n=current_session["n"] + 1
        )
        current_session["covered"].update(range(start, end))

    def to_timestamp(quarter_hours):
        return START + timedelta(minutes=15 * quarter_hours)

    schema = "k string, start_time timestamp_ntz, end_time timestamp_ntz, n int"
    intervals_df = create_df(
        spark,
        schema,
        [
            (key, to_timestamp(a), to_timestamp(b), 1)
            for key, a, b in quarter_hour_intervals
        ],
    )
    assert_same_rows(
        sequences.sessionize(intervals_df, "k", 7200, ["n"], "seconds").collect(),
        [
            (
                session["key"],
                to_timestamp(session["start"]),
                to_timestamp(session["end"]),
                session["n"],
                900 * len(session["covered"]),
            )
            for session in expected
        ],
    )


def test_consecutive_runs_are_merged_across_partitions(spark, at_scale, chance):
    events = [
        (
            generate_skewed_key(chance),
            START + timedelta(hours=n // 300),
            n,
            chance.choice("aaaaab"),
        )
        for n in range(1000)
    ]
    events += [
        ("steady", START, n, "b" if n == 1999 else "a") for n in range(1000, 2000)
    ]

    expected = []
    for key, group in groupby(sorted(events), key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda event: event[3])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, r[0][3], *starts[n : n + 2], len(r))
            for n, r in enumerate(runs)
        ]

    events_df = create_df(spark, "k string, t timestamp_ntz, id int, v string", events)
    assert_same_rows(
        sequences.find_consecutive_runs(events_df, "k", "t", "id", "v").collect(),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs(spark, chance):
    chain = chance.sample(range(64), 64)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(100, 200)),
        (7, 7),
    ]
    component_by_node = brute_force.components(edges)
    assert_same_rows(
        graphs.connected_components(
            create_df(spark, "src int, dst int", edges)
        ).collect(),
        [
            (node, component)
            for node, component in component_by_node.items()
            if node != component
        ],
    )


def test_pagerank_handles_dangling_nodes_and_self_loops(spark, at_scale):
    weights = {(1, 1): 5, (1, 2): 1, (2, 3): 2, (2, 1): 1, (-4, 3): 9}
    edges_df = create_df(
        spark, "src long, dst long, weight long", [(*e, w) for e, w in weights.items()]
    )
    ranks_df = graphs.random_walk_ranks(edges_df, 0.3, tolerance=1e-5)
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force.compute_pagerank(weights, 0.3), abs=1e-5
    )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, at_scale):
    costs = {
        (1, 2): 1,
        (2, 3): 1,
        (1, 3): 2,
        (3, 4): 1,
        (1, 4): 9,
        (4, 1): 1,
        (5, 4): 2,
        (6, 6): 1,
    }
    edges_df = create_df(
        spark, "src long, dst long, cost long", [(*e, c) for e, c in costs.items()]
    )
    paths_df = graphs.shortest_paths(edges_df)
    assert_same_rows(paths_df.collect(), brute_force.compute_shortest_paths(costs))


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.7)] * 30,
        [(0.1, 0.7)] * 30 + [(0.1, 0.7000001), (5.0, 5.0)],
        [(n / 1e6, 0.0) for n in range(40)] + [(1000.0, 1000.0)],
    ],
    ids=["one point", "fewer points than clusters", "an outlier"],
)
def test_k_means_converges_on_degenerate_inputs(spark, points):
    clusters_df = k_means(
        create_df(spark, "x double, y double", points), k=5, tolerance=1e-6
    )
    brute_force.assert_kmeans_converged(
        sorted(clusters_df.collect()), np.array(points), 5, 1e-6
    )


def test_segmented_regression_fits_each_segment_separately(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 AS kind", "id % 11 AS x", "1 AS constant"
    )
    df = df.selectExpr("*", "IF(kind = 1, 50, 3 + 2 * x) AS y")
    model = fit_segmented_regression(df, "y", ["x", "constant"], "kind", [0, 1, 2])
    assert collect_sorted_rows(df, f"max(abs({model.prediction()} - y)) < 0.1") == [
        (True,)
    ]
