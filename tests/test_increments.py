"""Tests for incremental merges, whose cost scales with the batch rather than the target table."""

import re

import pytest

from quayside import Table, Warehouse
from quayside.operators.increments import apply_changes, find_rows_to_insert
from quayside.sources.buckets import (
    BUCKET_BYTES_SETTING,
    BUCKETS_SETTING,
    recommend_bucket_count,
)
from tests.support import (
    CrashingWarehouse,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

EVENTS = Table("shop", "events", {"id": "bigint", "note": "string"}, bucket_by="id")
STOCK = Table(
    "shop",
    "stock",
    {"id": "int", "amount": "int", "shelf": "int"},
    partition_by="shelf",
)


def get_downstream_operators(plan: str, operator: str) -> list[str]:
    """Return the first `operator` in a plan string, followed by the operators downstream of it."""
    lines = plan.splitlines()
    match_index = next(n for n, line in enumerate(lines) if operator in line)
    downstream, depth = [], len(plan)
    for line in reversed(lines[: match_index + 1]):
        if (indent := re.match(r"[ :+-]*", line).end()) < depth:
            downstream.append(line[indent:])
            depth = indent
    return downstream


@pytest.mark.parametrize(
    ("batch_size", "buckets"), [(10, 3), (400_000, 3), (400_000, 8)]
)
def test_stored_keys_are_never_shuffled_or_broadcast(
    spark, warehouse, batch_size, buckets
):
    with settings(spark, {BUCKETS_SETTING: str(buckets)}):
        warehouse.append(EVENTS, spark.range(-50_000, 0))
    warehouse.append(EVENTS, spark.range(5))

    batch_df = spark.range(batch_size).selectExpr("id DIV 2 AS id")
    inserts_df = find_rows_to_insert(
        Warehouse(spark, warehouse.root), EVENTS, batch_df.distinct(), batch_df
    )
    assert sorted(inserts_df.toArrow()["id"].to_pylist()) == list(
        range(5, batch_size // 2)
    )
    scan, *downstream = get_downstream_operators(
        get_physical_plan(inserts_df), "FileScan"
    )
    assert "Bucketed: true" in scan and "note" not in scan
    assert any("SortMergeJoin" in operator for operator in downstream)
    assert not any("Exchange" in operator for operator in downstream)


def test_rebucketing_preserves_rows_and_leaves_no_catalog_entries(spark, warehouse):
    warehouse.append(EVENTS, spark.range(50), label="first")
    warehouse.append(EVENTS, spark.range(50, 90))
    assert warehouse.appended(EVENTS, "first").count() == 50
    assert warehouse.appended(EVENTS, "second") is None

    warehouse.rebucket(EVENTS, 2)
    assert len(warehouse.read(EVENTS).inputFiles()) == warehouse.buckets(EVENTS) == 2
    assert collect_sorted_rows(
        find_rows_to_insert(warehouse, EVENTS, spark.range(92))
    ) == [(90,), (91,)]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("quayside")
    ]


@pytest.mark.parametrize("batch_bytes", [10**5, 10**8, 10**11])
def test_bucket_size_and_file_count_stay_bounded_with_few_rewrites(spark, batch_bytes):
    bucket_count = 8
    file_count = 0
    table_bytes = 0
    rewrite_sizes = []
    for _ in range(1000):
        if recommended_count := recommend_bucket_count(
            spark, bucket_count, file_count, table_bytes
        ):
            bucket_count = file_count = recommended_count
            rewrite_sizes.append(table_bytes)
        assert table_bytes <= bucket_count * 2**30
        assert file_count <= 32 * bucket_count or table_bytes >= file_count * 2**22
        file_count = file_count + bucket_count
        table_bytes = table_bytes + batch_bytes
    assert len(rewrite_sizes) <= 1000 // 25


def test_table_with_oversized_buckets_is_rebucketed_only_once(spark, warehouse):
    with settings(spark, {BUCKETS_SETTING: "2", BUCKET_BYTES_SETTING: "20000"}):
        warehouse.tend_buckets(EVENTS)
        warehouse.append(EVENTS, spark.range(20_000))
        warehouse.tend_buckets(EVENTS)
        rebucketed_version = warehouse.version(EVENTS)
        assert len(warehouse.read(EVENTS).inputFiles()) == warehouse.buckets(EVENTS) > 8

        warehouse.append(
            EVENTS, find_rows_to_insert(warehouse, EVENTS, spark.range(30_000))
        )
        warehouse.tend_buckets(EVENTS)
    assert warehouse.version(EVENTS) == rebucketed_version
    assert collect_sorted_rows(
        warehouse.read(EVENTS), "count(*)", "count(DISTINCT id)"
    ) == [(30_000, 30_000)]


@pytest.mark.parametrize("when", ["before", "after"])
def test_apply_changes_rewrites_only_affected_partitions_despite_crash(
    spark, warehouse, when
):
    schema = "id int, amount int, shelf int"
    warehouse.replace(
        STOCK, create_df(spark, schema, [(1, 5, 1), (2, 5, 1), (3, 5, 2), (4, 5, 3)])
    )
    unaffected_files = warehouse.read(STOCK, [3]).inputFiles()

    def apply_batch(target_warehouse: Warehouse) -> None:
        changes_df = create_df(spark, schema, [(1, 7, 1), (3, 0, 2), (5, 1, 4)])
        apply_changes(
            target_warehouse,
            STOCK,
            ["id"],
            "monday",
            lambda: changes_df,
            removed="amount = 0",
        )

    with pytest.raises(OSError, match="simulated crash"):
        apply_batch(CrashingWarehouse(warehouse, when, STOCK))
    apply_batch(warehouse)
    assert collect_sorted_rows(warehouse.read(STOCK)) == [
        (1, 7, 1),
        (2, 5, 1),
        (4, 5, 3),
        (5, 1, 4),
    ]
    assert warehouse.read(STOCK, [3]).inputFiles() == unaffected_files
