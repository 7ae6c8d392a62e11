"""Test water-filling budget allocation and sampling for source mixing."""

from collections import Counter, defaultdict

import pytest

from quayside.llm import queries
from quayside.llm.corpus import word_count
from quayside.llm.mixing import sample_mix, plan_mix, with_sample_counts
from tests.llm.corpora import create_docs_df
from tests.support import assert_same_rows, create_df, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"

ROWS = [
    *((n, "big", "w " * 10) for n in range(100)),
    *((n, "mid", "w " * 10) for n in range(100, 120)),
    *((200, "tiny", "w " * 5), (200, "tiny", "w " * 5), (None, "tiny", None)),
    *((n, None, "w " * 10) for n in range(300, 350)),
    *((400, "unweighted", "w " * 290), (500, "empty", "")),
]

WEIGHTS = [
    ("big", 1.0),
    ("mid", 1.0),
    ("tiny", 2.0),
    (None, 0.5),
    (None, 0.5),
    ("empty", 9.0),
]


def make_docs_and_plan(spark, rows=ROWS, **options):
    docs_df = create_docs_df(spark, rows, SCHEMA)
    weights_df = create_df(
        spark, "source string, weight double", [*WEIGHTS, ("absent", None)]
    )
    return docs_df, plan_mix(docs_df, word_count(), weights_df, max_epochs=2, **options)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, at_scale):
    docs_df, plan = make_docs_and_plan(spark)
    targets = {
        None: 790,
        "big": 790,
        "mid": 400,
        "tiny": 20,
        "empty": 0,
        "unweighted": 0,
    }
    assert_same_rows(collect_sorted_rows(plan, "source", "target"), targets.items())

    mixed_df = sample_mix(docs_df, plan)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert Counter(
        row.source for row in rows for _ in (row.text or "").split()
    ) == Counter(targets)
    assert max(Counter(row.doc_id for row in rows if row.doc_id != 200).values()) == 2


def test_sample_depends_on_seed_but_not_row_order(spark):
    def collect_sample_counts(rows, seed):
        return collect_sorted_rows(
            with_sample_counts(*make_docs_and_plan(spark, rows, seed=seed)),
            "doc_id",
            "copies",
        )

    assert (
        collect_sample_counts(ROWS, 1)
        == collect_sample_counts(ROWS[::-1], 1)
        != collect_sample_counts(ROWS, 2)
    )


def test_oversized_budget_fills_weighted_sources_to_cap(spark):
    _, plan = make_docs_and_plan(
        spark, [(1, "big", "w " * 500_000), (2, "unweighted", "w")], scale=50
    )
    assert collect_sorted_rows(plan, "source", "target", "epochs") == [
        ("big", 1e6, 2),
        ("unweighted", 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sample_mix(*make_docs_and_plan(spark, [])).collect() == []


def test_job_approximates_water_filling_targets(sample):
    rows_by_id = {row.doc_id: row for row in sample.run(queries.source_mix)}
    rows_by_source = defaultdict(list)
    for doc_id, source, text in sample.sql(
        "SELECT doc_id, source, text FROM documents ORDER BY 2"
    ):
        assert rows_by_id[doc_id].size == len(text.encode().split())
        rows_by_source[source].append(rows_by_id[doc_id])

    sizes = [sum(row.size for row in rows) for rows in rows_by_source.values()]
    low, high = 0, sum(sizes)
    for _ in range(100):
        level = (low + high) / 2
        targets = [
            min(2 * size, level * (3, 1, 2)[i % 3]) for i, size in enumerate(sizes)
        ]
        low, high = (level, high) if sum(targets) < 1.5 * sum(sizes) else (low, level)

    for rows, size, target in zip(rows_by_source.values(), sizes, targets, strict=True):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in rows
        )
        assert all(row.taken <= 2 * row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
