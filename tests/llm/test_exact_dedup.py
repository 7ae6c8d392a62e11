"""Test exact deduplication, including hash collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

from quayside.llm import expected, queries
from quayside.llm.exact_dedup import drop_exact_duplicates, mark_duplicates, md5_digest
from tests.llm.corpora import create_docs_df
from tests.support import sort_rows, collect_sorted_rows

LONG = "long " * 400_000

ROWS = [
    *((1, "same"), (2, "same"), (3, "Same"), (4, "same "), (None, "same")),
    *((5, None), (6, ""), (7, LONG + "a"), (8, LONG + "b"), (9, LONG + "a")),
    *((10, "twice"), (10, "twice"), (10, "other"), (None, "no id")),
]


@pytest.mark.parametrize("digest", [md5_digest, length], ids=["md5", "colliding"])
def test_only_identical_texts_are_grouped(spark, at_scale, digest):
    marked_df = mark_duplicates(create_docs_df(spark, ROWS), digest=digest)
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(
        [
            *((1, 1, 3, True), (2, 1, 3, False), (3, 3, 1, True), (4, 4, 1, True)),
            *((None, 1, 3, False), (5, 5, 2, True), (6, 5, 2, False), (7, 7, 2, True)),
            *((8, 8, 1, True), (9, 7, 2, False), (10, 10, 2, True), (10, 10, 2, True)),
            *((10, 10, 1, True), (None, None, 1, True)),
        ]
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = create_docs_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, keep="largest")
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        2,
        3,
        4,
        6,
        8,
        9,
        10,
        10,
    ]


def test_skewed_duplicates_are_spread_across_partitions(spark, at_scale):
    docs_df = create_docs_df(spark, [(1, "same"), *[(2, "same")] * 3000]).repartition(
        16
    )
    actual = collect_sorted_rows(
        mark_duplicates(docs_df), "doc_id", "group_size", "kept", "spark_partition_id()"
    )
    assert [row[:3] for row in actual] == [(1, 3001, True), *[(2, 3001, False)] * 3000]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2000


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(create_docs_df(spark, [])).collect() == []


def test_job_matches_reference_sql(sample):
    assert not all(
        row.kept for row in sample.check(queries.exact_dedup, expected.EXACT_DEDUP)
    )
