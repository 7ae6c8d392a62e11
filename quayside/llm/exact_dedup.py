"""Exact document deduplication using only built-in expressions.

Texts are first counted by a 128-bit hash, which avoids shuffling the text itself. Only texts with
a duplicate hash are then grouped by their bytes, so a hash collision never merges different texts.
Both aggregations use map-side combining, and the joins salt large duplicate groups.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, md5, unhex

from quayside.llm.corpus import (
    ROW_KEY,
    find_hot_row_keys,
    alias_columns,
    pack_rows,
    row_key,
    text_bytes,
    unpack_rows,
    exclude_rows,
)
from quayside.operators.joins import lookup_join, salted_join
from quayside.plans.scratch import materialize, staged

KeepStrategy = Literal["smallest", "largest"]
Digest = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_digest(content: Column) -> Column:
    """Return the 16-byte MD5 digest, used as the default content hash."""
    return unhex(md5(content))


def mark_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", digest: Digest = md5_digest
) -> DataFrame:
    """Add `keep_id` (the `doc_id` retained for each `text`), `group_size` and a `kept` flag.

    All rows are preserved, and existing columns with those names are replaced. Full texts are
    compared byte by byte, with null treated as empty. A null id is kept only if its text has no
    other id. Rows with the same id and text all count towards `group_size` and share the same
    `kept` value. Empty input yields an empty result.
    """
    duplicates = _resolve_duplicates(docs, keep, digest)
    joined = salted_join(
        pack_rows(docs, **row_key()),
        duplicates,
        ROW_KEY,
        splits=find_hot_row_keys(docs),
    )
    keep_id = coalesce("keep_id", "row.doc_id")
    return unpack_rows(
        joined,
        keep_id=keep_id,
        group_size=coalesce("group_size", lit(1)),
        kept=keep_id.eqNullSafe(col("row.doc_id")),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", digest: Digest = md5_digest
) -> DataFrame:
    """Return the rows `mark_duplicates` keeps, unchanged, with one arbitrary row per id and text."""
    duplicates = _resolve_duplicates(docs, keep, digest)
    unique_docs = exclude_rows(docs, duplicates.filter("NOT kept OR repeats > 1"))
    repeated_keys = duplicates.filter("kept AND repeats > 1").select(*ROW_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = lookup_join(
        pack_rows(docs, **row_key()), repeated_keys, ROW_KEY, "left_semi"
    )
    return unique_docs.union(unpack_rows(repeated_rows.dropDuplicates(ROW_KEY)))


def _resolve_duplicates(
    docs: DataFrame, keep: KeepStrategy, digest: Digest
) -> DataFrame:
    """Return the keep/drop decision and row count for each row key with a duplicate hash."""
    hashed_docs = docs.select(
        "doc_id",
        *alias_columns(**row_key(), content=text_bytes(), digest=digest(text_bytes()))
    )
    duplicate_digests = materialize(
        hashed_docs.groupBy("digest").count().filter("count > 1").select("digest")
    )
    with staged(
        lookup_join(hashed_docs, duplicate_digests, ["digest"], "left_semi")
    ) as candidates:
        groups = candidates.groupBy("digest", "content").agg(
            _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
        return materialize(
            salted_join(candidates, groups, ["digest", "content"], "inner")
            .groupBy(
                *ROW_KEY, "keep_id", "group_size", expr("doc_id <=> keep_id AS kept")
            )
            .agg(count("*").alias("repeats"))
        )
