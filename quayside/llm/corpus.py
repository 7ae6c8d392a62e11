"""Corpus table schemas and helpers for adding columns to DataFrames with arbitrary schemas."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from quayside.operators.joins import find_hot_keys, lookup_join
from quayside.plans.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["id", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def row_key() -> dict[str, Column]:
    """Return the non-null `ROW_KEY` columns, which distinguish texts that share a `doc_id`."""
    return {
        "id": coalesce(col("doc_id").cast("bigint"), lit(0)),
        "variant": xxhash64(isnull("doc_id"), text_bytes()),
    }


def find_hot_row_keys(docs: DataFrame) -> dict[int, int]:
    """Find heavily duplicated `ROW_KEY` values. Text is read only if `id` alone has hot keys."""
    keys = docs.select(*alias_columns(**row_key()))
    return find_hot_keys(keys, ["id"]) and find_hot_keys(keys, ROW_KEY)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, then add `columns`."""
    return rows.select(struct("*").alias("row"), *alias_columns(**columns))


def unpack_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, replacing any with the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in retained_names),
        *alias_columns(**new_columns),
    )


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `ROW_KEY`."""
    keys = materialize(excluded.select(*ROW_KEY))
    return unpack_rows(
        lookup_join(pack_rows(docs, **row_key()), keys, ROW_KEY, "left_anti")
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job ends instead of waiting for garbage collection.

    Intended for a sequence of steps whose results are all materialized.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
