"""Parquet directories bucketed by key to avoid shuffles in joins.

Spark only tracks bucketing metadata in its catalog, so each read or write registers a short-lived
external table in the current database. Dropping that table leaves the data files in place.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quayside.functions.sql import literal
from quayside.sources.tables import Table, to_ddl

BUCKETS_SETTING = "spark.quayside.buckets"
BUCKET_BYTES_SETTING = "spark.quayside.bucketBytes"
_DEFAULT_BUCKET_BYTES = 1024 * 1024 * 1024

# Rebucketing allocates capacity for this multiple of the table's size, so the total cost of all
# rewrites is at most 4/3 of the last one.
_HEADROOM = 4

# Approximate cost of opening a file, as a fraction of the cost of reading a full bucket.
_FILE_OPEN_COST_RATIO = 1 / 256
FILES_PER_BUCKET = 32


def get_default_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count for new tables, or the cluster's default parallelism."""
    return int(
        spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
    )


def recommend_bucket_count(
    spark: SparkSession, num_buckets: int, num_files: int, size_bytes: int
) -> int | None:
    """Return the bucket count to rewrite a table with, or None if no rewrite is needed.

    A table is rebucketed when its buckets exceed the size limit. It is compacted when its buckets
    have many files and opening them costs each merge more than a full table scan would.
    """
    max_bucket_bytes = int(
        spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    if size_bytes > num_buckets * max_bucket_bytes and num_buckets < max_buckets:
        return min(math.ceil(_HEADROOM * size_bytes / max_bucket_bytes), max_buckets)
    if (
        num_files > num_buckets * FILES_PER_BUCKET
        and num_files * max_bucket_bytes * _FILE_OPEN_COST_RATIO > size_bytes
    ):
        return num_buckets
    return None


def write_bucketed(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write Parquet to `path` using a `writer` already configured with `bucketBy`."""
    with _entry(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_buckets(
    spark: SparkSession, table: Table, num_buckets: int, path: str
) -> DataFrame:
    """Read all files under `path` as a bucketed table, so Spark can reuse its partitioning."""
    with _entry(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(table.columns)}) USING parquet "
            "OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({table.bucket_by}) INTO {num_buckets} BUCKETS LOCATION {literal(path)}"
        )
        return spark.table(table_name)


@contextmanager
def _entry(spark: SparkSession) -> Iterator[str]:
    table_name = f"quayside_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
