"""Read and load monthly files from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.prescriptions.addresses import build_snapshot
from quayside.prescriptions.kinds import (
    ADDRESSES,
    KINDS,
    PRESCRIPTIONS,
    FileKind,
    filter_imported_rows,
)
from quayside.prescriptions.load import WRITERS_BY_KIND
from quayside.prescriptions.sources import StagedTableSource
from quayside.sources.raw import read_raw
from quayside.sources.warehouse import Warehouse


def get_monthly_source(spark: SparkSession, data_dir: str) -> StagedTableSource:
    """Return a load source covering the raw tables of every file kind."""
    return StagedTableSource(
        {kind: read_raw(spark, data_dir, kind.raw_table) for kind in KINDS}
    )


def screened(
    spark: SparkSession, data_dir: str, kind: FileKind = PRESCRIPTIONS
) -> DataFrame:
    """Read, trim and validate all rows of one kind, setting `reason` on invalid rows."""
    return kind.screen(read_raw(spark, data_dir, kind.raw_table))


def read_importable_rows(
    spark: SparkSession, data_dir: str, kind: FileKind
) -> DataFrame:
    """Return the trimmed, valid rows of one kind from files within their error budget."""
    validated_df = screened(spark, data_dir, kind)
    return filter_imported_rows(validated_df, kind.judge(validated_df))


def build_address_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address snapshot that a load would write, without surrogate keys."""
    return build_snapshot(read_importable_rows(spark, data_dir, ADDRESSES))


def store_all_files(
    warehouse: Warehouse, data_dir: str, kind: FileKind, **options
) -> None:
    """Write every file of one kind, bypassing the manifest and run log.

    `options` are forwarded to the kind's writer in `WRITERS_BY_KIND`.
    """
    validated_df = screened(warehouse.spark, data_dir, kind)
    periods = validated_df.select("file_period").distinct().collect()
    WRITERS_BY_KIND[kind](
        warehouse,
        validated_df,
        [kind.staged_file(period) for (period,) in periods],
        **options
    )
