"""Streaming ingestion of catalogue pages and monthly prescription files, in any arrival order."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.sql import exprs, first_matching_label, money_sum, with_exprs
from quayside.plans.budget import FileResultsCallback, log_failed_files
from quayside.plans.deliveries import (
    LandedFiles,
    record_deliveries,
    filter_existing_folders,
)
from quayside.plans.manifest import FAILED, IS_PENDING, IS_SKIPPED
from quayside.plans.runlog import RunLog
from quayside.prescriptions import discovery, tables
from quayside.prescriptions.kinds import KINDS, PRESCRIPTIONS, FileKind
from quayside.prescriptions.load import WRITERS_BY_KIND, load_pending
from quayside.prescriptions.sources import (
    VersionedTableSource,
    MonthlyCsvSource,
    MonthlyFileSource,
)
from quayside.sources.lines import LandingFolder, MultiFolderFiles, FileVersion
from quayside.sources.raw import SCHEMAS
from quayside.sources.tables import to_ddl
from quayside.sources.warehouse import Warehouse
from quayside.streaming.feed import (
    Feed,
    filter_latest_deliveries,
    list_staged_file_folders,
    list_text_file_folders,
)

# Combined staging schema for all three file kinds.
STAGED_COLUMNS = {
    "file_kind": "string",
    "file_period": "int",
    "row_id": "bigint",
    **{name: sql_type for kind in KINDS for name, sql_type in kind.csv.columns.items()},
}
_STAGED_FILE_NAME_EXPR = "CASE file_kind {} END".format(
    " ".join(f"WHEN '{kind.name}' THEN {kind.staged_name}" for kind in KINDS)
)


def load_monthly_rows(
    warehouse: Warehouse, kind: FileKind, feed: Feed
) -> StreamingQuery:
    """Load complete files of one kind, delivered as Parquet, using the batch load rules.

    A redelivered file overwrites its month. Prescriptions are joined to the dimensions as of
    load time.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_df, periods = filter_latest_deliveries(batch_df, "file_period")
        files = [kind.staged_file(period) for period in periods]
        log_failed_files(
            WRITERS_BY_KIND[kind](warehouse, kind.screen(latest_df), files)
        )

    return feed.start(
        feed.delivered_rows(warehouse.spark, SCHEMAS[kind.raw_table]), process_batch
    )


def load_monthly_files(
    warehouse: Warehouse, feed: Feed, after_stamp: FileResultsCallback | None = None
) -> StreamingQuery:
    """Load CSV files of all kinds as they land, updating the manifest and the run log.

    A prescription file stays pending until its month's addresses are loaded, and is then joined to
    the substances available at that time. It is reloaded whenever those addresses are. Pending
    files are retried at startup and on every micro-batch. A skipped file is not read until its skip
    flag is cleared, and a new version of a file replaces the previous version's rows.
    """
    spark = warehouse.spark

    def create_source(folders: Mapping[FileVersion, str]) -> MonthlyFileSource:
        return MonthlyCsvSource(
            spark, MultiFolderFiles(folders, partial(LandingFolder, spark))
        )

    ingest = partial(_ingest_landed_files, warehouse, create_source, after_stamp)
    ingest([])
    return feed.start(
        feed.file_paths(spark),
        lambda batch_df, _: ingest(list_text_file_folders(batch_df)),
    )


def load_staged_files(
    warehouse: Warehouse, feed: Feed, after_stamp: FileResultsCallback | None = None
) -> StreamingQuery:
    """Like `load_monthly_files`, for complete files delivered as Parquet with `STAGED_COLUMNS`."""
    spark = warehouse.spark
    schema = to_ddl(STAGED_COLUMNS)

    def read_staged(folder: str, kind: FileKind) -> DataFrame:
        df = (
            spark.read.schema(schema)
            .parquet(folder)
            .filter(f"file_kind = '{kind.name}'")
        )
        return df.select("file_period", "row_id", *kind.columns)

    ingest = partial(
        _ingest_landed_files,
        warehouse,
        partial(VersionedTableSource, opened=read_staged),
        after_stamp,
    )
    ingest([])
    stream_df = feed.delivered_rows(spark, schema)
    return feed.start(
        stream_df,
        lambda batch_df, _: ingest(
            list_staged_file_folders(batch_df, _STAGED_FILE_NAME_EXPR)
        ),
    )


def delivery_report(warehouse: Warehouse) -> DataFrame:
    """Return the status, logged counts and stored cost total of each landed monthly file."""
    costs_df = (
        warehouse.read(tables.FACTS)
        .groupBy(expr("row_period AS file_period"), "part_no")
        .agg(expr(f"{money_sum('act_cost')} AS cost_total"))
        .withColumn("file_kind", lit(PRESCRIPTIONS.name))
    )
    status_conditions = {
        "skipped": IS_SKIPPED,
        "failed": f"{FAILED} AND {IS_PENDING}",
        "waiting": IS_PENDING,
    }
    return (
        warehouse.read(tables.MANIFEST)
        .join(warehouse.read(tables.DELIVERIES), "file_name", "left_semi")
        .join(RunLog(warehouse, tables.LOG).by_file(), "file_name", "left")
        .join(costs_df, ["file_kind", "file_period", "part_no"], "left")
        .selectExpr(
            "file_kind",
            "file_period",
            f"{first_matching_label(status_conditions, default='loaded')} AS status",
            "coalesce(logged_loads, 0) AS logged_loads",
            *(
                f"coalesce({metric}, 0) AS rows_{metric}"
                for metric in ("imported", "rejected", "left_out")
            ),
            "cost_total",
        )
    )


def discover_files(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Incrementally update the table of downloadable files from fetched pages.

    The streaming state holds one row per file regardless of the number of pages. Each micro-batch
    writes only the year partitions of the files that its pages link to.
    """
    files_df = (
        discovery.extract_linked_files(
            feed.rows(warehouse.spark, "fetched_at timestamp_ntz, html string")
        )
        .groupBy("file_name", "file_period")
        .agg(
            *exprs(
                "min(struct(fetched_at, site_url)).site_url AS site_url",
                "min(fetched_at) AS first_seen",
                "max(fetched_at) AS last_seen",
                "count(*) AS page_count",
            )
        )
    )
    with_year_df = with_exprs(files_df, file_year="file_period DIV 100")
    return feed.keep_totals(
        with_year_df, warehouse, tables.DISCOVERED_FILES, ["file_name"]
    )


def _ingest_landed_files(
    warehouse: Warehouse,
    opened: Callable[[Mapping[FileVersion, str]], MonthlyFileSource],
    after_stamp: FileResultsCallback | None,
    landed: LandedFiles,
) -> None:
    """Record the `landed` files as deliveries, then load any pending files that are ready."""
    folders = record_deliveries(warehouse, tables.DELIVERIES, landed)
    if folders := filter_existing_folders(warehouse.spark, folders):
        load_pending(
            warehouse, opened(folders), log_idle=False, after_stamp=after_stamp
        )
