"""Streaming ingestion and aggregation of cab trips."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quayside.cabs import tables
from quayside.cabs.layouts import with_layout
from quayside.cabs.load import load_pending
from quayside.cabs.manifest import URL_FILE, refresh_manifest
from quayside.cabs.relocation import sync_and_get_zone_index
from quayside.functions.dates import hour_start, date_to_period
from quayside.functions.sql import exprs, first_matching_label, money_sum
from quayside.operators.spatial import ShapeIndex
from quayside.plans.budget import FileResultsCallback
from quayside.plans.deliveries import (
    LandedFiles,
    record_deliveries,
    filter_existing_folders,
)
from quayside.plans.manifest import FAILED, IS_PENDING, IS_SKIPPED
from quayside.plans.runlog import RunLog
from quayside.sources.lines import (
    LandingFolder,
    LineSource,
    LineTable,
    MultiFolderFiles,
    FileVersion,
)
from quayside.sources.raw import SCHEMAS
from quayside.sources.warehouse import Warehouse
from quayside.streaming.feed import (
    Feed,
    list_staged_file_folders,
    list_text_file_folders,
)
from quayside.zones import dimension
from quayside.zones.locate import assign_zones

logger = logging.getLogger(__name__)

DEMAND_INPUT_COLUMNS = [
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "pickup_locationid",
    "total_amount",
]

_LOG_COUNT_EXPRS = [
    "coalesce(logged_loads, 0) AS logged_loads",
    *(
        f"coalesce({metric}, 0) AS {metric}_lines"
        for metric in ("imported", "rejected", "left_out")
    ),
]


def load_trip_files(
    warehouse: Warehouse,
    zones: ShapeIndex | None,
    feed: Feed,
    **hooks: FileResultsCallback,
) -> StreamingQuery:
    """Load CSV trip files once they have landed and been added to the manifest, in either order.

    Delivered URL lists are merged into the manifest. Pending files are attempted at startup and in
    every batch, with each attempt logged as a run. A skipped file is not read until its skip flag
    is cleared. A redelivered file is a new version, which is logged once and replaces the previous
    version's trips. `hooks` are forwarded to `load_pending`.

    If `zones` is None, each batch uses the warehouse's zones, and trips stay pending until zones
    exist. A delivered zone file is then combined with the latest delivery of the other zone file
    to update the zone dimension, and stored trips are reassigned to their new zones.
    """
    ingest = partial(
        _ingest_landed_files,
        warehouse,
        zones,
        partial(LandingFolder, warehouse.spark),
        hooks,
    )
    ingest([])
    return feed.start(
        feed.file_paths(warehouse.spark),
        lambda batch_df, _: ingest(list_text_file_folders(batch_df)),
    )


def load_trip_lines(
    warehouse: Warehouse,
    zones: ShapeIndex | None,
    feed: Feed,
    **hooks: FileResultsCallback,
) -> StreamingQuery:
    """Load complete trip files delivered as Parquet tables of lines. See `load_trip_files`."""
    schema = SCHEMAS["cab_trip_lines"]

    def read_line_table(folder: str) -> LineSource:
        return LineTable(warehouse.spark.read.schema(schema).parquet(folder))

    ingest = partial(_ingest_landed_files, warehouse, zones, read_line_table, hooks)
    ingest([])
    lines_df = feed.delivered_rows(warehouse.spark, schema)
    return feed.start(
        lines_df,
        lambda batch_df, _: ingest(list_staged_file_folders(batch_df, "file_name")),
    )


def build_delivery_report(warehouse: Warehouse) -> DataFrame:
    """Report the status, logged counts and stored amount for each listed or landed trip file."""
    manifest_df = with_layout(warehouse.read(tables.MANIFEST))
    revenue_df = (
        warehouse.read(tables.TRIPS)
        .groupBy("file_name")
        .agg(*exprs(f"{money_sum('total_amount')} AS amount_total"))
    )
    landed_df = (
        warehouse.read(tables.DELIVERIES)
        .selectExpr("file_name", "true AS landed")
        .distinct()
    )
    status_conditions = {
        "unlisted": "file_id IS NULL",
        "not_landed": f"landed IS NULL AND {IS_PENDING}",
        "no_layout": "layout IS NULL",
        "skipped": IS_SKIPPED,
        "failed": f"{FAILED} AND {IS_PENDING}",
        "pending": IS_PENDING,
    }
    return (
        manifest_df.join(landed_df, "file_name", "full")
        .join(RunLog(warehouse, tables.LOG).by_file(), "file_name", "left")
        .join(revenue_df, "file_name", "left")
        .selectExpr(
            "file_name",
            f"{first_matching_label(status_conditions, default='loaded')} AS status",
            *_LOG_COUNT_EXPRS,
            "amount_total",
        )
    )


def build_version_report(warehouse: Warehouse) -> DataFrame:
    """Report the status, logged counts and stored trips for each version of a loadable file.

    `unique_ids` counts trips whose ID is unique across the table. It should equal `stored_trips`.
    """
    trips_df = warehouse.read(tables.TRIPS).withColumnRenamed("src_file_id", "file_id")
    totals_df = trips_df.groupBy("file_id").agg(
        *exprs(
            "count(*) AS stored_trips", f"{money_sum('total_amount')} AS amount_total"
        )
    )
    id_counts_df = trips_df.groupBy("trip_id").agg(
        *exprs("min(file_id) AS file_id", "count(*) AS trips")
    )
    unique_counts_df = id_counts_df.groupBy("file_id").agg(
        expr("count_if(trips = 1) AS unique_ids")
    )
    manifest_df = with_layout(warehouse.read(tables.MANIFEST)).filter(
        "layout IS NOT NULL"
    )
    current_versions_df = manifest_df.selectExpr(
        "file_id", "loaded_version AS version_no"
    )
    stored_totals_df = current_versions_df.join(totals_df, "file_id").join(
        unique_counts_df, "file_id", "left"
    )
    status_conditions = {
        "pending": "version_no > coalesce(tried_version, 0)",
        "failed": "logged_loads = 0",
        "current": "version_no = loaded_version",
    }
    log_counts_df = RunLog(warehouse, tables.LOG).by_file("version_no")
    return (
        manifest_df.join(warehouse.read(tables.DELIVERIES), "file_name")
        .join(log_counts_df, ["file_name", "version_no"], "left")
        .join(stored_totals_df, current_versions_df.columns, "left")
        .selectExpr(
            "file_name",
            "version_no",
            "folder",
            f"{first_matching_label(status_conditions, default='replaced')} AS status",
            *_LOG_COUNT_EXPRS,
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("stored_trips", "unique_ids")
            ),
            "amount_total",
        )
    )


def track_zone_demand(
    warehouse: Warehouse, zones: ShapeIndex, feed: Feed
) -> StreamingQuery:
    """Maintain pickup counts and revenue per zone and hour from a stream of staged trips."""
    trips_df = feed.rows(warehouse.spark, SCHEMAS["cab_trips_staged"]).select(
        *DEMAND_INPUT_COLUMNS
    )
    keys = ["pickup_location_id", "hour_start"]
    totals_df = (
        assign_zones(trips_df, zones, ends=["pickup"])
        .withColumn("hour_start", expr(hour_start("pickup_datetime")))
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*exprs("count(*) AS trips", "sum(total_amount) AS amount_total"))
        .withColumn("pickup_month", expr(date_to_period("hour_start")))
    )
    return feed.keep_totals(totals_df, warehouse, tables.ZONE_DEMAND, keys)


def _ingest_landed_files(
    warehouse: Warehouse,
    zones: ShapeIndex | None,
    opened: Callable[[str], LineSource],
    hooks: Mapping[str, FileResultsCallback],
    landed: LandedFiles,
) -> None:
    """Record the `landed` files as deliveries and load any pending files that are ready."""
    lookup_files = [URL_FILE] if zones else [URL_FILE, *dimension.FILES]
    trip_files = [(name, folder) for name, folder in landed if name not in lookup_files]
    folders = record_deliveries(warehouse, tables.DELIVERIES, trip_files)
    for folder in (folder for name, folder in landed if name == URL_FILE):
        refresh_manifest(warehouse, opened(folder).file(URL_FILE))
    zones = zones or _refresh_zone_index(warehouse, opened, landed)
    if zones and (folders := filter_existing_folders(warehouse.spark, folders)):
        load_pending(
            warehouse, MultiFolderFiles(folders, opened), zones, log_idle=False, **hooks
        )


def _refresh_zone_index(
    warehouse: Warehouse, opened: Callable[[str], LineSource], landed: LandedFiles
) -> ShapeIndex | None:
    """Import any `landed` zone files and return the zone index, or None if there are no zones."""
    if zone_files := [
        (name, folder) for name, folder in landed if name in dimension.FILES
    ]:
        folders = record_deliveries(warehouse, tables.ZONE_DELIVERIES, zone_files)
        latest_folders = {
            FileVersion(*version): folders[version]
            for version in dict(sorted(folders)).items()
        }
        files = MultiFolderFiles(
            filter_existing_folders(warehouse.spark, latest_folders), opened
        )
        if missing := sorted(set(dimension.FILES) - set(files.landed())):
            logger.warning(
                "the zones stay as they are until %s is delivered", ", ".join(missing)
            )
        else:
            dimension.import_zone_files(warehouse, *map(files.file, dimension.FILES))
    return (
        None
        if warehouse.read(dimension.ZONES).isEmpty()
        else sync_and_get_zone_index(warehouse)
    )
