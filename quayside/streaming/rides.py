"""Streaming ingestion of ride exports. Exports must be delivered complete and oldest first."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import date_to_period
from quayside.functions.sql import exprs
from quayside.operators.increments import apply_changes, find_rows_to_insert
from quayside.operators.joins import lookup_join
from quayside.operators.sequences import sessionize
from quayside.plans.scratch import materialize, materialize_with_metrics
from quayside.rides.formats import ARRIVAL_ORDER_COLUMNS, TIMESTAMP_COLUMNS
from quayside.rides.load import merge_rides
from quayside.rides.tables import SHIFT_RIDES, SHIFTS
from quayside.rides.taxis import (
    SHIFT_BREAK_SECONDS,
    SHIFT_SUM_COLUMNS,
    get_ride_intervals,
    filter_valid_intervals,
)
from quayside.sources.raw import SCHEMAS
from quayside.sources.warehouse import Warehouse
from quayside.streaming.feed import Feed

SHIFT_INPUT_COLUMNS = [
    "trip_id",
    "taxi_id",
    *ARRIVAL_ORDER_COLUMNS,
    *TIMESTAMP_COLUMNS,
    "trip_total",
]


def merge_exports(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Merge each micro-batch into the star schema. Areas and tracts must already be loaded."""
    rides_df = feed.rows(warehouse.spark, SCHEMAS["city_rides"])
    return feed.start(rides_df, lambda batch_df, _: merge_rides(warehouse, batch_df))


def track_shifts(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Incrementally update each taxi's shifts. A late ride may extend a shift or merge several.

    Only shifts within the session gap of their taxi's new ride time range are re-sessionized, and
    only month partitions with actual changes are rewritten. Historical trips are not shuffled.
    """
    stream_id = feed.stream_id(warehouse.spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{stream_id}-{batch_id}"
        if warehouse.appended(SHIFT_RIDES, label) is None:
            warehouse.tend_buckets(SHIFT_RIDES)
            new_rides_df = find_rows_to_insert(
                warehouse, SHIFT_RIDES, get_ride_intervals(batch_df), batch_df
            )
            warehouse.append(SHIFT_RIDES, new_rides_df, label=label)
        compute_changes = partial(
            _compute_shift_changes,
            warehouse,
            filter_valid_intervals(warehouse.appended(SHIFT_RIDES, label)),
        )
        apply_changes(
            warehouse,
            SHIFTS,
            ["taxi_id", "shift_start"],
            label,
            compute_changes,
            "change < 0",
        )

    rides_df = feed.rows(warehouse.spark, SCHEMAS["city_rides"])
    return feed.start(rides_df.select(*SHIFT_INPUT_COLUMNS), process_batch)


def _compute_shift_changes(warehouse: Warehouse, rides: DataFrame) -> DataFrame:
    """Return the shifts to insert (`change` = 1) and delete (`change` = -1) for the new `rides`."""
    session_gap = f"INTERVAL {SHIFT_BREAK_SECONDS} SECONDS"
    bound_exprs = exprs(
        f"min(start_time) - {session_gap} AS earliest",
        f"max(end_time) + {session_gap} AS latest",
    )
    time_bounds_df = rides.groupBy("taxi_id").agg(*bound_exprs)
    time_bounds_df, (first_month,) = materialize_with_metrics(
        time_bounds_df, date_to_period("min(earliest)")
    )
    recent_shifts_df = warehouse.read(SHIFTS).filter(col("end_month") >= first_month)
    affected_shifts_df = (
        lookup_join(recent_shifts_df, time_bounds_df, ["taxi_id"], "inner")
        .filter("shift_end >= earliest AND shift_start <= latest")
        .select(*SHIFTS.columns)
    )
    intervals_df = rides.union(affected_shifts_df.drop("end_month"))
    merged_shifts_df = sessionize(
        intervals_df, "taxi_id", SHIFT_BREAK_SECONDS, SHIFT_SUM_COLUMNS
    )
    return materialize(
        affected_shifts_df.selectExpr("*", "-1 AS change")
        .union(merged_shifts_df.selectExpr("*", date_to_period("end_time"), "1"))
        .groupBy(*SHIFTS.columns)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
