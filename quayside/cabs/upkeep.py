"""Gapless ID assignment and zone backfill for trips that arrive already typed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from quayside.cabs import tables
from quayside.functions.sql import with_exprs
from quayside.operators.dimensions import insert_with_surrogate_keys
from quayside.operators.spatial import ShapeIndex
from quayside.sources.warehouse import Warehouse
from quayside.zones.dimension import get_or_rebuild_index
from quayside.zones.locate import IS_MISSING_ZONE, backfill_zones


def assign_trip_ids(warehouse: Warehouse, trips: DataFrame, load_no: int) -> int:
    """Assign the next sequential IDs to new trips, ordered by file, pickup time and staging ID.

    Returns the number of new trips. Existing IDs never change.
    """
    batch = trips.selectExpr(
        "stage_id", "file_id", "pickup_datetime", f"{load_no} AS load_no"
    )
    order = ["file_id", asc_nulls_last("pickup_datetime"), "stage_id"]
    return insert_with_surrogate_keys(
        warehouse, tables.TRIP_NUMBERS, batch, ["stage_id"], "trip_id", order
    )


def load_staged(warehouse: Warehouse, trips: DataFrame) -> None:
    """Backfill zones from the stored index and overwrite each file's staged trips partition."""
    trips_with_zones = backfill_zones(trips, get_or_rebuild_index(warehouse))
    warehouse.replace_partitions(tables.STAGED_TRIPS, trips_with_zones)


def backfill_stored_zones(warehouse: Warehouse, zones: ShapeIndex) -> None:
    """Backfill missing zone IDs in the staged trips table, leaving all other values unchanged.

    Zones are looked up while a partition is rewritten, so no join on a trip key is needed.
    Partitions with no missing zones are not rewritten.
    """
    trips = warehouse.read(tables.STAGED_TRIPS)
    partitions = (
        trips.filter(IS_MISSING_ZONE)
        .select("file_month", "file_id")
        .distinct()
        .collect()
    )
    updated = backfill_zones(
        trips.withColumnRenamed("backfilled", "backfilled_before"), zones
    )
    updated = with_exprs(updated, backfilled="backfilled OR backfilled_before")
    warehouse.replace_partitions(tables.STAGED_TRIPS, updated, partitions)
