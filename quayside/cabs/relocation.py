"""Reassign the zones of stored trips when the zone map changes."""

from pyspark.sql import DataFrame

from quayside.cabs import tables
from quayside.operators.merge import update_where
from quayside.operators.spatial import ShapeIndex
from quayside.sources.tables import Table, create_literal_df
from quayside.sources.warehouse import Warehouse
from quayside.zones.dimension import (
    TILE_INDEX,
    get_or_rebuild_index,
    require_zone_index,
)
from quayside.zones.locate import TRIP_ENDS, IS_MISSING_ZONE, backfill_zones

_ZONE_IDS = [f"{end}_locationid" for end in TRIP_ENDS]
_ZONE_IDS_ARRAY = f"array({', '.join(_ZONE_IDS)})"

# Pickup and dropoff zone ID column names in each trip table.
_ZONE_COLUMNS_BY_TABLE = {
    tables.TRIPS: [f"{end}_location_id" for end in TRIP_ENDS],
    tables.STAGED_TRIPS: _ZONE_IDS,
}


def relocate_trips(warehouse: Warehouse) -> DataFrame:
    """Reassign stored trips to the current zones and return the count of changed trips per file.

    Trips with both zone IDs in the source keep them, and no other column is modified. A first
    pass reads only coordinates and zone IDs, so only partitions with changes are rewritten.
    Source files are not needed, and an interrupted run can be completed by calling this again.
    """
    zones = get_or_rebuild_index(warehouse)
    report_rows = [
        (table.name, file_id, changed_count)
        for table in _ZONE_COLUMNS_BY_TABLE
        for *_, file_id, changed_count in _relocate_table(warehouse, table, zones)
    ]
    report = create_literal_df(
        warehouse.spark, tables.RELOCATIONS.columns, report_rows
    ).coalesce(1)
    warehouse.replace(tables.RELOCATIONS, report, label=warehouse.version(TILE_INDEX))
    return warehouse.read(tables.RELOCATIONS)


def needs_relocation(warehouse: Warehouse) -> bool:
    """Return whether the stored zone index has been replaced since the last relocation."""
    return warehouse.label(tables.RELOCATIONS) != warehouse.version(TILE_INDEX)


def sync_and_get_zone_index(warehouse: Warehouse) -> ShapeIndex:
    """Return the zone index for new loads, first relocating stored trips if they are stale."""
    zones = require_zone_index(warehouse)
    if needs_relocation(warehouse):
        relocate_trips(warehouse)
    return zones


def _relocate_table(
    warehouse: Warehouse, table: Table, zones: ShapeIndex
) -> list[tuple]:
    renames = dict(zip(_ZONE_COLUMNS_BY_TABLE[table], _ZONE_IDS, strict=True))
    stored_trips = warehouse.read(table).withColumnsRenamed(renames)
    candidates = stored_trips.filter(f"backfilled OR {IS_MISSING_ZONE}")
    changed = _recompute_zones(candidates, zones).filter(
        f"NOT {_ZONE_IDS_ARRAY} <=> old_zones"
    )
    counts = changed.groupBy(*table.partition_columns).count().collect()
    if partitions := [row[:-1] for row in counts]:
        trips = _recompute_zones(
            warehouse.read(table, partitions).withColumnsRenamed(renames), zones
        )
        inverse_renames = {new: old for old, new in renames.items()}
        warehouse.replace_partitions(
            table, trips.withColumnsRenamed(inverse_renames), partitions
        )
    return counts


def _recompute_zones(trips: DataFrame, zones: ShapeIndex) -> DataFrame:
    with_old_zones = trips.selectExpr("*", f"{_ZONE_IDS_ARRAY} AS old_zones")
    cleared = update_where(
        with_old_zones, "backfilled", **dict.fromkeys(_ZONE_IDS, "NULL")
    )
    return backfill_zones(cleared, zones)
