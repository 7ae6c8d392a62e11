"""Assign pickup and drop-off zones to staged trips. Overlapping zones resolve to the lowest id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.sql import first_matching_label, with_exprs
from quayside.operators.merge import update_where
from quayside.operators.spatial import ShapeIndex
from quayside.zones.shapes import with_geometry

TRIP_ENDS = ("pickup", "dropoff")
IS_MISSING_ZONE = "(pickup_locationid IS NULL OR dropoff_locationid IS NULL)"


def build_zone_index(shapes_df: DataFrame) -> ShapeIndex:
    """Build a spatial index of all valid shapes from the `location_id` and `shape_wkt` columns."""
    return ShapeIndex(
        with_geometry(shapes_df.select("location_id", "shape_wkt")), "location_id"
    )


def explode_trip_ends(trips_df: DataFrame, *columns: str) -> DataFrame:
    """Explode trips into one row per `trip_end` with `columns`, `x` and `y`, where `x` is not null."""
    end_structs = ", ".join(
        f"struct('{end}' AS trip_end, {end}_longitude AS x, {end}_latitude AS y)"
        for end in TRIP_ENDS
    )
    return trips_df.selectExpr(*columns, f"inline(array({end_structs}))").filter(
        "x IS NOT NULL"
    )


def find_containing_zones(trips_df: DataFrame, zones: ShapeIndex) -> DataFrame:
    """Run a point-in-polygon join, returning one row per trip, `trip_end` and containing zone."""
    located_df = zones.with_ids(
        explode_trip_ends(trips_df, "stage_id"), "x", "y", "zones"
    )
    return located_df.selectExpr(
        "stage_id", "trip_end", "explode(zones) AS location_id"
    )


def assign_zones(
    trips_df: DataFrame, zones: ShapeIndex, ends: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Add `<end>_location_id` and `<end>_origin`, resolving each trip end independently.

    The zone id comes from the source file if present ('source'), falls back to a lookup by
    coordinates ('computed'), and is otherwise null ('none').
    """
    for end in ends:
        source_column = f"{end}_locationid"
        located_df = _with_computed_zone(
            trips_df, zones, end, f"{source_column} IS NULL"
        )
        origin_conditions = {
            "source": f"{source_column} IS NOT NULL",
            "computed": f"_{end} IS NOT NULL",
        }
        trips_df = located_df.selectExpr(
            *trips_df.columns,
            f"coalesce({source_column}, _{end}) AS {end}_location_id",
            f"{first_matching_label(origin_conditions, default='none')} AS {end}_origin",
        )
    return trips_df


def backfill_zones(trips_df: DataFrame, zones: ShapeIndex) -> DataFrame:
    """Recompute both zone ids for trips missing either one, and flag those trips as `backfilled`.

    Following the trip load's rule, such a trip gets zones only if both of its points fall inside
    a zone, so a trip's two ids are either both set or both null.
    """
    located_df = with_exprs(trips_df, backfilled=IS_MISSING_ZONE)
    for end in TRIP_ENDS:
        located_df = _with_computed_zone(located_df, zones, end, "backfilled")
    both_matched = "_pickup IS NOT NULL AND _dropoff IS NOT NULL"
    updates = {
        f"{end}_locationid": f"IF({both_matched}, _{end}, NULL)" for end in TRIP_ENDS
    }
    return update_where(located_df, "backfilled", **updates).drop("_pickup", "_dropoff")


def _with_computed_zone(
    trips_df: DataFrame, zones: ShapeIndex, end: str, condition: str
) -> DataFrame:
    x_expr = f"IF({condition}, {end}_longitude, NULL)"
    return zones.with_lowest_id(trips_df, x_expr, f"{end}_latitude", f"_{end}")
