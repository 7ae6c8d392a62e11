"""Trip demand per cell of the stored zone grid."""

from pyspark.sql import DataFrame

from quayside.functions.sql import exprs, money_sum
from quayside.operators.grid import segment_id_sql
from quayside.operators.joins import lookup_join
from quayside.operators.spatial import ShapeIndex
from quayside.plans.scratch import materialize
from quayside.sources.warehouse import Warehouse
from quayside.zones.dimension import GRID_CELLS, GRID_SHAPES
from quayside.zones.locate import explode_trip_ends
from quayside.zones.shapes import SHAPE_KEY


def compute_cell_demand(warehouse: Warehouse, trips_df: DataFrame) -> DataFrame:
    """Aggregate pickups, drop-offs and pickup revenue for each non-empty grid cell.

    A point counts in one cell of every shape that contains it. Zone ids in the trips are ignored.
    """
    shape_key_expr = f"struct({', '.join(SHAPE_KEY)}) AS shape"
    index = ShapeIndex(
        warehouse.read(GRID_SHAPES).selectExpr(shape_key_expr, "geometry"), "shape"
    )
    bound_exprs = (
        f"{agg}({agg}_{axis}) AS {agg}_{axis}"
        for axis in "xy"
        for agg in ("min", "max")
    )
    bounds_df = materialize(
        warehouse.read(GRID_CELLS).groupBy(*SHAPE_KEY).agg(*exprs(*bound_exprs))
    )

    located_df = index.with_ids(
        explode_trip_ends(trips_df, "total_amount"), "x", "y", "shapes"
    )
    revenue_expr = money_sum("IF(trip_end = 'pickup', total_amount, NULL)")
    return (
        lookup_join(
            located_df.selectExpr("*", "inline(shapes)").drop("shapes"),
            bounds_df,
            SHAPE_KEY,
            "inner",
        )
        .groupBy(*SHAPE_KEY, *exprs(f"{segment_id_sql('x', 'y')} AS segment_id"))
        .agg(
            *exprs(
                "count_if(trip_end = 'pickup') AS pickups",
                "count_if(trip_end = 'dropoff') AS dropoffs",
                f"{revenue_expr} AS amount_total",
            )
        )
    )
