"""Parse and summarize the WKT geometries of zones."""

from pyspark.sql import DataFrame

from quayside.functions import geometry
from quayside.functions.sql import prevent_filter_pushdown, with_exprs
from quayside.operators.grid import with_bounds
from quayside.plans.parallel import repartition_if_small

SHAPE_KEY = ["location_id", "shape_no"]


def with_geometry(shapes_df: DataFrame) -> DataFrame:
    """Add a `geometry` column parsed from `shape_wkt`, null for invalid shapes."""
    parsed_df = with_exprs(
        repartition_if_small(shapes_df, "location_id"),
        geometry=geometry.from_wkt("shape_wkt"),
    )
    return prevent_filter_pushdown(parsed_df, "geometry")


def deduplicate_shapes(shapes_df: DataFrame) -> DataFrame:
    """Return the distinct valid shapes of each zone, numbered by `shape_no` in WKT order."""
    window_spec = "PARTITION BY location_id ORDER BY shape_wkt"
    return (
        with_geometry(
            shapes_df.filter("location_id IS NOT NULL").select(
                "location_id", "shape_wkt"
            )
        )
        .filter("geometry IS NOT NULL")
        .selectExpr(
            "*", f"shape_wkt <=> lag(shape_wkt) OVER ({window_spec}) AS is_repeat"
        )
        .filter("NOT is_repeat")
        .selectExpr(
            "location_id", f"row_number() OVER ({window_spec}) AS shape_no", "geometry"
        )
    )


def describe_shapes(shapes_df: DataFrame) -> DataFrame:
    """Return each row's validity flag and, for valid shapes, part counts and bounding box."""

    def size_sql(array_expr: str) -> str:
        return f"array_size({array_expr})"

    return with_bounds(with_geometry(shapes_df)).selectExpr(
        "location_id",
        "geometry IS NOT NULL AS is_valid",
        f"{size_sql('geometry')} AS polygon_count",
        f"{size_sql('flatten(geometry)')} - {size_sql('geometry')} AS hole_count",
        f"{size_sql(geometry.vertices('geometry'))} AS vertex_count",
        "min_x",
        "max_x",
        "min_y",
        "max_y",
    )


def extract_boundary_vertices(shapes_df: DataFrame) -> DataFrame:
    """Explode each distinct shape into one row per vertex, with its bounding box as polygon 0."""
    corners = geometry.box_corners("min_x", "max_x", "min_y", "max_y")
    bbox_expr = (
        f"array(array(array({', '.join(geometry.point(x, y) for x, y in corners)})))"
    )
    return (
        with_bounds(deduplicate_shapes(shapes_df))
        .selectExpr(
            *SHAPE_KEY, f"posexplode({bbox_expr} || geometry) AS (polygon_no, polygon)"
        )
        .selectExpr(
            *SHAPE_KEY, "polygon_no", "posexplode(polygon) AS (ring_index, ring)"
        )
        .selectExpr(
            *SHAPE_KEY, "polygon_no", "ring_index", "posexplode(ring) AS (index, point)"
        )
        .selectExpr(
            *SHAPE_KEY,
            "polygon_no",
            "ring_index + 1 AS ring_no",
            "index + 1 AS vertex_no",
            "point.*",
        )
    )
