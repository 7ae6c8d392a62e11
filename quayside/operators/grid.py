"""Split shapes into a regular grid over their bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import geometry
from quayside.functions.sql import prevent_filter_pushdown, with_exprs
from quayside.plans.parallel import get_parallelism

CELLS_PER_SIDE = 25

# Points within this distance below a grid line, in cell widths, snap to the line.
_LINE_TOLERANCE = 0.000001


def _grid_line_sql(axis: str, line_index: str, cells_per_side: int) -> str:
    """Return SQL for a grid line's coordinate. The last uses the box edge to avoid a rounding gap."""
    low, high = f"min_{axis}", f"max_{axis}"
    interpolated = f"{low} + ({high} - {low}) * ({line_index}) / {cells_per_side}"
    return f"IF({line_index} = {cells_per_side}, {high}, {interpolated})"


def _cell_struct_sql(index: str, cells_per_side: int) -> str:
    """Return SQL for a cell's struct. `index` is zero-based and row-major from the bottom left."""
    column = f"{index} % {cells_per_side}"
    row = f"{index} DIV {cells_per_side}"
    bounds = {
        "min_x": _grid_line_sql("x", column, cells_per_side),
        "max_x": _grid_line_sql("x", f"{column} + 1", cells_per_side),
        "min_y": _grid_line_sql("y", row, cells_per_side),
        "max_y": _grid_line_sql("y", f"{row} + 1", cells_per_side),
    }
    fields = {
        "segment_id": f"{index} + 1",
        **bounds,
        "cell_wkt": geometry.box_wkt(**bounds),
    }
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def with_bounds(shapes: DataFrame) -> DataFrame:
    """Add the bounding box of each `geometry` as `min_x`, `max_x`, `min_y` and `max_y`."""
    return with_exprs(shapes, **geometry.bounds(geometry.vertices("geometry")))


def register_box_grid(
    spark: SparkSession, cells_per_side: int = CELLS_PER_SIDE
) -> None:
    """Register `box_grid(min_x, max_x, min_y, max_y)`, the SQL table function behind `grid_cells`.

    For example: `SELECT name, c.* FROM boxes, LATERAL box_grid(west, east, south, north) AS c`.
    """
    cells = f"transform(sequence(0, {cells_per_side**2 - 1}), i -> {_cell_struct_sql('i', cells_per_side)})"
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION
        box_grid(min_x DOUBLE, max_x DOUBLE, min_y DOUBLE, max_y DOUBLE)
        RETURNS TABLE RETURN SELECT * FROM inline({cells})""")


def grid_cells(
    shapes: DataFrame, keys: Sequence[str], cells_per_side: int = CELLS_PER_SIDE
) -> DataFrame:
    """Return all cells of each shape's bounding box, with `segment_id`, bounds and `cell_wkt`."""
    register_box_grid(shapes.sparkSession, cells_per_side)
    return shapes.sparkSession.sql(
        f"""SELECT {", ".join([*keys, "cell.*"])}
        FROM {{boxes}}, LATERAL box_grid(min_x, max_x, min_y, max_y) AS cell""",
        boxes=with_bounds(shapes),
    )


def segment_id_sql(x: str, y: str, cells_per_side: int = CELLS_PER_SIDE) -> str:
    """Return SQL for a point's `segment_id` within the box `min_x`, `max_x`, `min_y`, `max_y`.

    A point on a grid line is assigned to the higher-numbered cell.
    """

    def band_index_sql(coordinate: str, axis: str) -> str:
        offset = f"try_divide({coordinate} - min_{axis}, (max_{axis} - min_{axis}) / {cells_per_side})"
        return f"least(floor({offset} + {_LINE_TOLERANCE}D), {cells_per_side - 1})"

    return f"int({band_index_sql(y, 'y')} * {cells_per_side} + {band_index_sql(x, 'x')} + 1)"


def clip_to_grid(
    shapes: DataFrame, keys: Sequence[str], cells_per_side: int = CELLS_PER_SIDE
) -> DataFrame:
    """Clip shapes to the cells they intersect, returning `segment_id`, `geometry`, `covered_share`.

    Shapes are clipped to grid rows and then to cells, so each vertex is processed once per row and
    once per column rather than once per cell. A complex shape's grid rows are spread across tasks.
    """

    def explode_bands(df: DataFrame, band_col: str) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(0, {cells_per_side - 1})) AS {band_col}"
        )

    def clip_along_axis(df: DataFrame, axis: str, band_col: str) -> DataFrame:
        bands_df = with_exprs(
            df,
            _low=_grid_line_sql(axis, band_col, cells_per_side),
            _high=_grid_line_sql(axis, f"{band_col} + 1", cells_per_side),
        )
        clipped_df = with_exprs(
            bands_df, geometry=geometry.clip_to_band("geometry", axis, "_low", "_high")
        )
        return prevent_filter_pushdown(clipped_df, "geometry").filter(
            "size(geometry) > 0"
        )

    bounded_df = with_bounds(shapes).filter("max_x > min_x AND max_y > min_y")
    grid_rows_df = clip_along_axis(
        explode_bands(bounded_df, "_row").repartition(
            get_parallelism(shapes), *keys, "_row"
        ),
        "y",
        "_row",
    )
    cells_df = clip_along_axis(explode_bands(grid_rows_df, "_column"), "x", "_column")
    cell_area = f"((max_x - min_x) * (max_y - min_y) / {cells_per_side**2})"
    coverage_df = cells_df.selectExpr(
        *keys,
        f"_row * {cells_per_side} + _column + 1 AS segment_id",
        "geometry",
        f"{geometry.area('geometry')} / {cell_area} AS covered_share",
    )
    return prevent_filter_pushdown(coverage_df, "covered_share")
