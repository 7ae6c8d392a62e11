"""The zone dimension table, its spatial index and its two grids."""

from pyspark.sql import DataFrame

from quayside.functions import fields
from quayside.functions.geometry import GEOMETRY_TYPE
from quayside.operators import grid
from quayside.operators.spatial import (
    ShapeIndex,
    StoredShapeIndex,
    define_index_table,
    compute_shapes_digest,
)
from quayside.plans.parallel import repartition_if_small, run_concurrently
from quayside.sources.csv import (
    REJECT_COLUMNS,
    CsvFormat,
    Layout,
    parse_lines,
    filter_valid_records,
    filter_rejects,
)
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse
from quayside.zones.shapes import SHAPE_KEY, deduplicate_shapes, with_geometry

LOOKUP_FILE = "zone_lookup.csv"
LOOKUP_CSV = CsvFormat(
    {
        "location_id": fields.digits(18),
        "borough": fields.TEXT,
        "zone_name": fields.TEXT,
        "service_zone": fields.TEXT,
    },
    required=["location_id"],
)

POLYGON_FILE = "zone_shapes.csv"
FILES = (LOOKUP_FILE, POLYGON_FILE)
POLYGON_CSV = CsvFormat(
    {
        "location_id": fields.digits(18),
        "zone_length": fields.SCIENTIFIC,
        "shape_wkt": fields.TEXT,
        "zone_area": fields.SCIENTIFIC,
        "zone_name": fields.TEXT,
        "borough": fields.TEXT,
    },
    layouts=[
        Layout(
            [
                "location_id",
                "zone_length",
                "shape_wkt",
                "zone_area",
                "zone_name",
                None,
                "borough",
            ]
        )
    ],
    separator=";",
)

ZONES = Table(
    "cabs",
    "zones",
    {
        "location_id": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
        "zone_length": "double",
        "zone_area": "double",
        "shape_wkt": "string",
        "geometry": GEOMETRY_TYPE,
    },
)
REJECTED_LINES = Table("cabs_stage", "rejected_zone_lines", REJECT_COLUMNS)
INVALID_SHAPES = Table("cabs_stage", "invalid_zone_shapes", POLYGON_CSV.columns)

_SHAPE_KEY = {"location_id": "bigint", "shape_no": "int"}
_CELL_KEY = {**_SHAPE_KEY, "segment_id": "int"}
GRID_SHAPES = Table(
    "cabs_stage", "zone_grid_shapes", {**_SHAPE_KEY, "geometry": GEOMETRY_TYPE}
)
GRID_CELLS = Table(
    "cabs_stage",
    "zone_grid_cells",
    {
        **_CELL_KEY,
        **dict.fromkeys(["min_x", "max_x", "min_y", "max_y"], "double"),
        "cell_wkt": "string",
    },
)
GRID_PIECES = Table(
    "cabs_stage",
    "zone_grid_pieces",
    {**_CELL_KEY, "covered_share": "double", "geometry": GEOMETRY_TYPE},
)
TILE_INDEX = define_index_table("cabs_stage", "zone_tiles")

TABLES = (
    ZONES,
    REJECTED_LINES,
    INVALID_SHAPES,
    GRID_SHAPES,
    GRID_CELLS,
    GRID_PIECES,
    TILE_INDEX,
)

# A clipped piece covering at most this fraction of its cell is treated as only touching the cell.
_SLIVER_THRESHOLD = 0.000001


def parse_lookup_records(lookup_lines_df: DataFrame) -> DataFrame:
    """Parse the zone lookup file and return its valid records, including duplicates."""
    return filter_valid_records(parse_lines(lookup_lines_df, LOOKUP_CSV))


def filter_shapes_by_lookup(
    shapes_df: DataFrame, lookup_lines_df: DataFrame
) -> DataFrame:
    """Return the shapes whose zone is in the lookup file. The valid ones make up the dimension."""
    return shapes_df.join(
        parse_lookup_records(lookup_lines_df), "location_id", "left_semi"
    )


def build_zones(
    warehouse: Warehouse,
    lookup_lines_df: DataFrame,
    shapes_df: DataFrame,
    rejected_shape_lines_df: DataFrame | None = None,
) -> None:
    """Overwrite the dimension with the valid shapes joined to the lookup records on `location_id`.

    The borough and service zone come from the lookup, the name, length and area from the shape.
    Malformed lines and invalid shapes are quarantined in separate tables.
    """
    rejected_df = filter_rejects(parse_lines(lookup_lines_df, LOOKUP_CSV))
    if rejected_shape_lines_df is not None:
        rejected_df = rejected_df.unionByName(rejected_shape_lines_df)
    lookup_df = parse_lookup_records(lookup_lines_df).select(
        "location_id", "borough", "service_zone"
    )
    parsed_df = with_geometry(shapes_df)
    zones_df = (
        parsed_df.filter("geometry IS NOT NULL")
        .drop("borough")
        .join(lookup_df, "location_id")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(ZONES, zones_df),
        lambda: warehouse.replace(REJECTED_LINES, rejected_df),
        lambda: warehouse.replace(INVALID_SHAPES, parsed_df.filter("geometry IS NULL")),
    )


def build_zones_from_shapes(warehouse: Warehouse, shapes_df: DataFrame) -> None:
    """Overwrite the dimension with valid shapes that have an id and a borough, without a lookup."""
    zones_df = with_geometry(shapes_df).dropna(
        subset=["location_id", "borough", "geometry"]
    )
    warehouse.replace(ZONES, zones_df)


def import_zone_files(
    warehouse: Warehouse, lookup_lines_df: DataFrame, polygon_lines_df: DataFrame
) -> None:
    """Build the dimension from the lookup and polygon files, and rebuild the grids if stale."""
    polygons_df = parse_lines(polygon_lines_df, POLYGON_CSV)
    build_zones(
        warehouse,
        lookup_lines_df,
        filter_valid_records(polygons_df),
        filter_rejects(polygons_df),
    )
    zones_df = warehouse.read(ZONES)
    digest = compute_shapes_digest(zones_df, "location_id")
    if any(warehouse.label(table) != digest for table in (GRID_CELLS, GRID_PIECES)):
        run_concurrently(
            warehouse.spark,
            lambda: build_grid_cells(warehouse, zones_df, digest),
            lambda: build_grid_pieces(warehouse, zones_df, digest),
        )


def build_grid_cells(
    warehouse: Warehouse, shapes_df: DataFrame, label: str | None = None
) -> None:
    """Overwrite the tables of numbered shapes and of unclipped cells over their bounding boxes."""
    warehouse.replace(GRID_SHAPES, deduplicate_shapes(shapes_df))
    cells_df = grid.grid_cells(
        repartition_if_small(warehouse.read(GRID_SHAPES)), SHAPE_KEY
    )
    warehouse.replace(GRID_CELLS, cells_df, label)


def build_grid_pieces(
    warehouse: Warehouse, shapes_df: DataFrame, label: str | None = None
) -> None:
    """Clip each shape to its grid cells, drop slivers, and overwrite the grid pieces table."""
    pieces_df = grid.clip_to_grid(deduplicate_shapes(shapes_df), SHAPE_KEY)
    warehouse.replace(
        GRID_PIECES, pieces_df.filter(f"covered_share > {_SLIVER_THRESHOLD}"), label
    )


def get_or_rebuild_index(warehouse: Warehouse) -> ShapeIndex:
    """Return the dimension's stored spatial index, rebuilding it first if the zones have changed."""
    return StoredShapeIndex(warehouse, TILE_INDEX, warehouse.read(ZONES), "location_id")


def require_zone_index(warehouse: Warehouse) -> ShapeIndex:
    """Return the index from `get_or_rebuild_index`, or raise `LookupError` if there are no zones."""
    if warehouse.read(ZONES).isEmpty():
        raise LookupError(
            f"there are no zones yet; land {LOOKUP_FILE} and {POLYGON_FILE} first"
        )
    return get_or_rebuild_index(warehouse)
