"""Entry points that run the zone jobs on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.raw import read_lookup_file, read_raw
from quayside.sources.warehouse import Warehouse
from quayside.zones import demand, dimension, hotspots, locate, shapes
from quayside.zones.raw import read_trips_with_zones, build_raw_zone_index


def zone_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid polygon WKT, and return each valid shape's structure and bounding box."""
    return shapes.describe_shapes(read_raw(spark, data_dir, "zone_shapes"))


def zone_boundary_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the boundary vertices of every zone and the corners of its bounding box."""
    return shapes.extract_boundary_vertices(read_raw(spark, data_dir, "zone_shapes"))


def zone_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension from the lookup file and the shapes."""
    warehouse = Warehouse.temporary(spark)
    lookup_lines_df = read_lookup_file(spark, data_dir, dimension.LOOKUP_FILE)
    dimension.build_zones(
        warehouse, lookup_lines_df, read_raw(spark, data_dir, "zone_shapes")
    )
    return warehouse.read(dimension.ZONES).drop("geometry")


def zone_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store 625 grid cells per shape using the SQL table function `box_grid`."""
    warehouse = Warehouse.temporary(spark)
    dimension.build_grid_cells(warehouse, read_raw(spark, data_dir, "zone_shapes"))
    return warehouse.read(dimension.GRID_CELLS)


def zone_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each zone in the lookup file to its grid, and return the covered fraction per cell."""
    warehouse = Warehouse.temporary(spark)
    lookup_lines_df = read_lookup_file(spark, data_dir, dimension.LOOKUP_FILE)
    zones_df = dimension.filter_shapes_by_lookup(
        read_raw(spark, data_dir, "zone_shapes"), lookup_lines_df
    )
    dimension.build_grid_pieces(warehouse, zones_df)
    return warehouse.read(dimension.GRID_PIECES).drop("geometry")


def zone_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map trips to the stored grid, and aggregate pickups, drop-offs and revenue per cell."""
    warehouse = Warehouse.temporary(spark)
    dimension.build_grid_cells(warehouse, read_raw(spark, data_dir, "zone_shapes"))
    return demand.compute_cell_demand(
        warehouse, read_raw(spark, data_dir, "cab_trips_staged")
    )


def point_in_zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every pickup and drop-off point to all zones that contain it."""
    zone_index = build_raw_zone_index(spark, data_dir)
    return locate.find_containing_zones(
        read_raw(spark, data_dir, "cab_trips_staged"), zone_index
    )


def trip_zone_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a pickup and a drop-off zone to every staged trip, recording the source of each."""
    return read_trips_with_zones(spark, data_dir).select(
        "stage_id",
        "pickup_location_id",
        "pickup_origin",
        "dropoff_location_id",
        "dropoff_origin",
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pickup points into twenty demand hotspots."""
    trips_df = read_raw(spark, data_dir, "cab_trips_staged")
    return hotspots.find_hotspots(trips_df, read_raw(spark, data_dir, "zone_shapes"))
