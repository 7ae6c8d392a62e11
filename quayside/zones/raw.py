"""Read the zone jobs' inputs from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.spatial import ShapeIndex
from quayside.sources.raw import read_raw
from quayside.zones.locate import assign_zones, build_zone_index


def build_raw_zone_index(spark: SparkSession, data_dir: str) -> ShapeIndex:
    """Build a spatial index of all valid shapes, including those missing from the zone lookup."""
    return build_zone_index(read_raw(spark, data_dir, "zone_shapes"))


def read_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged trips with all their columns, and assign pickup and drop-off zones."""
    trips_df = read_raw(spark, data_dir, "cab_trips_staged")
    return assign_zones(trips_df, build_raw_zone_index(spark, data_dir))
