"""Prepare trip load inputs from a directory of raw tables."""

from pyspark.sql import SparkSession

from quayside.cabs.manifest import URL_FILE, refresh_manifest
from quayside.operators.spatial import ShapeIndex
from quayside.plans.parallel import run_concurrently
from quayside.sources.raw import read_lookup_file, read_raw
from quayside.sources.warehouse import Warehouse
from quayside.zones.dimension import LOOKUP_FILE, filter_shapes_by_lookup
from quayside.zones.locate import build_zone_index


def build_listed_zone_index(spark: SparkSession, data_dir: str) -> ShapeIndex:
    """Build a spatial index of the zones included in the zone dimension."""
    lookup_lines = read_lookup_file(spark, data_dir, LOOKUP_FILE)
    return build_zone_index(
        filter_shapes_by_lookup(read_raw(spark, data_dir, "zone_shapes"), lookup_lines)
    )


def prepare_trip_load(warehouse: Warehouse, data_dir: str) -> ShapeIndex:
    """Refresh the manifest from the URL list and return the `build_listed_zone_index` result."""
    spark = warehouse.spark
    urls = read_lookup_file(spark, data_dir, URL_FILE)
    zones, _ = run_concurrently(
        spark,
        lambda: build_listed_zone_index(spark, data_dir),
        lambda: refresh_manifest(warehouse, urls),
    )
    return zones
