"""Read the ride jobs' lookup files from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.rides.formats import AREA_FILE, TRACT_FILE
from quayside.sources.raw import read_lookup_file


def read_geography_lookups(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the raw lines of the census tract and community area files, in that order."""
    return [read_lookup_file(spark, data_dir, name) for name in (TRACT_FILE, AREA_FILE)]
