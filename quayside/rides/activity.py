"""Approximate distinct taxi and trip counts across exports and areas, using stored sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions import sketches
from quayside.functions.sql import exprs
from quayside.rides.dimensions import MASKED_ID
from quayside.rides.tables import SUMMARIES
from quayside.sources.warehouse import Warehouse


def summarize_exports(warehouse: Warehouse, rides: DataFrame) -> None:
    """Write a summary per export and pickup area, leaving other exports' partitions unchanged."""
    area_col = expr(f"coalesce(pickup_community_area, {MASKED_ID}) AS area_id")
    summaries = rides.groupBy("export_date", area_col).agg(
        *exprs(
            "count(*) AS row_count",
            f"{sketches.distinct_sketch('taxi_id')} AS taxis",
            f"{sketches.distinct_sketch('trip_id')} AS trips",
        )
    )
    warehouse.replace_partitions(SUMMARIES, summaries)


def estimate_active_taxis(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct taxis and trips per export and area, per export, per area and overall.

    A null grouping key marks a total over all values of that key.
    """
    summaries = warehouse.read(SUMMARIES)
    measures = exprs(
        "coalesce(sum(row_count), 0) AS row_count",
        f"{sketches.estimate_distinct(sketches.union_sketches('taxis'))} AS approx_taxis",
        f"{sketches.estimate_distinct(sketches.union_sketches('trips'))} AS approx_trips",
    )
    keys = ["export_date", "area_id"]
    group_estimates = summaries.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *measures
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when the input is empty.
    return group_estimates.unionByName(
        summaries.agg(*measures), allowMissingColumns=True
    )
