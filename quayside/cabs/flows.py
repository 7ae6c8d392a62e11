"""Origin-destination reports. Input trips must have zone ids from `assign_zones`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from quayside.functions.dates import seconds_between
from quayside.functions.sql import exprs, money_sum, with_exprs
from quayside.operators.graphs import random_walk_ranks, shortest_paths
from quayside.operators.merge import first_per_key
from quayside.operators.ordering import compute_median_bounds, top_per_key
from quayside.plans.scratch import checkpoint
from quayside.zones.locate import TRIP_ENDS

_ZONE_PAIR_KEY = ["pickup_location_id", "dropoff_location_id"]


def borough_flows(trips: DataFrame, zone_records: DataFrame) -> DataFrame:
    """Compute trips, revenue and share of the borough's pickups per cab type and borough pair."""
    zone_boroughs = zone_records.select("location_id", "line_id", "borough")
    boroughs = first_per_key(zone_boroughs, ["location_id"], ["line_id"])
    flows = trips.groupBy("vendor_type", *_ZONE_PAIR_KEY).agg(
        *exprs("count(*) AS trips", "sum(total_amount) AS amount_total")
    )
    for trip_end in TRIP_ENDS:
        zone_col = f"{trip_end}_location_id"
        borough_col = f"{trip_end}_borough"
        borough_lookup = boroughs.select("location_id", "borough").toDF(
            zone_col, borough_col
        )
        flows = flows.join(borough_lookup, zone_col, "left").fillna(
            "Unknown", borough_col
        )
    totals = flows.groupBy("vendor_type", "pickup_borough", "dropoff_borough").agg(
        *exprs("sum(trips) AS trips", f"{money_sum('amount_total')} AS amount_total")
    )
    return with_exprs(
        totals,
        pickup_share="trips / sum(trips) OVER (PARTITION BY vendor_type, pickup_borough)",
    )


def top_destinations(trips: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most frequent drop-off zones per pickup zone, with exact median durations."""
    durations = checkpoint(_count_trips_by_duration(trips))
    pair_counts = durations.groupBy(*_ZONE_PAIR_KEY).agg(F.sum("trips").alias("trips"))
    top_pairs = top_per_key(
        pair_counts, _ZONE_PAIR_KEY[:1], [desc("trips"), "dropoff_location_id"], limit
    )
    valid_durations = durations.filter("seconds > 0").join(
        top_pairs, _ZONE_PAIR_KEY, "left_semi"
    )
    return top_pairs.join(
        compute_median_bounds(valid_durations, _ZONE_PAIR_KEY, "seconds", "trips"),
        _ZONE_PAIR_KEY,
        "left",
    ).selectExpr(
        "pickup_location_id",
        "rank_no",
        "dropoff_location_id",
        "trips",
        "(lower_middle + upper_middle) / 2 AS median_seconds",
    )


def flow_ranks(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its trip-weighted PageRank."""
    edges = trips.dropna(subset=_ZONE_PAIR_KEY).groupBy(*_ZONE_PAIR_KEY).count()
    edges = checkpoint(edges.toDF("src", "dst", "weight"))
    trip_counts = (
        edges.selectExpr("weight", "posexplode(array(src, dst)) AS (side, node)")
        .groupBy("node")
        .agg(
            *exprs(
                "sum(weight * (1 - side)) AS trips_out",
                "sum(weight * side) AS trips_in",
            )
        )
    )
    return trip_counts.join(random_walk_ranks(edges, damping), "node").selectExpr(
        "node AS location_id", "trips_out", "trips_in", "rank AS flow_rank"
    )


def travel_times(trips: DataFrame, min_trips: int = 2) -> DataFrame:
    """Compute the shortest path by travel time between every pair of connected zones.

    An edge (leg) is a zone pair with at least `min_trips` trips of positive duration. Its cost is
    the lower median of those durations.
    """
    valid_durations = _count_trips_by_duration(trips).filter("seconds > 0")
    edges = compute_median_bounds(
        valid_durations, _ZONE_PAIR_KEY, "seconds", "trips"
    ).filter(f"value_count >= {min_trips}")
    paths = shortest_paths(
        edges.select(*_ZONE_PAIR_KEY, "lower_middle").toDF("src", "dst", "cost")
    )
    return paths.toDF("from_location_id", "to_location_id", "total_seconds", "legs")


def _count_trips_by_duration(trips: DataFrame) -> DataFrame:
    seconds = expr(
        f"{seconds_between('pickup_datetime', 'dropoff_datetime')} AS seconds"
    )
    return (
        trips.dropna(subset=_ZONE_PAIR_KEY)
        .groupBy(*_ZONE_PAIR_KEY, seconds)
        .agg(expr("count(*) AS trips"))
    )
