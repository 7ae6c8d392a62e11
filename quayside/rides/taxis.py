"""Derive each taxi's shifts, company history and fleet from its rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from quayside.functions.sql import exprs
from quayside.operators.graphs import connected_components
from quayside.operators.joins import lookup_join
from quayside.operators.sequences import has_hot_key, find_consecutive_runs, sessionize
from quayside.plans.scratch import materialize
from quayside.rides.dimensions import UNKNOWN
from quayside.rides.formats import TIMESTAMP_COLUMNS, get_first_versions

SHIFT_BREAK_SECONDS = 2 * 60 * 60
SHIFT_SUM_COLUMNS = ["rides", "revenue"]


def get_ride_intervals(rides: DataFrame) -> DataFrame:
    """Return the trip id, taxi id, start and end times and revenue of each trip's first version."""
    trips = get_first_versions(rides, "taxi_id", *TIMESTAMP_COLUMNS, "trip_total")
    return trips.toDF("trip_id", "taxi_id", "start_time", "end_time", "revenue")


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Keep intervals with a taxi id and a non-negative duration, setting `rides` to 1 on each."""
    valid_intervals = intervals.filter("taxi_id IS NOT NULL AND end_time >= start_time")
    return valid_intervals.selectExpr(
        "taxi_id", "start_time", "end_time", "1L AS rides", "revenue"
    )


def sessionize_shifts(rides: DataFrame) -> DataFrame:
    """Sessionize each taxi's rides into shifts, splitting on gaps of two hours or more."""
    intervals = filter_valid_intervals(get_ride_intervals(rides))
    is_skewed = has_hot_key(rides, "taxi_id")
    shifts = sessionize(
        intervals,
        "taxi_id",
        SHIFT_BREAK_SECONDS,
        SHIFT_SUM_COLUMNS,
        "busy_seconds",
        busy_keys=is_skewed,
    )
    return shifts.selectExpr(
        "taxi_id",
        "start_time AS shift_start",
        "end_time AS shift_end",
        "rides",
        "CAST(revenue AS DECIMAL(20,2)) AS revenue",
        "busy_seconds",
    )


def build_company_history(rides: DataFrame) -> DataFrame:
    """Return each taxi's consecutive periods with one company. Rejoining starts a new period."""
    columns = ["taxi_id", "trip_start_timestamp", "landing_id", "company"]
    trips = get_first_versions(
        rides.withColumn("landing_id", col("row_id")), *columns
    ).dropna()
    periods = find_consecutive_runs(
        trips, "taxi_id", "trip_start_timestamp", "landing_id", "company"
    )
    return periods.withColumnsRenamed({"run_no": "spell_no", "events": "rides"})


def assign_fleets(rides: DataFrame) -> DataFrame:
    """Assign each taxi to a fleet, its connected component in the taxi-company graph.

    Only taxis with multiple companies connect companies, so components are computed on the much
    smaller company graph, where such a taxi adds an edge from each of its companies to the one
    that sorts first.
    """
    taxi_companies = rides.filter("taxi_id IS NOT NULL").selectExpr(
        "taxi_id", f"nullif(company, '{UNKNOWN}') AS company"
    )
    taxi_companies = materialize(taxi_companies.distinct())
    taxis = materialize(
        taxi_companies.groupBy("taxi_id").agg(F.min("company").alias("home"))
    )
    edges = lookup_join(taxi_companies, taxis, ["taxi_id"]).selectExpr(
        "company AS src", "home AS dst"
    )
    components = connected_components(edges).toDF("company", "fleet")

    def with_fleet(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, ["company"]).withColumn(
            "fleet", coalesce("fleet", "company")
        )

    fleet_taxis = with_fleet(
        taxis.filter("home IS NOT NULL").toDF("taxi_id", "company")
    )
    fleet_companies = with_fleet(taxi_companies.select("company").dropna().distinct())
    fleet_sizes = (
        fleet_taxis.unionByName(fleet_companies, allowMissingColumns=True)
        .groupBy("fleet")
        .agg(
            *exprs(
                "min(taxi_id) AS fleet_id",
                "count(taxi_id) AS fleet_taxis",
                "count(*) - count(taxi_id) AS fleet_companies",
            )
        )
    )
    singletons = taxis.filter("home IS NULL").selectExpr(
        "taxi_id", "taxi_id AS fleet_id", "1L AS fleet_taxis", "0L AS fleet_companies"
    )
    return singletons.union(
        lookup_join(fleet_taxis, materialize(fleet_sizes), ["fleet"]).select(
            *singletons.columns
        )
    )
