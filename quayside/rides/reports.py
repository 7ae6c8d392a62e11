"""Reports on staged ride exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr

from quayside.functions.dates import month_start
from quayside.functions.sql import (
    exprs,
    first_matching_label,
    money_sum,
    safe_divide,
    with_exprs,
)
from quayside.operators.ordering import with_running_weight
from quayside.plans.scratch import checkpoint
from quayside.rides import dimensions
from quayside.rides.formats import ARRIVAL_ORDER_COLUMNS, TRACT_CSV, get_first_versions
from quayside.sources.csv import parse_lines, filter_valid_records


def find_key_violations(rides: DataFrame) -> DataFrame:
    """Find null and duplicate trip ids, classifying duplicates as identical or conflicting."""
    data_columns = [name for name in rides.columns if name not in ARRIVAL_ORDER_COLUMNS]
    versions = rides.groupBy(*data_columns).agg(
        *exprs(
            "count(*) AS copies",
            "min(export_date) AS first",
            "max(export_date) AS last",
        )
    )
    violation_expr = first_matching_label(
        {"null_key": "trip_id IS NULL", "repeat": "count(*) = 1"}, "conflict"
    )
    trips = versions.groupBy("trip_id").agg(
        *exprs(
            f"{violation_expr} AS violation",
            "sum(copies) AS row_count",
            "count(*) AS version_count",
            "min(first) AS first_export",
            "max(last) AS last_export",
        )
    )
    return trips.filter("row_count > 1 OR trip_id IS NULL")


def find_unseen_taxis(rides: DataFrame) -> DataFrame:
    """Return each export's taxis that are `NOT IN` any earlier export, with their row counts.

    Under SQL's three-valued logic, a null id is unseen only if no earlier export has a non-null id.
    Any other id is unseen in its first export, so no self-join across exports is needed.
    """
    counts = rides.groupBy("export_date", "taxi_id").agg(expr("count(*) AS row_count"))
    counts = checkpoint(counts)
    non_null_counts = counts.filter("taxi_id IS NOT NULL")
    first_seen_counts = non_null_counts.groupBy("taxi_id").agg(
        *exprs(
            "min(export_date) AS export_date",
            "min_by(row_count, export_date) AS row_count",
        )
    )
    first_non_null_date = non_null_counts.agg(F.min("export_date")).scalar()
    null_counts = counts.filter("taxi_id IS NULL").filter(
        col("export_date") <= coalesce(first_non_null_date, col("export_date"))
    )
    return null_counts.unionByName(first_seen_counts)


def compute_company_revenue(rides: DataFrame) -> DataFrame:
    """Aggregate rides, taxis, revenue and tips by company and month, ranking by monthly revenue."""
    totals = (
        get_first_versions(
            rides, "trip_start_timestamp", "company", "taxi_id", "trip_total", "tips"
        )
        .filter("trip_start_timestamp IS NOT NULL")
        .groupBy(
            expr(f"{month_start('trip_start_timestamp')} AS ride_month"),
            expr(f"{dimensions.COMPANY.value} AS company"),
        )
        .agg(
            *exprs(
                "count(*) AS rides",
                "count(DISTINCT taxi_id) AS taxis",
                f"{money_sum('trip_total')} AS revenue",
                f"{money_sum('tips')} AS tip_total",
            )
        )
    )
    ranked = with_running_weight(
        totals, ["ride_month"], [desc_nulls_last("revenue")], "1"
    )
    return ranked.selectExpr(
        *totals.columns, "IF(revenue IS NULL, NULL, weight_before + 1) AS revenue_rank"
    )


def summarize_area_masking(
    rides: DataFrame, tract_lines: DataFrame, area_lines: DataFrame
) -> DataFrame:
    """Count pickups per community area whose census tract is masked or missing from the lookup."""
    flagged_rides = with_exprs(
        rides,
        community_area_id=f"coalesce(pickup_community_area, {dimensions.MASKED_ID})",
        masked="pickup_census_tract IS NULL",
    )
    group_columns = ["community_area_id", "masked", "pickup_census_tract"]
    tract_lookup = filter_valid_records(parse_lines(tract_lines, TRACT_CSV)).selectExpr(
        "geoid10 AS pickup_census_tract", "true AS listed"
    )
    is_unlisted = "pickup_census_tract IS NOT NULL AND listed IS NULL"
    counts = (
        get_first_versions(flagged_rides, *group_columns)
        .groupBy(*group_columns)
        .count()
        .join(tract_lookup.distinct(), "pickup_census_tract", "left")
        .groupBy("community_area_id")
        .agg(
            *exprs(
                "sum(count) AS rides",
                "sum(IF(masked, count, 0)) AS masked_rides",
                f"sum(IF({is_unlisted}, count, 0)) AS unlisted_rides",
            )
        )
    )
    areas = dimensions.community_areas(area_lines).join(
        counts, "community_area_id", "left"
    )
    return with_exprs(
        areas.fillna(0), masked_share=safe_divide("masked_rides", "rides")
    )
