"""Reports on staged trips. All reports include duplicate and late-arriving trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.cabs.codes import LOOKUPS, normalize_payment_type
from quayside.cabs.layouts import AMOUNT_COLUMNS
from quayside.functions.dates import month_start
from quayside.functions.sql import (
    exprs,
    first_matching_label,
    money_sum,
    safe_divide,
    with_exprs,
)

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def file_quality(trips: DataFrame) -> DataFrame:
    """Count duplicate, out-of-month and implausible trips per file."""
    charges = " + ".join(
        f"coalesce({name}, 0)" for name in AMOUNT_COLUMNS if name != "total_amount"
    )
    checks = {
        "late_trips": f"{month_start('pickup_datetime')} < {month_start('file_month')}",
        "future_trips": f"{month_start('pickup_datetime')} > {month_start('file_month')}",
        "reversed_trips": "dropoff_datetime < pickup_datetime",
        "zero_point_trips": """pickup_longitude = 0 AND pickup_latitude = 0
            OR dropoff_longitude = 0 AND dropoff_latitude = 0""",
        "negative_trips": "total_amount < 0",
        "unbalanced_trips": f"total_amount <> {charges}",
    }
    dedup_cols = [name for name in trips.columns if name != "stage_id"]
    distinct_trips = trips.groupBy(*dedup_cols).agg(expr("count(*) AS copies"))
    return distinct_trips.groupBy("file_id").agg(
        *exprs(
            "sum(copies) AS trips",
            "sum(copies - 1) AS repeated_trips",
            *(
                f"sum(IF({condition}, copies, 0)) AS {name}"
                for name, condition in checks.items()
            ),
        )
    )


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Sum trips, passengers and revenue by pickup month, cab type and normalized payment type."""
    sums = {
        "fare_total": "fare_amount",
        "tip_total": "tip_amount",
        "amount_total": "total_amount",
    }
    # Raw payment types have low cardinality, so normalize after pre-aggregating, not per trip.
    pre_aggregated = trips.groupBy(
        expr(f"{month_start('pickup_datetime')} AS pickup_month"),
        "vendor_type",
        "payment_type",
    ).agg(
        *exprs(
            "count(*) AS trips",
            "sum(passenger_count) AS passengers",
            *(f"sum({amount}) AS {name}" for name, amount in sums.items()),
        )
    )
    totals = (
        with_exprs(pre_aggregated, payment_type=normalize_payment_type("payment_type"))
        .groupBy("pickup_month", "vendor_type", "payment_type")
        .agg(
            *exprs(
                "sum(trips) AS trips",
                "sum(passengers) AS passengers",
                *(f"{money_sum(name)} AS {name}" for name in sums),
            )
        )
    )
    return with_exprs(totals, tip_rate=safe_divide("tip_total", "fare_total"))


def operator_share(trips: DataFrame) -> DataFrame:
    """Return trip count and market share per operator for each day with trips, including zeros."""
    operators = {
        "yellow": "vendor_type = 'yellow'",
        "green": "vendor_type = 'green'",
        **{
            code: f"vendor_type = 'fhvhv' AND hvfhs_license_num = '{code}'"
            for code in LOOKUPS["license"]
        },
    }
    codes = [*operators, "other"]
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .selectExpr(
            "CAST(pickup_datetime AS DATE) AS pickup_date",
            f"{first_matching_label(operators, default='other')} AS operator",
        )
        .groupBy("pickup_date")
        .agg(
            *exprs(
                "count(*) AS total",
                *(f"count_if(operator = '{c}') AS {c}" for c in codes),
            )
        )
        .unpivot(["pickup_date", "total"], codes, "operator_code", "trips")
        .selectExpr(
            "pickup_date", "operator_code", "trips", "trips / total AS market_share"
        )
    )


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate median, 90th and 99th percentile fares by cab type and hour of day."""
    quantiles = (
        f"percentile_approx(fare_amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        trips.filter("pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL")
        .groupBy("vendor_type", expr("hour(pickup_datetime) AS pickup_hour"))
        .agg(*exprs("count(*) AS trips", f"{quantiles} AS q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
