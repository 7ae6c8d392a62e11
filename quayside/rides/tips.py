"""Predict the probability that a ride has a recorded tip."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quayside.functions.dates import date_literal
from quayside.functions.sql import exprs
from quayside.operators.joins import lookup_join
from quayside.plans.scratch import materialize
from quayside.rides.formats import get_first_versions

# Smoothing weight: above this many rides, a company's tip rate outweighs the payment type prior.
_PRIOR_RIDES = 200


def predict_tips(rides: DataFrame, first_day: date) -> DataFrame:
    """Train on rides before `first_day` and score rides on or after it.

    Cash tips are rarely recorded, so payment type is the strongest predictor. The model uses its
    tip rate as a prior (or the overall rate for an unseen type) to smooth the company's tip rate.
    """
    trips = get_first_versions(
        rides, "trip_start_timestamp", "tips", "payment_type", "company"
    )
    # Hashing gives compact join keys and treats null as a regular category.
    trips = materialize(
        trips.dropna(subset=["trip_start_timestamp", "tips"]).selectExpr(
            "trip_id",
            "tips > 0 AS tipped",
            f"CAST(trip_start_timestamp AS DATE) >= {date_literal(first_day)} AS is_new",
            "xxhash64(payment_type) AS payment",
            "xxhash64(company) AS company",
        )
    )
    company_counts = materialize(
        trips.filter("NOT is_new")
        .groupBy("payment", "company")
        .agg(*exprs("count(*) AS own_rides", "count_if(tipped) AS own_tips"))
    )
    tip_rate_expr = "sum(own_tips) / sum(own_rides)"
    payment_rates = company_counts.groupBy("payment").agg(
        expr(f"{tip_rate_expr} AS payment_share")
    )
    overall_rate = company_counts.selectExpr(
        f"coalesce({tip_rate_expr}, 0.5D)"
    ).scalar()

    scored = lookup_join(
        trips.filter("is_new"), materialize(payment_rates), ["payment"]
    )
    scored = lookup_join(scored, company_counts, ["payment", "company"]).fillna(
        0, ["own_rides", "own_tips"]
    )
    return scored.withColumn(
        "prior", coalesce("payment_share", overall_rate)
    ).selectExpr(
        "trip_id",
        "tipped",
        f"(own_tips + {_PRIOR_RIDES} * prior) / (own_rides + {_PRIOR_RIDES}) AS tip_probability",
    )
