"""Fare regression model for imputing missing fares and detecting incorrect charges."""

from datetime import date

from pyspark.sql import DataFrame

from quayside.cabs.codes import LOOKUPS
from quayside.functions.dates import date_literal, seconds_between
from quayside.operators.regression import fit_segmented_regression

# Trips and fares outside these limits are treated as meter errors.
_PLAUSIBLE_TRIP = """trip_distance > 0 AND trip_distance <= 200
    AND dropoff_datetime > pickup_datetime
    AND dropoff_datetime - pickup_datetime <= INTERVAL 6 HOURS"""
_PLAUSIBLE_FARE = "fare_amount > 0 AND fare_amount <= 500"


def predict_fares(trips: DataFrame, first_month: date) -> DataFrame:
    """Train on files before `first_month` and predict fares for files from that month onward.

    Like a taximeter, the model has a base fare plus per-mile and per-minute rates per rate code.
    """
    valid_trips = trips.filter(_PLAUSIBLE_TRIP).selectExpr(
        "*", f"{seconds_between('pickup_datetime', 'dropoff_datetime')} / 60 AS minutes"
    )
    in_prediction_period = f"file_month >= {date_literal(first_month)}"
    model = fit_segmented_regression(
        valid_trips.filter(f"NOT {in_prediction_period} AND {_PLAUSIBLE_FARE}"),
        label="fare_amount",
        features=["trip_distance", "minutes"],
        segment="rate_code_id",
        segments=range(1, len(LOOKUPS["rate_code"]) + 1),
    )
    return valid_trips.filter(in_prediction_period).selectExpr(
        "stage_id",
        "fare_amount",
        f"greatest({model.prediction()}, 0D) AS predicted_fare",
    )
