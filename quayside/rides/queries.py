"""Entry points for running the ride jobs on a directory of raw tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql import with_exprs
from quayside.plans.parallel import run_concurrently
from quayside.plans.scratch import materialize
from quayside.rides import activity, formats, load, reports, taxis, tips
from quayside.rides.raw import read_geography_lookups
from quayside.sources.raw import read_lookup_file, read_raw
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse


def ride_field_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported row's timestamps, amounts and tracts, listing the fields that fail."""
    return formats.cast_fields(
        _read_rides(spark, data_dir).select("row_id", *formats.CAST_EXPRS)
    )


def ride_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports into five dimensions and a fact table with one row per trip."""
    warehouse = Warehouse.temporary(spark)
    load.load_star_schema(
        warehouse,
        _read_rides(spark, data_dir),
        *read_geography_lookups(spark, data_dir)
    )
    return load.read_trips(warehouse).drop(*formats.ARRIVAL_ORDER_COLUMNS)


def ride_unseen_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the taxis in each export that do not appear in any earlier export."""
    return reports.find_unseen_taxis(_read_rides(spark, data_dir))


def ride_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate trip ids, separating exact duplicates from conflicting versions."""
    return reports.find_key_violations(_read_rides(spark, data_dir))


def ride_company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank taxi companies by monthly revenue."""
    return reports.compute_company_revenue(_read_rides(spark, data_dir))


def ride_area_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups with a masked or unlisted census tract per community area."""
    return reports.summarize_area_masking(
        _read_rides(spark, data_dir), *read_geography_lookups(spark, data_dir)
    )


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each taxi's rides into shifts, with revenue and occupied time."""
    return taxis.sessionize_shifts(_read_rides(spark, data_dir))


def taxi_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each taxi's company history with validity intervals."""
    return taxis.build_company_history(_read_rides(spark, data_dir))


def taxi_fleet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxis into fleets, the connected components of the taxi-company graph."""
    return taxis.assign_fleets(_read_rides(spark, data_dir))


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct taxis and trips by export and area from persisted summaries."""
    warehouse = Warehouse.temporary(spark)
    activity.summarize_exports(warehouse, _read_rides(spark, data_dir))
    return activity.estimate_active_taxis(warehouse)


def ride_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tip probability model on rides before June 2016 and score the later rides."""
    return tips.predict_tips(_read_rides(spark, data_dir), first_day=date(2016, 6, 1))


def _read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "city_rides")
