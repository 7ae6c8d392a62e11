"""Entry points that backfill each stream from a folder of raw tables and return its output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.cabs import tables as cab_tables
from quayside.cabs.manifest import URL_FILE
from quayside.cabs.raw import build_listed_zone_index, prepare_trip_load
from quayside.functions.sql import exprs, money_sum, with_exprs
from quayside.plans.drill import make_crash_once_hook
from quayside.plans.parallel import run_concurrently
from quayside.prescriptions import kinds
from quayside.prescriptions import tables as prescription_tables
from quayside.prescriptions.raw import store_all_files
from quayside.prescriptions.substances import get_or_init_substances
from quayside.rides.load import read_trips
from quayside.rides.raw import read_geography_lookups
from quayside.sales.queries import REPORT_DATE
from quayside.sources.raw import read_lookup_file, read_raw
from quayside.sources.tables import create_empty_df
from quayside.sources.warehouse import Warehouse
from quayside.streaming import cabs, prescriptions, rides, sales
from quayside.streaming.replay import (
    NUM_DELIVERIES,
    assign_delivery_by_key,
    assign_delivery_by_date,
    replay,
)
from quayside.zones.raw import build_raw_zone_index


def stream_cab_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip files as they land, and aggregate the stored trips by file and pickup zone."""
    warehouse = Warehouse.temporary(spark)
    zone_index = prepare_trip_load(warehouse, data_dir)
    lines_df = read_raw(spark, data_dir, "cab_trip_lines")
    replay(
        lines_df,
        assign_delivery_by_key("file_name"),
        partial(cabs.load_trip_lines, warehouse, zone_index),
    )
    return (
        warehouse.read(cab_tables.TRIPS)
        .groupBy("file_name", "pickup_location_id")
        .agg(
            *exprs("count(*) AS trips", f"{money_sum('total_amount')} AS amount_total")
        )
    )


def stream_cab_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files and their URL list out of order, simulate a crash, and report per file."""
    warehouse = Warehouse.temporary(spark)
    zone_index = build_listed_zone_index(spark, data_dir)
    urls_df = read_lookup_file(spark, data_dir, URL_FILE)
    # The URL list is delivered after the first files, so they stay pending until it arrives.
    delivery_expr = (
        f"IF(file_name = '{URL_FILE}', 1, {assign_delivery_by_key('file_name')} * 2)"
    )
    start_query = partial(
        cabs.load_trip_lines, warehouse, zone_index, after_stamp=make_crash_once_hook()
    )
    replay(
        read_raw(spark, data_dir, "cab_trip_lines").union(urls_df),
        delivery_expr,
        start_query,
    )
    return cabs.build_delivery_report(warehouse)


def stream_cab_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files and then their corrections, simulate two crashes, and report per version."""
    warehouse = Warehouse.temporary(spark)
    zone_index = prepare_trip_load(warehouse, data_dir)
    original_df, corrected_df = (
        read_raw(spark, data_dir, table).selectExpr(
            "*", f"{delivery_no} AS delivery_no"
        )
        for delivery_no, table in enumerate(
            ["cab_trip_lines", "cab_trip_corrections"], 1
        )
    )
    crash_hooks = {
        "before_stamp": make_crash_once_hook(),
        "after_stamp": make_crash_once_hook(),
    }
    start_query = partial(cabs.load_trip_lines, warehouse, zone_index, **crash_hooks)
    replay(original_df.union(corrected_df), "delivery_no", start_query)
    # A correction is version 2 even if the original never landed.
    report_df = with_exprs(
        cabs.build_version_report(warehouse), version_no="int(right(folder, 1))"
    )
    return report_df.drop("folder")


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zones to streaming trips, and maintain hourly pickup counts and revenue per zone."""
    warehouse = Warehouse.temporary(spark)
    zone_index = build_raw_zone_index(spark, data_dir)
    trips_df = read_raw(spark, data_dir, "cab_trips_staged").select(
        "stage_id", *cabs.DEMAND_INPUT_COLUMNS
    )
    replay(
        trips_df,
        assign_delivery_by_key("stage_id"),
        partial(cabs.track_zone_demand, warehouse, zone_index),
    )
    return warehouse.read(cab_tables.ZONE_DEMAND).drop("pickup_month")


def stream_substance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly lists that arrive out of order into the substance dimension."""
    warehouse = Warehouse.temporary(spark)
    start_query = partial(prescriptions.load_monthly_rows, warehouse, kinds.SUBSTANCES)
    replay(
        read_raw(spark, data_dir, "substances"),
        assign_delivery_by_key("file_period"),
        start_query,
    )
    return get_or_init_substances(warehouse).drop("first_period")


def stream_prescriptions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prescription files as they land, and aggregate the facts by month and substance."""
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: store_all_files(warehouse, data_dir, kinds.SUBSTANCES),
        lambda: store_all_files(warehouse, data_dir, kinds.ADDRESSES),
    )
    start_query = partial(
        prescriptions.load_monthly_rows, warehouse, kinds.PRESCRIPTIONS
    )
    replay(
        read_raw(spark, data_dir, "prescriptions"),
        assign_delivery_by_key("file_period"),
        start_query,
    )
    totals_df = (
        warehouse.read(prescription_tables.FACTS)
        .groupBy("row_period", "sk_chem_sub")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "sum(item_count) AS item_total",
                f"{money_sum('act_cost')} AS cost_total",
            )
        )
    )
    return totals_df.join(get_or_init_substances(warehouse), "sk_chem_sub").select(
        "row_period", "chem_sub", "row_count", "item_total", "cost_total"
    )


def stream_rx_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly files of all kinds out of order, simulate a crash, and report per file."""
    warehouse = Warehouse.temporary(spark)
    staged_df = create_empty_df(spark, prescriptions.STAGED_COLUMNS)
    for kind in kinds.KINDS:
        kind_df = read_raw(spark, data_dir, kind.raw_table).selectExpr(
            "*", f"'{kind.name}' file_kind"
        )
        staged_df = staged_df.unionByName(kind_df, allowMissingColumns=True)
    # A month's addresses arrive one delivery after its prescriptions, wrapping around to the first.
    delay_expr = f"int(file_kind = '{kinds.ADDRESSES.name}')"
    delivery_expr = (
        f"({assign_delivery_by_key('file_period')} + {delay_expr}) % {NUM_DELIVERIES}"
    )
    start_query = partial(
        prescriptions.load_staged_files, warehouse, after_stamp=make_crash_once_hook()
    )
    replay(staged_df, delivery_expr, start_query)
    return prescriptions.delivery_report(warehouse)


def stream_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetched catalogue pages, and keep the list of downloadable files up to date."""
    warehouse = Warehouse.temporary(spark)
    pages_df = read_raw(spark, data_dir, "portal_pages")
    replay(
        pages_df,
        assign_delivery_by_key("page_id"),
        partial(prescriptions.discover_files, warehouse),
    )
    return warehouse.read(prescription_tables.DISCOVERED_FILES).drop("file_year")


def stream_agent_activity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Maintain each agent's last sale date and 30-day metrics, and flag idle agents."""
    warehouse = Warehouse.temporary(spark)
    sales_df = read_raw(spark, data_dir, "agent_sales")
    replay(
        sales_df,
        assign_delivery_by_key(*sales_df.columns),
        partial(sales.track_agents, warehouse, as_of),
    )
    return sales.get_agent_activity(
        warehouse, read_raw(spark, data_dir, "sales_agents"), as_of
    )
