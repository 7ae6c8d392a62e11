"""Cab job entry points that run on a directory of raw tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quayside.cabs import (
    codes,
    fares,
    flows,
    layouts,
    reports,
    setup,
    staging,
    tables,
    upkeep,
)
from quayside.cabs.load import load_pending, summarize_reject_causes, reload_files
from quayside.cabs.manifest import URL_FILE, refresh_manifest
from quayside.cabs.raw import prepare_trip_load
from quayside.cabs.relocation import relocate_trips
from quayside.functions.sql import exprs, money_sum
from quayside.operators.constraints import find_domain_violations
from quayside.plans.drill import run_with_simulated_crash
from quayside.plans.manifest import PROGRESS_COLUMNS, STATUS_EXPR, Manifest
from quayside.plans.parallel import run_concurrently
from quayside.plans.runlog import RunLog
from quayside.plans.scratch import checkpoint, materialize
from quayside.sources.csv import IS_MALFORMED
from quayside.sources.lines import LineTable
from quayside.sources.raw import read_lookup_file, read_raw
from quayside.sources.warehouse import Warehouse
from quayside.zones import dimension
from quayside.zones.locate import TRIP_ENDS
from quayside.zones.raw import read_trips_with_zones, build_raw_zone_index


def cab_warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse and its code lookups, and count the staged trips that use each code."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    setup.set_up(warehouse)
    return setup.lookup_usage(warehouse, _read_staged_trips(spark, data_dir))


def cab_manifest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of monthly trip files from the published URL list."""
    warehouse = Warehouse.temporary(spark)
    refresh_manifest(warehouse, read_lookup_file(spark, data_dir, URL_FILE))
    return warehouse.read(tables.MANIFEST).drop(*PROGRESS_COLUMNS)


def cab_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the layout of each landed file from its cab type and month."""
    return layouts.route_files(_lines(spark, data_dir))


def cab_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rejected lines with their reject reasons."""
    warehouse = Warehouse.temporary(spark)
    staging.store_rejects(warehouse, _lines(spark, data_dir))
    return warehouse.read(tables.REJECTED_LINES)


def cab_reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by file, reason and column, so the publisher knows what to fix."""
    return summarize_reject_causes(_lines(spark, data_dir))


def cab_reject_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's pass/warn/fail status under zero, small and default reject budgets."""
    return staging.evaluate_reject_budgets(
        _lines(spark, data_dir), [0, 10, staging.REJECT_BUDGET]
    )


def cab_layout_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize the seven layouts into one wide, typed staging table."""
    warehouse = Warehouse.temporary(spark)
    staging.harmonize(warehouse, LineTable(_lines(spark, data_dir)))
    return warehouse.read(tables.IMPORTED_TRIPS)


def cab_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the trip files, retry any still pending, and return the run log, newest first."""
    warehouse = Warehouse.temporary(spark)
    source = LineTable(_lines(spark, data_dir))
    staging.import_files(warehouse, source)
    staging.import_files(warehouse, source)
    entries = RunLog(warehouse, tables.LOG).entries()
    return entries.select(
        "entry_no", "run_id", "run_status", "log_level", "file_name", "row_count"
    )


def cab_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files in the manifest into the cleaned trip table, with pickup and dropoff zones."""
    warehouse = Warehouse.temporary(spark)
    zones = prepare_trip_load(warehouse, data_dir)
    load_pending(warehouse, LineTable(_lines(spark, data_dir)), zones)
    return warehouse.read(tables.TRIPS).drop("backfilled")


def cab_trips_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load through 2009, simulate a crash mid-backfill, resume, and return totals per file."""
    warehouse = Warehouse.temporary(spark)
    manifest = Manifest(warehouse, tables.MANIFEST)
    zones = prepare_trip_load(warehouse, data_dir)
    load = partial(load_pending, warehouse, LineTable(_lines(spark, data_dir)), zones)

    manifest.skip("trip_month > DATE '2009-12-01'")
    load()
    first_run = checkpoint(
        manifest.files().selectExpr(
            "file_id", f"{STATUS_EXPR} = 'loaded' AS loaded_in_first_run"
        )
    )
    manifest.requeue()
    run_with_simulated_crash(load)
    load()

    file_totals = (
        warehouse.read(tables.TRIPS)
        .groupBy(expr("src_file_id AS file_id"))
        .agg(
            *exprs("count(*) AS trips", f"{money_sum('total_amount')} AS total_amount")
        )
    )
    files = (
        manifest.files().join(first_run, "file_id").join(file_totals, "file_id", "left")
    )
    return files.selectExpr(
        "file_name",
        f"{STATUS_EXPR} AS status",
        "loaded_in_first_run",
        "coalesce(trips, 0) AS trips",
        "total_amount",
    )


def cab_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files, reload the corrected ones, and compare file totals before and after."""
    warehouse = Warehouse.temporary(spark)
    zones = prepare_trip_load(warehouse, data_dir)

    def summarize_files(suffix: str, *measures: str) -> DataFrame:
        trips = warehouse.read(tables.TRIPS)
        rejects = warehouse.read(tables.REJECTED_LINES).filter(IS_MALFORMED)
        counts = (
            f"count(trip_id) AS trips_{suffix}",
            f"count(reason) AS rejects_{suffix}",
        )
        return (
            trips.unionByName(rejects, True)
            .groupBy("file_name")
            .agg(*exprs(*counts, *measures))
        )

    load_pending(warehouse, LineTable(_lines(spark, data_dir)), zones)
    before = checkpoint(summarize_files("before"))
    corrections = LineTable(read_raw(spark, data_dir, "cab_trip_corrections"))
    corrected_files = corrections.landed()
    reload_files(warehouse, corrections, zones, corrected_files)

    after = summarize_files(
        "after",
        "count(pickup_location_id) AS located_after",
        f"{money_sum('total_amount')} AS amount_after",
    )
    count_cols = [
        "trips_before",
        "trips_after",
        "rejects_before",
        "rejects_after",
        "located_after",
    ]
    return (
        warehouse.read(tables.MANIFEST)
        .withColumn("requeued", col("file_name").isin(corrected_files))
        .join(before, "file_name", "left")
        .join(after, "file_name", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "file_name",
            "requeued",
            f"{STATUS_EXPR} AS status",
            *count_cols,
            "amount_after",
        )
    )


def cab_code_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize vendor and payment codes, and map cab type and license to their lookup IDs."""
    return codes.normalize_codes(_read_staged_trips(spark, data_dir)).select(
        "stage_id",
        "cab_type_id",
        "hvfhs_license_num_id",
        "vendorid",
        "payment_type",
        "vendor_invalid",
    )


def cab_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that violate the trip table's domain constraints."""
    return find_domain_violations(
        _read_staged_trips(spark, data_dir), ["stage_id"], codes.DOMAIN_RULES
    )


def cab_trip_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless IDs to the staged trips in two loads: files before 2019, then the rest."""
    warehouse = Warehouse.temporary(spark)
    trips = _read_staged_trips(spark, data_dir)
    upkeep.assign_trip_ids(
        warehouse, trips.filter("file_month < DATE '2019-01-01'"), load_no=1
    )
    upkeep.assign_trip_ids(
        warehouse, trips.filter("file_month >= DATE '2019-01-01'"), load_no=2
    )
    return warehouse.read(tables.TRIP_NUMBERS)


def trip_zone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged trips, then backfill their missing zone IDs."""
    warehouse = Warehouse.temporary(spark)
    zones, _ = run_concurrently(
        spark,
        lambda: build_raw_zone_index(spark, data_dir),
        lambda: warehouse.replace(
            tables.STAGED_TRIPS, _read_staged_trips(spark, data_dir)
        ),
    )
    upkeep.backfill_stored_zones(warehouse, zones)
    return warehouse.read(tables.STAGED_TRIPS).selectExpr(
        "stage_id",
        "pickup_locationid AS pickup_location_id",
        "dropoff_locationid AS dropoff_location_id",
        "backfilled",
    )


def zone_change_relocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two trip batches with one stored index, change the zone map, and compare zone IDs."""
    warehouse = Warehouse.temporary(spark)
    trips = _read_staged_trips(spark, data_dir)
    shapes = read_raw(spark, data_dir, "zone_shapes")

    def read_zone_ids(prefix: str = "") -> DataFrame:
        id_exprs = (
            f"{end}_locationid AS {prefix}{end}_location_id" for end in TRIP_ENDS
        )
        return warehouse.read(tables.STAGED_TRIPS).selectExpr("stage_id", *id_exprs)

    dimension.build_zones_from_shapes(warehouse, shapes)
    upkeep.load_staged(warehouse, trips.filter("file_month < DATE '2016-01-01'"))
    upkeep.load_staged(warehouse, trips.filter("file_month >= DATE '2016-01-01'"))
    before = materialize(read_zone_ids("old_"))

    lookup_lines = read_lookup_file(spark, data_dir, dimension.LOOKUP_FILE)
    dimension.build_zones(warehouse, lookup_lines, shapes)
    relocate_trips(warehouse)
    unchanged = " AND ".join(
        f"old_{end}_location_id <=> {end}_location_id" for end in TRIP_ENDS
    )
    return before.join(read_zone_ids(), "stage_id").selectExpr(
        "*", f"NOT ({unchanged}) AS changed"
    )


def cab_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, duplicate and implausible trips in each staged file."""
    return reports.file_quality(_read_staged_trips(spark, data_dir))


def cab_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers and revenue by month, cab type and payment type."""
    return reports.monthly_summary(_read_staged_trips(spark, data_dir))


def cab_operator_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily market share of yellow cabs, green cabs and each ride-hailing operator."""
    return reports.operator_share(_read_staged_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares by cab type and hour of day."""
    return reports.fare_quantiles(_read_staged_trips(spark, data_dir))


def cab_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on files before August 2019 and predict fares for the remaining files."""
    return fares.predict_fares(
        _read_staged_trips(spark, data_dir), first_month=date(2019, 8, 1)
    )


def cab_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue between boroughs, using either coordinates or zone IDs."""
    zones = dimension.parse_lookup_records(
        read_lookup_file(spark, data_dir, dimension.LOOKUP_FILE)
    )
    return flows.borough_flows(read_trips_with_zones(spark, data_dir), zones)


def cab_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most frequent destinations of each zone, with their median travel time."""
    return flows.top_destinations(read_trips_with_zones(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones with a PageRank-style random walk over passenger flows."""
    return flows.flow_ranks(read_trips_with_zones(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of shortest-path travel times between zones from observed trips."""
    return flows.travel_times(read_trips_with_zones(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "cab_trip_lines")


def _read_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "cab_trips_staged")
