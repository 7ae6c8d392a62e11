"""Entry points for the prescription jobs. Each runs on a directory of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quayside.functions.sql import exprs, money_sum
from quayside.operators.joins import (
    find_hot_keys,
    repartitioned_join,
    preaggregate_hot_keys,
)
from quayside.plans.deliveries import record_deliveries
from quayside.plans.drill import run_with_simulated_crash
from quayside.plans.manifest import STATUS_EXPR, Manifest
from quayside.plans.parallel import run_concurrently
from quayside.plans.runlog import RunLog
from quayside.plans.scratch import checkpoint, materialize
from quayside.prescriptions import (
    addresses,
    discovery,
    facts,
    kinds,
    load,
    profile,
    raw,
    reports,
    staging,
    substances,
    tables,
)
from quayside.prescriptions.kinds import ADDRESSES, PRESCRIPTIONS, SUBSTANCES
from quayside.prescriptions.sources import MonthlyCsvSource
from quayside.sources.lines import LineTable, MultiFolderFiles
from quayside.sources.raw import read_raw
from quayside.sources.warehouse import Warehouse

# The backfill jobs treat the months before this one as history.
_FIRST_RECENT_PERIOD = 201810

# The staged tables already contain every file, so there are no late address files to wait for.
_load_staged = partial(load.load_pending, wait_for_addresses=False)


def download_links_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CSV download links from every fetched catalogue page."""
    pages_df = read_raw(spark, data_dir, "portal_pages")
    return discovery.extract_download_links(pages_df.select("page_id", "html"))


def rx_manifest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the monthly files on catalogue pages, and list the pending ones by period."""
    warehouse = Warehouse.temporary(spark)
    discovery.refresh_manifest(warehouse, read_raw(spark, data_dir, "portal_pages"))
    return discovery.read_pending_files(warehouse)


def rx_import_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each monthly file, store its rejected rows and check it against its error budget."""
    warehouse = Warehouse.temporary(spark)
    validated_by_kind = {
        kind: raw.screened(spark, data_dir, kind) for kind in kinds.KINDS
    }
    run_concurrently(
        spark,
        *(
            partial(
                warehouse.replace,
                tables.REJECTED_ROWS[kind],
                df.filter(kinds.IS_REJECTED),
            )
            for kind, df in validated_by_kind.items()
        ),
    )
    return kinds.summarize_import_status(validated_by_kind)


def rx_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV files, including multiline quoted fields, into typed rows or reject reasons."""
    warehouse = Warehouse.temporary(spark)
    lines_df = read_raw(spark, data_dir, "rx_file_lines").withColumnRenamed(
        "landed_on", "delivery"
    )
    staging.import_lines(warehouse, lines_df, discovery.PUBLISHED_KIND_EXPR)
    staged_df = (
        staging.read_staged_rows(warehouse)
        .drop("line_no")
        .withColumnRenamed("delivery", "landed_on")
    )
    return staged_df.withColumn("landed_on", col("landed_on").cast("date"))


def substance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the monthly substance lists into one dimension, keeping the latest names."""
    warehouse = Warehouse.temporary(spark)
    raw.store_all_files(warehouse, data_dir, SUBSTANCES)
    return warehouse.read(tables.SUBSTANCES).drop("first_period")


def practice_address_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly practice address dimension."""
    warehouse = Warehouse.temporary(spark)
    raw.store_all_files(warehouse, data_dir, ADDRESSES)
    return addresses.read_active_addresses(warehouse)


def prescriptions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all monthly files into two dimensions and a fact table linked to both."""
    warehouse = Warehouse.temporary(spark)
    _load_staged(warehouse, raw.get_monthly_source(spark, data_dir))
    return facts.read_facts(warehouse)


def rx_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's late, corrected and split files, keeping facts and addresses consistent."""
    warehouse = Warehouse.temporary(spark)
    lines_df = read_raw(spark, data_dir, "rx_file_lines")

    def open_delivery(day: str) -> LineTable:
        return LineTable(lines_df.filter(f"landed_on = DATE '{day}'").drop("landed_on"))

    deliveries = lines_df.select("file_name", "landed_on").distinct().collect()
    for run_date in sorted({day for _, day in deliveries}):
        new_deliveries = [
            (name, str(day)) for name, day in deliveries if day == run_date
        ]
        files = MultiFolderFiles(
            record_deliveries(warehouse, tables.DELIVERIES, new_deliveries),
            open_delivery,
        )
        source = MonthlyCsvSource(spark, files, discovery.PUBLISHED_KIND_EXPR)
        load.load_pending(warehouse, source, today=run_date, check_all=True)

    return facts.with_lineage(
        warehouse, facts.read_facts(warehouse, lineage=True)
    ).selectExpr(
        "row_id AS line_id",
        "file_name",
        "date(folder) AS landed_on",
        "loaded_on",
        "row_period",
        *(name for name in PRESCRIPTIONS.columns if name != "row_period"),
        "chem_sub",
        "practice_name",
        "postcode",
    )


def rx_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all monthly files and return their run log entries, newest first."""
    warehouse = Warehouse.temporary(spark)
    _load_staged(warehouse, raw.get_monthly_source(spark, data_dir))
    columns = [
        "entry_no",
        "run_status",
        "log_level",
        "file_name",
        "log_message",
        "row_count",
    ]
    return RunLog(warehouse, tables.LOG).entries().select(*columns)


def prescriptions_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash while loading recent months, resume, then backfill the older months."""
    warehouse = Warehouse.temporary(spark)
    manifest = Manifest(warehouse, tables.MANIFEST)
    source = raw.get_monthly_source(spark, data_dir)
    run_load = partial(_load_staged, warehouse, source)

    def aggregate_by_month(*measures: str) -> DataFrame:
        month = expr("row_period AS file_period")
        return warehouse.read(tables.FACTS).groupBy(month).agg(*exprs(*measures))

    load.register_files(warehouse, source)
    manifest.skip(f"file_period < {_FIRST_RECENT_PERIOD}")
    run_with_simulated_crash(run_load)
    run_load()
    resumed_df = checkpoint(aggregate_by_month("count(*) AS rows_after_resume"))
    manifest.requeue()
    run_load()

    final_df = aggregate_by_month(
        "count(*) AS rows_final",
        "sum(item_count) AS item_total",
        f"{money_sum('act_cost')} AS cost_total",
    )
    return (
        manifest.files()
        .filter(f"file_kind = '{PRESCRIPTIONS.name}'")
        .selectExpr("file_period", f"{STATUS_EXPR} AS status")
        .join(resumed_df, "file_period", "left")
        .join(final_df, "file_period", "left")
        .fillna(0, ["rows_after_resume", "rows_final"])
    )


def rx_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows partitioned by `row_period`, then reload older months from their own files."""
    warehouse = Warehouse.temporary(spark)
    prescriptions_df = read_raw(spark, data_dir, "prescriptions")
    warehouse.replace(
        tables.STAGED_ROWS, prescriptions_df.filter("row_period IS NOT NULL")
    )
    before_df = checkpoint(
        warehouse.read(tables.STAGED_ROWS)
        .groupBy("row_period", expr(f"row_period < {_FIRST_RECENT_PERIOD} AS reloaded"))
        .agg(expr("count(*) AS rows_before"))
    )

    months = [row.row_period for row in before_df.filter("reloaded").collect()]
    warehouse.replace_partitions(
        tables.STAGED_ROWS, prescriptions_df.filter("row_period = file_period"), months
    )
    after_df = (
        warehouse.read(tables.STAGED_ROWS)
        .groupBy("row_period")
        .agg(*exprs("count(*) AS rows_after", f"{money_sum('act_cost')} AS cost_after"))
    )
    return before_df.join(after_df, "row_period", "left").fillna(0, ["rows_after"])


def rx_substance_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link facts to the substances known as of their month, then to late-arriving substances."""
    warehouse = Warehouse.temporary(spark)
    store = partial(raw.store_all_files, warehouse, data_dir)
    run_concurrently(spark, partial(store, SUBSTANCES), partial(store, ADDRESSES))
    store(PRESCRIPTIONS, at_the_time=True)
    return facts.relink_substances(warehouse)


def rx_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prescription row counts and costs: loaded versus excluded, by reason."""
    return facts.reconcile(
        raw.screened(spark, data_dir), raw.build_address_snapshot(spark, data_dir)
    )


def substance_prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product codes to substances, falling back to the section, then the no-data member."""
    substances_df = raw.screened(spark, data_dir, SUBSTANCES)
    return reports.product_substances(raw.screened(spark, data_dir), substances_df)


def rx_substance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, cost and practice counts by substance and month over the loadable rows."""
    join_key = addresses.ADDRESS_KEY
    measure_cols = ["item_count", "act_cost"]
    read_validated = partial(raw.screened, spark, data_dir)
    prescriptions_df, snapshot_df, substances_df, hot_keys, row_count = (
        run_concurrently(
            spark,
            lambda: raw.read_importable_rows(spark, data_dir, PRESCRIPTIONS),
            lambda: raw.build_address_snapshot(spark, data_dir).select(*join_key),
            lambda: raw.read_importable_rows(spark, data_dir, SUBSTANCES),
            lambda: find_hot_keys(read_validated(PRESCRIPTIONS), join_key),
            lambda: read_validated(PRESCRIPTIONS).count()
            + read_validated(ADDRESSES).count(),
        )
    )
    substance_dim_df = materialize(substances.get_latest_names(substances_df))
    items_df = facts.filter_loadable_rows(prescriptions_df).select(
        *join_key, "bnf_code", *measure_cols
    )
    # This join's tasks also count practices per substance, which needs nearly one group per row.
    joined_df = repartitioned_join(
        preaggregate_hot_keys(items_df, join_key, measure_cols, hot_keys),
        snapshot_df,
        join_key,
        row_count,
    )
    return reports.substance_trend(
        substances.with_substance(joined_df, substance_dim_df)
    )


def rx_postcode_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prescribing totals by outward postcode and month."""
    prescriptions_df = raw.screened(spark, data_dir)
    return reports.postcode_spend(
        prescriptions_df, raw.build_address_snapshot(spark, data_dir)
    )


def rx_organisation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly prescribing totals by practice, care trust and authority, and overall."""
    return reports.organisation_rollup(raw.screened(spark, data_dir))


def rx_practice_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five products by cost for each practice."""
    return reports.top_products(raw.screened(spark, data_dir))


def rx_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find practices that paid over twice the typical unit price, and their potential savings."""
    return reports.price_outliers(raw.screened(spark, data_dir))


def rx_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to every practice's monthly items and forecast the next month."""
    return reports.demand_forecast(raw.screened(spark, data_dir))


def practice_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the practices that were added, removed, relocated or renamed each month."""
    return addresses.detect_address_changes(raw.build_address_snapshot(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that make up at least 0.5% of a month's rows."""
    return profile.find_frequent_products(raw.screened(spark, data_dir))


def approx_rx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each prescription file's keys: missing values and approximate distinct counts."""
    return profile.profile_keys(raw.screened(spark, data_dir))
