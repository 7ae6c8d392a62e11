"""Sales job entry points that run against a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.parallel import run_concurrently
from quayside.sales import countries, generate, reports, tables
from quayside.sources.raw import read_lookup_file, read_raw
from quayside.sources.warehouse import Warehouse

REPORT_DATE = date(2020, 3, 31)


def sales_database_generate(
    spark: SparkSession, data_dir: str, seed: int = 0, as_of: date = REPORT_DATE
) -> DataFrame:
    """Generate a synthetic database with the raw tables' row counts and profile its columns."""
    num_sales, num_agents, num_territories = run_concurrently(
        spark, *(df.count for df in _read_sales_tables(spark, data_dir))
    )
    size = generate.DatasetSize(
        num_sales, num_agents, num_territories, agent_id_bound=10 * num_agents
    )
    warehouse = Warehouse.temporary(spark)
    generate.generate_database(warehouse, size, seed, as_of)
    return generate.profile_database(warehouse, as_of)


def country_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the country file atomically."""
    warehouse = Warehouse.temporary(spark)
    countries.import_countries(
        warehouse, read_lookup_file(spark, data_dir, countries.COUNTRY_FILE)
    )
    return warehouse.read(tables.COUNTRIES)


def report_top_agents(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten agents with the highest software sales in the last 30 days."""
    return reports.top_agents(read_raw(spark, data_dir, "agent_sales"), as_of)


def report_worst_country_ids(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten country ids with the lowest software sales in the last 30 days."""
    return reports.worst_country_ids(*_read_sales_tables(spark, data_dir), as_of)


def report_worst_countries(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the ten countries, by name, with the lowest software sales in the last 30 days."""
    countries_df = countries.parse_country_records(
        read_lookup_file(spark, data_dir, countries.COUNTRY_FILE)
    )
    return reports.worst_countries(
        *_read_sales_tables(spark, data_dir), countries_df, as_of
    )


def report_idle_agents(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return agents with no sales, or a null software amount, in the last calendar month."""
    sales = read_raw(spark, data_dir, "agent_sales")
    return reports.idle_agents(sales, read_raw(spark, data_dir, "sales_agents"), as_of)


def report_days_since_sale(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return agents whose last sale is over 30 days old, longest inactive first."""
    sales = read_raw(spark, data_dir, "agent_sales")
    return reports.days_since_sale(
        sales, read_raw(spark, data_dir, "sales_agents"), as_of
    )


def sales_commission_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue and commission by territory, by country and overall."""
    return reports.compute_commission_rollup(*_read_sales_tables(spark, data_dir))


def agent_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day sales and days since the previous sale, per agent and sale date."""
    return reports.compute_rolling_sales(read_raw(spark, data_dir, "agent_sales"))


def _read_sales_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ["agent_sales", "sales_agents", "sales_territories"]
    return [read_raw(spark, data_dir, name) for name in table_names]
