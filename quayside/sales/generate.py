"""Generate a synthetic sales database of any size, for learning SQL and testing a cluster.

Each value is a hash of the seed, its column and its row number, so no shuffle is needed and the
output is deterministic for a given seed, regardless of partitioning or task retries.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import date_literal
from quayside.plans.parallel import run_concurrently
from quayside.sales import tables
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse

# Target range of rows generated per task. Smaller tasks are used when that keeps more cores busy.
_MAX_ROWS_PER_TASK = 5_000_000
_MIN_ROWS_PER_TASK = 100_000

# Value ranges shared by all dataset sizes. Upper bounds are exclusive throughout this module.
_SALE_AGE_DAYS_RANGE = (0, 1000)
_COMMISSION_PERCENT_RANGE = (10, 30)
_COUNTRY_ID_RANGE = (1, 620)


@dataclass(frozen=True)
class DatasetSize:
    """Row counts for each table, and upper bounds for a sale's agent id and amounts."""

    sales: int
    agents: int
    territories: int
    agent_id_bound: int
    software_bound: int = 10_000
    services_bound: int = 1_000


# In the "big" preset, 90% of sales have no matching agent.
PRESETS = {
    "small": DatasetSize(
        350_000, 10_000, 1_000, 10_000, software_bound=100_000, services_bound=10_000
    ),
    "big": DatasetSize(200_000_000, 100_000, 10_000, 1_000_000),
}


def generate_tables(
    spark: SparkSession, size: DatasetSize, seed: int, as_of: date
) -> dict[Table, DataFrame]:
    """Generate DataFrames for the sales, agent and territory tables."""

    def generate_ids(row_count: int) -> DataFrame:
        parallelism = min(
            row_count // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        num_partitions = max(row_count // _MAX_ROWS_PER_TASK, parallelism, 1)
        return spark.range(1, row_count + 1, numPartitions=num_partitions)

    def random_int_sql(column: str, low: int, high: int) -> str:
        return (
            f"({low} + pmod(xxhash64({seed}L, '{column}', id), {max(high - low, 1)}L))"
        )

    def random_amount_sql(column: str, upper_bound: int) -> str:
        return f"CAST({random_int_sql(column, 100, upper_bound * 100)} AS DECIMAL(10,0)) * 0.01 AS {column}"

    return {
        tables.SALES: generate_ids(size.sales).selectExpr(
            f"{random_int_sql('agent', 1, size.agent_id_bound)} AS sales_agent_id",
            f"{date_literal(as_of)} - int({random_int_sql('age', *_SALE_AGE_DAYS_RANGE)}) AS sales_date",
            random_amount_sql("software_sales", size.software_bound),
            random_amount_sql("services_sales", size.services_bound),
            f"{random_int_sql('commission', *_COMMISSION_PERCENT_RANGE)} AS sales_commission_percent",
        ),
        tables.AGENTS: generate_ids(size.agents).selectExpr(
            "id AS sales_agent_id",
            f"{random_int_sql('territory', 1, size.territories)} AS sales_territory_id",
        ),
        tables.TERRITORIES: generate_ids(size.territories).selectExpr(
            "id AS sales_territory_id",
            f"{random_int_sql('country', *_COUNTRY_ID_RANGE)} AS country_id",
        ),
    }


def generate_database(
    warehouse: Warehouse, size: DatasetSize, seed: int, as_of: date
) -> None:
    """Replace the sales namespace with generated tables and an empty country table."""
    warehouse.drop(*tables.ALL)
    warehouse.create(tables.COUNTRIES)
    generated_tables = generate_tables(warehouse.spark, size, seed, as_of)
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.replace, *pair) for pair in generated_tables.items()),
    )


def profile_database(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the count, min, max and mean of each randomly generated column in the warehouse."""
    sales = warehouse.read(tables.SALES).selectExpr(
        "* EXCEPT (sales_date)",
        f"datediff({date_literal(as_of)}, sales_date) AS sale_age",
    )
    agents = warehouse.read(tables.AGENTS).select("sales_territory_id")
    territories = warehouse.read(tables.TERRITORIES).select("country_id")
    return reduce(DataFrame.union, map(_profile_columns, [sales, agents, territories]))


def _profile_columns(df: DataFrame) -> DataFrame:
    summaries = ", ".join(
        f"""struct('{name}' AS column_name, count({name}) AS value_count,
            double(min({name})) AS min_value, double(max({name})) AS max_value,
            double(sum({name})) / count({name}) AS mean_value)""" for name in df.columns
    )
    return df.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )
