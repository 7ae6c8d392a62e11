"""Sales reports as of a given date.

Sales are pre-aggregated by agent before joining to agents, then by territory before joining to
territories. This keeps each join one-to-one regardless of skew in either join key.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, expr

from quayside.functions.dates import date_literal
from quayside.functions.sql import exprs, money_sum, rollup_level
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import number_rows, top_rows

RECENT_DAYS = 30

# Sentinel age in days for sales with a null date and for agents with no sales.
_NO_SALE_SENTINEL_DAYS = 9999

_MEASURE_COLUMNS = ["software_sales", "number_of_sales"]


def is_recent(as_of: date) -> str:
    """Return a SQL predicate for sales that are under 30 days old or future-dated."""
    return f"sales_date > {date_literal(as_of - timedelta(days=RECENT_DAYS))}"


def top_agents(sales: DataFrame, as_of: date, limit: int = 10) -> DataFrame:
    """Return the agents with the highest recent software sales, including unknown agent ids."""
    return _rank_by_sales(
        _aggregate_recent_by_agent(sales, as_of),
        "sales_agent_id",
        limit,
        best_first=True,
    )


def worst_country_ids(
    sales: DataFrame,
    agents: DataFrame,
    territories: DataFrame,
    as_of: date,
    limit: int = 10,
) -> DataFrame:
    """Return the lowest-ranked country ids by recent software sales, among those with any."""
    by_country = _aggregate_recent_by_country(sales, agents, territories, as_of)
    return _rank_by_sales(by_country, "country_id", limit, best_first=False)


def worst_countries(
    sales: DataFrame,
    agents: DataFrame,
    territories: DataFrame,
    countries: DataFrame,
    as_of: date,
    limit: int = 10,
) -> DataFrame:
    """Like `worst_country_ids`, but group by country name and drop ids missing from `countries`."""
    with_country_names = _aggregate_recent_by_country(
        sales, agents, territories, as_of
    ).join(countries, "country_id")
    return _rank_by_sales(
        _sum_by_keys(with_country_names, ["country_name"], _MEASURE_COLUMNS),
        "country_name",
        limit,
        best_first=False,
    )


def idle_agents(sales: DataFrame, agents: DataFrame, as_of: date) -> DataFrame:
    """Return agents with no sales in the last calendar month.

    Other agents appear once for each sale in that month with a null software amount.
    """
    recent_sales = sales.filter(f"sales_date > add_months({date_literal(as_of)}, -1)")
    inactive_agents = agents.join(
        recent_sales.select("sales_agent_id").distinct(), "sales_agent_id", "left_anti"
    )
    null_amount_sales = recent_sales.filter("software_sales IS NULL").select(
        "sales_agent_id"
    )
    return inactive_agents.unionByName(
        lookup_join(null_amount_sales, agents, ["sales_agent_id"], "inner")
    )


def days_since_sale(sales: DataFrame, agents: DataFrame, as_of: date) -> DataFrame:
    """Rank agents whose last sale is over 30 days old, longest inactive first."""
    age_expr = f"coalesce(datediff({date_literal(as_of)}, sales_date), {_NO_SALE_SENTINEL_DAYS})"
    last_sale_ages = sales.groupBy("sales_agent_id").agg(
        expr(f"min({age_expr}) AS age")
    )
    inactive_agents = (
        agents.join(last_sale_ages, "sales_agent_id", "left")
        .selectExpr(
            "sales_agent_id",
            f"coalesce(age, {_NO_SALE_SENTINEL_DAYS}) AS days_since_last_sale",
        )
        .filter(f"days_since_last_sale > {RECENT_DAYS}")
    )
    return number_rows(
        inactive_agents, [desc("days_since_last_sale"), "sales_agent_id"], "rank_no"
    ).rows


def compute_commission_rollup(
    sales: DataFrame, agents: DataFrame, territories: DataFrame
) -> DataFrame:
    """Compute yearly revenue and commission overall, by country and by territory.

    Sales with an unmatched agent or territory are grouped under null ids, so all levels reconcile.
    """
    revenue_expr = "(coalesce(software_sales, 0.00) + coalesce(services_sales, 0.00))"
    by_agent = (
        sales.filter("sales_date IS NOT NULL")
        .groupBy("sales_agent_id", expr("year(sales_date) AS sales_year"))
        .agg(
            *exprs(
                "count(*) AS sales",
                f"sum({revenue_expr}) AS revenue",
                f"sum({revenue_expr} * coalesce(sales_commission_percent, 0)) AS percents",
            )
        )
    )
    by_territory = _sum_by_keys(
        by_agent.join(agents, "sales_agent_id", "left"),
        ["sales_territory_id", "sales_year"],
        ["sales", "revenue", "percents"],
    ).withColumnRenamed("sales_territory_id", "stated_id")
    keys = ["sales_year", "country_id", "sales_territory_id"]
    totals = (
        by_territory.join(territories, expr("stated_id = sales_territory_id"), "left")
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(
            *exprs(
                f"{rollup_level(['all', 'country', 'territory'])} AS rollup_level",
                "sum(sales) AS number_of_sales",
                f"{money_sum('revenue')} AS revenue",
                "CAST(sum(percents) * 0.01 AS DECIMAL(24,4)) AS commission",
            )
        )
    )
    return totals.selectExpr(
        "sales_year", "rollup_level", "* EXCEPT (sales_year, rollup_level)"
    )


def compute_rolling_sales(sales: DataFrame) -> DataFrame:
    """Compute rolling 30-day sales and days since the previous sale, per agent and sale date."""
    # Pre-aggregate by day so even the busiest agent has at most one row per day in the window.
    daily_sales = (
        sales.dropna(subset=["sales_agent_id", "sales_date"])
        .groupBy("sales_agent_id", expr("unix_date(sales_date) AS day"))
        .agg(*exprs("count(*) AS day_sales", "sum(software_sales) AS software"))
    )
    agent_window = "PARTITION BY sales_agent_id ORDER BY day"
    rolling_window = (
        f"{agent_window} RANGE BETWEEN {RECENT_DAYS - 1} PRECEDING AND CURRENT ROW"
    )
    return daily_sales.selectExpr(
        "sales_agent_id",
        "date_from_unix_date(day) AS sales_date",
        "day_sales",
        f"sum(day_sales) OVER ({rolling_window}) AS sales_30d",
        f"CAST(sum(software) OVER ({rolling_window}) AS DECIMAL(20,2)) AS software_30d",
        f"day - lag(day) OVER ({agent_window}) AS days_since_previous",
    )


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in measures))
    )


def _aggregate_recent_by_agent(sales: DataFrame, as_of: date) -> DataFrame:
    return (
        sales.filter(is_recent(as_of))
        .groupBy("sales_agent_id")
        .agg(
            *exprs(
                "sum(software_sales) AS software_sales", "count(*) AS number_of_sales"
            )
        )
    )


def _aggregate_recent_by_country(
    sales: DataFrame, agents: DataFrame, territories: DataFrame, as_of: date
) -> DataFrame:
    by_agent = _aggregate_recent_by_agent(sales, as_of).join(agents, "sales_agent_id")
    by_territory = _sum_by_keys(by_agent, ["sales_territory_id"], _MEASURE_COLUMNS)
    return _sum_by_keys(
        by_territory.join(territories, "sales_territory_id"),
        ["country_id"],
        _MEASURE_COLUMNS,
    )


def _rank_by_sales(
    totals: DataFrame, key: str, limit: int, best_first: bool
) -> DataFrame:
    sort_order = desc_nulls_last if best_first else asc_nulls_last
    amounts = totals.withColumn(
        "software_sales", expr("CAST(software_sales AS DECIMAL(20,2))")
    )
    return top_rows(amounts, [sort_order("software_sales"), asc_nulls_last(key)], limit)
