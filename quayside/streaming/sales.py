"""Streaming aggregation of sales, which may arrive out of order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import date_literal, date_to_period
from quayside.functions.sql import exprs, money_sum, with_exprs
from quayside.sales.reports import RECENT_DAYS, is_recent
from quayside.sales.tables import AGENT_ACTIVITY
from quayside.sources.raw import SCHEMAS
from quayside.sources.warehouse import Warehouse
from quayside.streaming.feed import Feed

# Sentinel `sales_month` for the rollup of an agent's undated sales and those before the recent window.
_HISTORY = 0


def track_agents(
    warehouse: Warehouse, first_report: date, feed: Feed
) -> StreamingQuery:
    """Maintain the aggregates `get_agent_activity` needs for reports on or after `first_report`.

    Each agent has one row per day that such a report may count as recent, plus one rollup row for
    all other sales. The table is partitioned by month, so a batch of today's sales rewrites only
    the current month. `first_report` must not change for the lifetime of the feed's checkpoint.
    """
    feed.require_terms(warehouse.spark, first_report=first_report)
    history_cutoff = date_literal(first_report - timedelta(days=RECENT_DAYS))
    totals_df = (
        feed.rows(warehouse.spark, SCHEMAS["agent_sales"])
        .filter("sales_agent_id IS NOT NULL")
        .groupBy(
            "sales_agent_id", expr(f"greatest(sales_date, {history_cutoff}) AS day")
        )
        .agg(
            *exprs(
                "count(*) AS number_of_sales",
                "max(sales_date) AS last_sale_date",
                "sum(software_sales) AS software_total",
            )
        )
        .withColumnRenamed("day", "sales_date")
    )
    month_expr = (
        f"IF({is_recent(first_report)}, {date_to_period('sales_date')}, {_HISTORY})"
    )
    keys = ["sales_agent_id", "sales_date"]
    return feed.keep_totals(
        with_exprs(totals_df, sales_month=month_expr), warehouse, AGENT_ACTIVITY, keys
    )


def get_agent_activity(
    warehouse: Warehouse, agents_df: DataFrame, as_of: date
) -> DataFrame:
    """Return sales metrics for each agent in `agents_df`, flagging those idle for over 30 days.

    The query fails if `as_of` is before the stream's `first_report` and needs rolled-up days.
    """
    error_expr = (
        f"raise_error('the tracked days do not reach back to a report as of {as_of}')"
    )
    is_recent_expr = f"IF({is_recent(as_of)}, IF(sales_month = {_HISTORY}, {error_expr}, true), false)"
    agg_exprs = exprs(
        "sum(number_of_sales) AS number_of_sales",
        "max(last_sale_date) AS last_sale_date",
        f"sum(IF({is_recent_expr}, number_of_sales, 0)) AS recent_sales",
        f"{money_sum(f'IF({is_recent_expr}, software_total, NULL)')} AS recent_software",
    )
    metrics_df = (
        warehouse.read(AGENT_ACTIVITY).groupBy("sales_agent_id").agg(*agg_exprs)
    )
    activity_df = agents_df.select("sales_agent_id").join(
        metrics_df, "sales_agent_id", "left"
    )
    days_since_last_sale = f"datediff({date_literal(as_of)}, last_sale_date)"
    return with_exprs(
        activity_df.fillna(0, ["number_of_sales", "recent_sales"]),
        is_idle=f"coalesce({days_since_last_sale} > {RECENT_DAYS}, true)",
    )
