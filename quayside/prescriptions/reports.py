"""Prescription reports. Input rows must already be trimmed and are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from quayside.functions.dates import (
    is_valid_period,
    period_to_month_index,
    month_index_to_period,
)
from quayside.functions.sql import (
    exprs,
    money_sum,
    safe_divide,
    rollup_level,
    with_exprs,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import (
    compute_median_bounds,
    top_per_key,
    with_median_side,
)
from quayside.plans.scratch import checkpoint, materialize
from quayside.prescriptions import substances
from quayside.prescriptions.addresses import ADDRESS_KEY

# Exclude late-arriving rows from other periods, as the load does.
_IN_FILE_PERIOD = "row_period = file_period"


def product_substances(rows: DataFrame, substance_rows: DataFrame) -> DataFrame:
    """Return each product's row count, total cost, matched substance and match level."""
    product_totals = (
        rows.filter("bnf_code IS NOT NULL")
        .groupBy("bnf_code")
        .agg(*exprs("count(*) AS row_count", f"{money_sum('act_cost')} AS cost_total"))
    )
    substance_codes = substance_rows.select("chem_sub").distinct()
    return substances.match_substances(product_totals, substance_codes).selectExpr(
        "bnf_code",
        f"coalesce(member.chem_sub, '{substances.NO_DATA}') AS chem_sub",
        f"""CASE prefix_length WHEN {substances.CODE_LENGTH} THEN 'full'
            WHEN {substances.SECTION_LENGTH} THEN 'section' ELSE 'none' END AS match_level""",
        "row_count",
        "cost_total",
    )


def substance_trend(facts: DataFrame) -> DataFrame:
    """Return monthly practice count, items, cost and month-over-month cost change per substance."""
    monthly_totals = facts.groupBy("chem_sub", "row_period", "chemical_name").agg(
        *exprs(
            "count(DISTINCT practice) AS practices",
            "sum(item_count) AS item_total",
            f"{money_sum('act_cost')} AS cost_total",
        )
    )
    prev_month_window = f"""PARTITION BY chem_sub ORDER BY {period_to_month_index("row_period")}
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    change_expr = f"CAST(cost_total - max(cost_total) OVER ({prev_month_window}) AS DECIMAL(20,2))"
    return with_exprs(
        monthly_totals,
        cost_change=f"IF({is_valid_period('row_period')}, {change_expr}, NULL)",
    )


def postcode_spend(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return monthly totals by outward postcode, using each practice's address for that month."""
    practice_totals = (
        rows.filter(_IN_FILE_PERIOD)
        .groupBy(*ADDRESS_KEY)
        .agg(
            *exprs(
                "count(*) AS rows", "sum(item_count) AS items", "sum(act_cost) AS cost"
            )
        )
    )
    postcode_totals = (
        practice_totals.join(addresses, ADDRESS_KEY)
        .groupBy("postcode", "row_period")
        .agg(
            *exprs(
                "count(*) AS practices",
                "sum(rows) AS row_count",
                "sum(items) AS item_total",
                f"{money_sum('cost')} AS cost_total",
            )
        )
    )
    return with_exprs(
        postcode_totals, cost_per_item=safe_divide("cost_total", "item_total")
    )


def organisation_rollup(rows: DataFrame) -> DataFrame:
    """Roll up monthly totals at national, health authority, care trust and practice level.

    Nearly every row is a distinct product within its practice, so products are shuffled as one set
    per practice and month. Sums roll up from the practice totals. Distinct counts are not additive,
    so the higher levels compute theirs in a second scan that reads only the codes.
    """
    levels = ["sha", "pct", "practice"]
    group_keys = ["row_period", *levels]
    in_period_df = rows.filter(_IN_FILE_PERIOD)
    practice_totals = in_period_df.groupBy(*group_keys).agg(
        *exprs(
            "count(*) AS rows",
            "size(collect_set(bnf_code)) AS products",
            "sum(item_count) AS items",
            "sum(act_cost) AS cost",
        )
    )
    measures = {
        "row_count": "sum(rows)",
        "products": "IF(grouping(practice) = 0, sum(products), NULL)",
        "item_total": "sum(items)",
        "cost_total": money_sum("cost"),
    }
    totals = _monthly_rollup(practice_totals, levels, **measures)
    higher_level_counts = _monthly_rollup(
        in_period_df, levels[:-1], products="count(DISTINCT bnf_code)"
    )
    return (
        totals.unionByName(higher_level_counts, allowMissingColumns=True)
        .groupBy("row_period", "rollup_level", *levels)
        .agg(*(F.max(name).alias(name) for name in measures))
    )


def _monthly_rollup(rows: DataFrame, levels: list[str], **measures: str) -> DataFrame:
    group_keys = ["row_period", *levels]
    agg_exprs = {"rollup_level": rollup_level(["all", *levels]), **measures}
    grouped = rows.groupingSets(
        [group_keys[:depth] for depth in range(1, len(group_keys) + 1)], *group_keys
    )
    return grouped.agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))


def top_products(rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return each practice's top products by cost, with their share of its total spend."""
    product_costs = (
        rows.filter(_IN_FILE_PERIOD)
        .dropna(subset=["practice", "bnf_code", "act_cost"])
        .groupBy("practice", "bnf_code")
        .agg(F.expr(f"{money_sum('act_cost')} AS cost_total"))
    )
    practice_totals = product_costs.groupBy("practice").agg(
        F.sum("cost_total").alias("spending")
    )
    top_products_df = top_per_key(
        product_costs, ["practice"], [desc("cost_total"), "bnf_code"], limit
    )
    return top_products_df.join(practice_totals, "practice").selectExpr(
        "practice",
        "rank_no",
        "bnf_code",
        "cost_total",
        f"{safe_divide('cost_total', 'spending')} AS cost_share",
    )


def price_outliers(rows: DataFrame, min_rows: int = 5, factor: int = 2) -> DataFrame:
    """Summarize price outliers and potential savings per practice and month.

    A row is an outlier if its unit price exceeds `factor` times the product's median that month.
    """
    product_keys = ["bnf_code", "row_period"]
    purchases = rows.filter(
        f"{_IN_FILE_PERIOD} AND quantity > 0 AND act_cost > 0"
    ).dropna(subset=["practice", "bnf_code"])
    # Keep unit prices as integer fractions throughout so that comparisons are exact.
    # Scan the source only once, materializing narrow counts of identical purchases per practice.
    purchases = materialize(
        purchases.groupBy(*product_keys, "practice", "act_cost", "quantity").agg(
            F.expr("count(*) AS rows")
        )
    ).selectExpr("*", "bigint(rint(double(act_cost) * 100)) AS cents")
    price_sort_key = (
        f"struct(side, {_fraction_sort_key_sql('cents', 'quantity')}, cents, quantity)"
    )
    near_median_cols = exprs(
        "IF(side = 0, cents, 0) AS cents", "IF(side = 0, quantity, 1) AS quantity"
    )
    price_counts = (
        with_median_side(purchases, product_keys, "cents / quantity", "rows")
        .groupBy(*product_keys, "side", *near_median_cols)
        .agg(F.sum("rows").alias("count"))
        .selectExpr(*product_keys, f"{price_sort_key} AS price", "count")
    )
    median_prices = (
        compute_median_bounds(price_counts, product_keys, "price", "count")
        .filter(f"value_count >= {min_rows}")
        .selectExpr(
            *product_keys,
            "lower_middle.cents AS usual_cents",
            "lower_middle.quantity AS usual_quantity",
        )
    )
    scaled_price = "CAST(cents AS DECIMAL(10,0)) * usual_quantity"
    scaled_median = "CAST(usual_cents AS DECIMAL(10,0)) * quantity"
    excess_cents = "cents - usual_cents / usual_quantity * quantity"
    return (
        lookup_join(purchases, materialize(median_prices), product_keys, "inner")
        .filter(f"{scaled_price} > {factor} * {scaled_median}")
        .groupBy("practice", "row_period")
        .agg(
            *exprs(
                "sum(rows) AS outlier_rows",
                f"{money_sum('act_cost * rows')} AS outlier_cost",
                f"sum(rows * ({excess_cents})) / 100 AS possible_saving",
            )
        )
    )


def _fraction_sort_key_sql(numerator: str, denominator: str) -> str:
    """Return a SQL sort key for a positive fraction: its integer part and 62 fractional bits.

    This precision distinguishes any two unequal fractions with 31-bit denominators.
    """
    shifted_remainder = f"shiftleft({numerator} % {denominator}, 31)"
    high_bits = f"{shifted_remainder} DIV {denominator}"
    low_bits = f"shiftleft({shifted_remainder} % {denominator}, 31) DIV {denominator}"
    return f"{numerator} DIV {denominator}, shiftleft({high_bits}, 31) + {low_bits}"


def demand_forecast(rows: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a linear trend to each practice's monthly item counts and forecast the next month."""
    monthly_items = checkpoint(
        rows.filter(
            f"{_IN_FILE_PERIOD} AND practice IS NOT NULL AND {is_valid_period('row_period')}"
        )
        .groupBy("practice", "row_period")
        .agg(F.expr("coalesce(sum(item_count), 0) AS items"))
        .selectExpr(
            "practice", f"{period_to_month_index('row_period')} AS month", "items"
        )
    )
    regression_stats = monthly_items.groupBy("practice").agg(
        *exprs(
            "int(count(*)) AS months_observed",
            "regr_slope(items, month) AS slope",
            "avg(month) AS mean_month",
            "avg(items) AS mean_items",
        )
    )
    return (
        regression_stats.filter(f"months_observed >= {min_months}")
        .withColumn("next_month", monthly_items.selectExpr("max(month) + 1").scalar())
        .selectExpr(
            "practice",
            "months_observed",
            f"{month_index_to_period('next_month')} AS forecast_period",
            "slope AS items_per_month",
            "greatest(mean_items + slope * (next_month - mean_month), 0D) AS forecast_items",
        )
    )
