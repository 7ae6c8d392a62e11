"""Single-pass profiling of trimmed prescription files using fixed-size sketches."""

from pyspark.sql import DataFrame

from quayside.functions import sketches
from quayside.functions.sql import exprs

_PROFILED_KEYS = {
    "sha": ["sha"],
    "pct": ["pct"],
    "practice": ["practice"],
    "bnf_code": ["bnf_code"],
    "practice_product": ["practice", "bnf_code"],
}

# This many counters keeps the count error below 0.05% of the file's row count.
_SKETCH_COUNTERS = 10_000
_COUNT_ERROR = 0.0005


def profile_keys(rows: DataFrame) -> DataFrame:
    """Return the row count, null count and approximate distinct count for each file and key."""

    def build_summary_expr(key_name: str, columns: list[str]) -> str:
        is_null = " OR ".join(f"{column} IS NULL" for column in columns)
        approx_distinct = sketches.estimate_distinct(sketches.distinct_sketch(*columns))
        return f"""struct('{key_name}' AS key_name, count(*) AS row_count,
            count_if({is_null}) AS null_count, {approx_distinct} AS approx_distinct)"""

    summaries = ", ".join(
        build_summary_expr(name, columns) for name, columns in _PROFILED_KEYS.items()
    )
    by_file = rows.groupBy("file_period").agg(*exprs(f"array({summaries}) AS keys"))
    return by_file.selectExpr("file_period", "inline(keys)")


def find_frequent_products(rows: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the products that account for at least `min_share` of a file's rows.

    Counts are approximate, so products just below the threshold may also be included.
    """
    cutoff = min_share - _COUNT_ERROR
    top_k_expr = f"approx_top_k(bnf_code, {int(1 / (cutoff - _COUNT_ERROR))}, {_SKETCH_COUNTERS})"
    return (
        rows.filter("bnf_code IS NOT NULL")
        .groupBy("file_period")
        .agg(*exprs("count(*) AS file_rows", f"{top_k_expr} AS top"))
        .selectExpr(
            "file_period", "file_rows", "inline(top) AS (bnf_code, approx_rows)"
        )
        .filter(f"approx_rows >= {cutoff}D * file_rows")
        .select("file_period", "bnf_code", "file_rows", "approx_rows")
    )
