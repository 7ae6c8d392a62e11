"""Row numbering, running totals and medians over groups too large for one task.

A window function sorts each group in a single task. These operators instead range-partition rows
into evenly sized slices, process each slice, and combine them using one summary row per slice.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from quayside.functions.sql import exprs
from quayside.operators.joins import lookup_join
from quayside.plans.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Keys with more rows than this are sorted across multiple tasks.
_ROWS_PER_SORT = 1 << 16

# Histogram bins are about 1% wide, so each key has at most a few thousand.
_BINS_PER_DOUBLING = 64


def sorted_slices(df: DataFrame, order: Order) -> DataFrame:
    """Sort by `order` and add zero-based `_slice` (partition ID) and `_position` (index within it).

    The result is checkpointed because range partition boundaries are sampled and could change
    on recomputation.
    """
    return checkpoint(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS _position",
        )
    )


class NumberedRows(NamedTuple):
    """A DataFrame of numbered rows and its total row count."""

    rows: DataFrame
    total: int


def number_rows(df: DataFrame, order: Order, name: str, after: int = 0) -> NumberedRows:
    """Assign consecutive row numbers starting at `after` + 1. `order` should have no ties."""
    sliced_df = sorted_slices(df, order)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    slice_ids = range(max(slice_sizes, default=0) + 1)
    offsets = list(
        accumulate((slice_sizes.get(n, 0) for n in slice_ids), initial=after + 1)
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    numbered_df = sliced_df.selectExpr(
        *df.columns, f"{offset_sql} + _position AS {name}"
    )
    return NumberedRows(numbered_df, sum(slice_sizes.values()))


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    large: int = _ROWS_PER_SORT,
) -> DataFrame:
    """Add a per-key row number, starting at 1, as column `name`. Keys must not be null.

    Keys with more than `large` rows are split across slices, even when their rows tie on `order`.
    """

    def number_with_window(input_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn(name, row_number.cast("bigint")).select(
            *df.columns, name
        )

    hot_keys_df = materialize(
        df.groupBy(*keys).count().filter(f"count > {large}").select(*keys)
    )
    if hot_keys_df.isEmpty():
        return number_with_window(df)
    hot_rows_df = lookup_join(
        df.withColumn("_origin", spark_partition_id()), hot_keys_df, keys, "left_semi"
    )
    numbered_df = number_rows(hot_rows_df, [*keys, *order, "_origin"], name).rows
    offsets_df = materialize(
        numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
    )
    renumbered_df = lookup_join(numbered_df, offsets_df, keys).selectExpr(
        *df.columns, f"{name} - _first + 1"
    )
    return number_with_window(lookup_join(df, hot_keys_df, keys, "left_anti")).union(
        renumbered_df
    )


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows with `rank_no` first. Each task emits at most `limit` rows."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("rank_no"), "*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, with their `rank_no`.

    Spark applies small limits in each task before the shuffle, which reduces skew from hot keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {limit}")


def with_running_weight(
    df: DataFrame, keys: Sequence[str], order: Order, weight: str
) -> DataFrame:
    """Add `weight_before` (the running sum over strictly earlier rows) and `weight_total` per key.

    Rows that tie on `order` share a slice, so pre-aggregate heavily repeated values.
    """
    sliced_df = sorted_slices(
        df.selectExpr("*", f"bigint({weight}) AS _weight"), [*keys, *order]
    )
    key_window = Window.partitionBy(*keys)
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *keys,
            "_slice",
            (F.sum("_sum").over(key_window.orderBy("_slice")) - col("_sum")).alias(
                "_carried"
            ),
            F.sum("_sum").over(key_window).alias("_total"),
        )
    )

    # Union in the summary rows so the window shuffle co-locates them by slice, avoiding a join.
    running_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    slice_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_weight = F.sum("_weight").over(running_window) - F.sum("_weight").over(
        peer_window
    )
    weight_cols = {
        "weight_before": F.max("_carried").over(slice_window) + preceding_weight,
        "weight_total": F.max("_total").over(slice_window),
    }
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(weight_cols)
        .filter("_carried IS NULL")
        .select(*df.columns, *weight_cols)
    )


def with_median_side(
    df: DataFrame, keys: Sequence[str], magnitude: str, weight: str = "1"
) -> DataFrame:
    """Add `side`: -1, 0 or 1 when a positive `magnitude` is below, near or above its key's median.

    Uses a log-scale histogram instead of a sort. Computing the median then only requires counting
    the values on either side and sorting the few near it.
    """
    binned_df = df.selectExpr(
        "*", f"floor(log2({magnitude}) * {_BINS_PER_DOUBLING}) AS _band"
    )
    key_window = f"PARTITION BY {', '.join(keys)}"
    median_bins_df = (
        binned_df.groupBy(*keys, "_band")
        .agg(expr(f"sum({weight}) AS count"))
        .selectExpr(
            "*",
            f"sum(count) OVER ({key_window} ORDER BY _band) AS _through",
            f"sum(count) OVER ({key_window}) AS _total",
        )
        .filter("2 * _through >= _total AND 2 * (_through - count) <= _total")
        .groupBy(*keys)
        .agg(*exprs("min(_band) AS _low", "max(_band) AS _high"))
    )
    return lookup_join(
        binned_df, materialize(median_bins_df), keys, "inner"
    ).selectExpr(*df.columns, "int(_band > _high) - int(_band < _low) AS side")


def compute_median_bounds(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Compute exact lower and upper medians per key from counts of each distinct `value_col` value.

    Returns `value_count`, `lower_middle` and `upper_middle`. The bounds are equal for an odd count.
    """

    def contains_rank_sql(rank: str) -> str:
        return f"weight_before < {rank} AND {rank} <= weight_before + {weight}"

    cumulative_df = with_running_weight(histogram, keys, [value_col], weight)
    lower_rank = "(weight_total + 1) DIV 2"
    upper_rank = "weight_total DIV 2 + 1"
    median_df = cumulative_df.filter(
        f"{contains_rank_sql(lower_rank)} OR {contains_rank_sql(upper_rank)}"
    )
    return median_df.groupBy(*keys).agg(
        *exprs(
            "max(weight_total) AS value_count",
            f"min({value_col}) AS lower_middle",
            f"max({value_col}) AS upper_middle",
        )
    )
