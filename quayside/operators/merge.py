"""MERGE, UPDATE and DELETE for Parquet tables, implemented as DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

Condition = Column | str

_BLOOM_FILTER_WORD_BITS = 21


def as_column(condition: Condition) -> Column:
    """Convert a SQL condition to a Column, or return an existing Column unchanged."""
    return expr(condition) if isinstance(condition, str) else condition


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order`. Each task shuffles one row per key."""
    return _deduplicate_by_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order`."""
    return _deduplicate_by_key(df, keys, order, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order)})) AS _winner"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "_winner.*")


def find_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose keys are missing from the target, for an insert-only merge."""
    return source.join(target.selectExpr(*keys), list(keys), "left_anti")


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `rows`, without shuffling them, using a Bloom filter of the keys in `build_side`.

    All matching rows are kept, with few false positives below 20 million keys. The filter is a
    table of at most two million 64-bit words regardless of input size, so it can be broadcast.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _BLOOM_FILTER_WORD_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))" for n in range(4)
    )
    bloom_df = build_side.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits")
    return rows.join(bloom_df.hint("broadcast"), might_contain, "left_semi")


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Return the target with matched rows updated from the source's non-key columns.

    The source must be unique by key, and its nulls overwrite target values. `condition` can
    reference target columns by name and source columns as `source.<column>`.
    """
    update_cols = [name for name in source.columns if name not in keys]
    incoming_df = source.selectExpr(
        *keys, f"struct({', '.join(update_cols)}) AS source"
    )
    updated_df = update_where(
        target.join(incoming_df, list(keys), "left"),
        f"source IS NOT NULL AND ({condition})",
        **{name: f"source.{name}" for name in update_cols},
    )
    return updated_df.selectExpr(*target.columns)


def update_where(df: DataFrame, condition: Condition, **assignments: str) -> DataFrame:
    """Set columns to SQL expressions in the rows where `condition` is true."""
    predicate = as_column(condition)
    return df.withColumns(
        {
            name: when(predicate, expr(value)).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Condition) -> DataFrame:
    """Remove rows where `condition` is true. Rows where it evaluates to null are kept."""
    return df.filter(~as_column(condition).eqNullSafe(True))
