"""Helpers for building Spark SQL expressions."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept SQL."""
    return [expr(expression) for expression in expressions]


def first_matching_label(rules: Mapping[str, str], default: str | None = None) -> str:
    """Return the first label in `rules` whose condition is true, otherwise `default`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else literal(default)} END"


def position_in(value: str, options: Iterable[str]) -> str:
    """Return the 1-based position of `value` among the strings `options`, or null if not found."""
    branches = " ".join(
        f"WHEN {literal(option)} THEN {n}" for n, option in enumerate(options, 1)
    )
    return f"CASE {value} {branches} END"


def matches_any_prefix(columns: Sequence[str], prefixes: Iterable[Sequence]) -> Column:
    """Test whether the leading `columns` match any tuple in `prefixes`, allowing scan pruning."""
    first_values_by_suffix = defaultdict(list)
    for first_value, *suffix in prefixes:
        first_values_by_suffix[tuple(suffix)].append(first_value)
    predicates = []
    for suffix, first_values in first_values_by_suffix.items():
        predicates.append(col(columns[0]).isin(first_values))
        for name, value in zip(columns[1:], suffix, strict=False):
            predicates[-1] &= col(name) == value
    # Combine the predicates pairwise to keep the expression tree shallow for large inputs.
    while len(predicates) > 1:
        predicates.append(predicates.pop(0) | predicates.pop(0))
    return predicates[0] if predicates else lit(False)


def rollup_level(level_names: Sequence[str]) -> str:
    """Return the name of a row's rollup level, given `level_names` from coarsest to finest."""
    levels = ", ".join(map(literal, reversed(level_names)))
    return f"array({levels})[bit_count(grouping_id())]"


def money_sum(amount: str) -> str:
    """Sum a monetary amount exactly and cast it to the decimal type used by all reports."""
    return f"CAST(sum({amount}) AS DECIMAL(20,2))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def with_exprs(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, exploding in two stages to keep the arrays small."""
    chunk_size = 1 << 16
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0, {count_col}, {chunk_size})) AS _done"
    )
    repeat_expr = f"explode(array_repeat(0, int(least({count_col} - _done, {chunk_size})))) AS _copy"
    return chunks_df.selectExpr("*", repeat_expr).drop("_done", "_copy")


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap `expression` to exclude its projection from whole-stage code generation.

    Whole-stage codegen turns a wide projection into a single method, which the JVM does not
    JIT-compile above 8 KB. A projection containing a lambda is split into small methods instead.
    """
    return f"transform(array({expression}), value -> value)[0]"


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive `columns`.

    Catalyst pushes a filter below a projection by inlining the column's entire expression. Filters
    on generator output are not pushed down, so the columns are passed through a one-row generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    barrier_df = df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )
    return barrier_df.selectExpr(*df.columns)
