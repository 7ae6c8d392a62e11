"""Checks for constraints that Parquet tables do not enforce. Each check returns its violations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions.sql import first_matching_label, literal, with_exprs

DomainRules = Mapping[str, Mapping[str, str]]
"""Maps each column to its violation names and their SQL conditions, in order of precedence."""

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(Exception):
    """Raised when rows about to be published violate a constraint."""


def require_no_violations(violations: DataFrame, constraint: str) -> None:
    """Raise a `ConstraintError` with a few examples if there are any violations."""
    examples = violations.limit(_MAX_ERROR_EXAMPLES).collect()
    if examples:
        raise ConstraintError(
            f"{constraint} is broken by {[row.asDict() for row in examples]}"
        )


def enforce_foreign_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add inline checks to `facts` that fail the write job if any foreign key is null.

    When keys have just been looked up from the parent tables, a missing parent always shows up as
    null. They can therefore be validated during the write, before commit, without an extra scan.
    """
    error_template = "raise_error('foreign key {} found no parent row')"
    return with_exprs(
        facts, **{key: f"coalesce({key}, {error_template.format(key)})" for key in keys}
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in one scan, returning `rows_checked`, `violations` and `passed` per column."""
    counts = df.selectExpr(
        "count(*) AS rows_checked",
        *(f"count(*) - count({name}) AS {name}" for name in columns),
    )
    return counts.unpivot(
        "rows_checked", list(columns), "column_name", "violations"
    ).selectExpr(
        "column_name", "rows_checked", "violations", "violations = 0 AS passed"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate or null primary key values with their `row_count`."""
    has_null = " OR ".join(f"{name} IS NULL" for name in keys)
    counts = df.groupBy(*keys).agg(expr("count(*) AS row_count"))
    return counts.filter(f"row_count > 1 OR {has_null}")


def find_groups_with_invalid_ids(
    df: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return the `group_col` values for which the integer `id_col` has nulls or duplicates.

    Distinct IDs are counted with bitmaps, so dense IDs cost only one bit each in the shuffle.
    """
    distinct_count_sql = (
        f"bitmap_count(bitmap_construct_agg(bitmap_bit_position({id_col})))"
    )
    buckets = df.groupBy(group_col, expr(f"bitmap_bucket_number({id_col})"))
    return (
        buckets.agg(expr(f"count(*) > {distinct_count_sql} AS bad"))
        .filter("bad")
        .select(group_col)
        .distinct()
    )


def find_orphan_keys(
    child_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return non-null foreign keys with no parent row as `column_name`, `missing_key`, `row_count`.

    `parents` maps each foreign key column to a single-column DataFrame of its valid values. All
    columns are checked in one scan and aggregated before the join, so hot keys cause no skew.
    """
    key_counts = (
        child_df.unpivot([], list(parents), "column_name", "missing_key")
        .filter("missing_key IS NOT NULL")
        .groupBy("column_name", "missing_key")
        .agg(expr("count(*) AS row_count"))
    )
    parent_key_dfs = [
        keys.toDF("missing_key").selectExpr(
            f"{literal(column)} AS column_name", "missing_key"
        )
        for column, keys in parents.items()
    ]
    return key_counts.join(
        reduce(DataFrame.union, parent_key_dfs),
        ["column_name", "missing_key"],
        "left_anti",
    )


def first_invalid_column_sql(rules: DomainRules) -> str:
    """Build SQL that returns the name of a row's first invalid column, or null if all are valid."""
    return first_matching_label(
        {column: " OR ".join(checks.values()) for column, checks in rules.items()}
    )


def find_domain_violations(
    df: DataFrame, keys: Sequence[str], rules: DomainRules
) -> DataFrame:
    """Return one row per invalid column of each input row, with `column_name` and `violation`."""
    invalid_df = df.filter(f"{first_invalid_column_sql(rules)} IS NOT NULL").selectExpr(
        *keys,
        *(
            f"{first_matching_label(checks)} AS {column}"
            for column, checks in rules.items()
        ),
    )
    unpivoted_df = invalid_df.unpivot(
        list(keys), list(rules), "column_name", "violation"
    )
    return unpivoted_df.filter("violation IS NOT NULL")
