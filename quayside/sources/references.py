"""Referential integrity checks for writes to child and parent tables.

Parquet does not enforce keys, so `Warehouse` runs these joins before committing a change. Child
rows are always aggregated by key before the join, so heavily referenced parents do not cause skew.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql import exprs, literal, with_exprs
from quayside.operators.constraints import require_no_violations
from quayside.sources.tables import ForeignKey, Table, create_literal_df

TableReader = Callable[[Table, Collection | None], DataFrame]
"""Callable that reads a table, optionally restricted to specific partitions."""

_REFERENCE_COLUMNS = ["column_name", "partition_value", "key"]
_FOREIGN_KEY_COLUMNS = dict.fromkeys(
    ["table_name", "column_name", "parent_table"], "string"
)
_METRIC_EXPRS = {
    "child_rows": "row_count",
    "null_keys": "IF(key IS NULL, row_count, 0)",
    "orphan_rows": "IF(key IS NOT NULL AND members IS NULL, row_count, 0)",
    "parent_rows": "members",
    "bad_parent_keys": "IF(key IS NULL OR members > 1, members, 0)",
    "unused_parents": "IF(row_count IS NULL, members, 0)",
}


def require_parents(
    read: TableReader,
    table: Table,
    rows: DataFrame,
    partitions: Collection | None = None,
) -> None:
    """Raise `ConstraintError` if `rows` for `table` or its `partitions` have missing parents."""
    foreign_keys = table.foreign_keys
    parent_keys_df = _union_parent_keys(
        {fk: read(fk.parent, fk.across(partitions)) for fk in foreign_keys}
    )
    orphans_df = (
        _count_child_references(rows, foreign_keys)
        .filter("key IS NOT NULL")
        .join(parent_keys_df, _REFERENCE_COLUMNS, "left_anti")
    )
    require_no_violations(orphans_df, f"a foreign key of {table.full_name}")


def require_no_orphans(
    read: TableReader,
    table: Table,
    replacement_df: DataFrame,
    children: Iterable[Table],
    partitions: Collection | None = None,
) -> None:
    """Raise `ConstraintError` if `children` reference a stored key missing from `replacement_df`.

    If `partitions` is given, only those partitions are checked. Child tables are read only when a
    key is being deleted, and then only their key columns are scanned.
    """
    existing_df = read(table, partitions)
    for child in children:
        foreign_keys = child.keys_to(table)
        old_keys_df, new_keys_df = (
            _union_parent_keys(dict.fromkeys(foreign_keys, df))
            for df in (existing_df, replacement_df)
        )
        deleted_keys_df = old_keys_df.join(new_keys_df, _REFERENCE_COLUMNS, "left_anti")
        if not deleted_keys_df.isEmpty():
            references_df = _count_child_references(
                read(child, child.partitions_under(table, partitions)), foreign_keys
            )
            orphans_df = references_df.join(
                deleted_keys_df, _REFERENCE_COLUMNS, "left_semi"
            )
            require_no_violations(
                orphans_df,
                f"the foreign key from {child.full_name} to {table.full_name}",
            )


def build_foreign_key_report(read: TableReader, tables: Iterable[Table]) -> DataFrame:
    """Return one row of metrics per foreign key, scanning each table's key columns once.

    Among `child_rows`, `null_keys` counts null foreign keys and `orphan_rows` counts rows with a
    missing parent. Among `parent_rows`, `bad_parent_keys` counts rows with a null or duplicate key
    and `unused_parents` counts rows never referenced through this column. `passed` is true when
    there are no orphan rows or bad parent keys.
    """
    children = [table for table in tables if table.foreign_keys]
    if not children:
        raise ValueError("none of these tables has a foreign key")

    def join_key_counts(table: Table) -> DataFrame:
        parent_keys_df = _union_parent_keys(
            {fk: read(fk.parent, None) for fk in table.foreign_keys}
        )
        parent_counts_df = parent_keys_df.groupBy(*_REFERENCE_COLUMNS).agg(
            F.expr("count(*) AS members")
        )
        joined_df = _count_child_references(read(table, None), table.foreign_keys).join(
            parent_counts_df, _REFERENCE_COLUMNS, "full"
        )
        return with_exprs(joined_df, table_name=literal(table.full_name))

    metrics_df = (
        reduce(DataFrame.union, map(join_key_counts, children))
        .groupBy("table_name", "column_name")
        .agg(
            *exprs(*(f"sum({expr}) AS {name}" for name, expr in _METRIC_EXPRS.items()))
        )
    )
    foreign_keys = [
        (t.full_name, fk.column, fk.parent.full_name)
        for t in children
        for fk in t.foreign_keys
    ]
    foreign_keys_df = create_literal_df(
        metrics_df.sparkSession, _FOREIGN_KEY_COLUMNS, foreign_keys
    )
    report_df = foreign_keys_df.join(
        metrics_df, ["table_name", "column_name"], "left"
    ).fillna(0)
    return with_exprs(report_df, passed="orphan_rows + bad_parent_keys = 0")


def _build_reference_exprs(fk: ForeignKey, column: str) -> list[str]:
    partition_expr = f"coalesce(string({fk.within}), '')" if fk.within else "''"
    column_exprs = [literal(fk.column), partition_expr, f"bigint({column})"]
    return [
        f"{expr} AS {name}"
        for name, expr in zip(_REFERENCE_COLUMNS, column_exprs, strict=True)
    ]


def _count_child_references(
    rows: DataFrame, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({', '.join(_build_reference_exprs(fk, fk.column))})"
        for fk in foreign_keys
    )
    grouped_references = rows.selectExpr(f"inline(array({structs_sql}))").groupBy(
        *_REFERENCE_COLUMNS
    )
    return grouped_references.agg(F.expr("count(*) AS row_count"))


def _union_parent_keys(parent_dfs: Mapping[ForeignKey, DataFrame]) -> DataFrame:
    key_dfs = (
        df.selectExpr(*_build_reference_exprs(fk, fk.parent.primary_key))
        for fk, df in parent_dfs.items()
    )
    return reduce(DataFrame.union, key_dfs)
