"""Table definitions: names, column types, defaults and keys."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""


def to_ddl(columns: Columns) -> str:
    """Format `columns` as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a typed DataFrame that Catalyst knows is empty, so it can optimize joins away."""
    nulls = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid needing a Python worker."""
    values = [list(column) for column in zip(*rows, strict=True)]
    if not values:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(pa.table(values, names=list(columns)), to_ddl(columns))


def partition_values(partition: object) -> tuple:
    """Return a partition's values as a tuple, wrapping a scalar if necessary."""
    return partition if isinstance(partition, tuple) else (partition,)


class ForeignKey(NamedTuple):
    """An integer `column` whose non-null values reference the primary key of `parent`.

    `within` optionally names the first partition column of both tables, which must be non-null and
    match between a row and its parent. A change to specific partitions of either table is then
    validated against only the corresponding partitions of the other.
    """

    column: str
    parent: "Table"
    within: str | None = None

    def across(self, partitions: Collection | None) -> set | None:
        """Map one table's `partitions` to those of the other table. None means all partitions."""
        if partitions is None or not self.within:
            return None
        return {partition_values(partition)[0] for partition in partitions}


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    `partition_by` names the column or columns that define the unit of a reload, such as a file or
    a month. A table that only grows may set `bucket_by` instead, for key lookups during merges.
    Declaring `foreign_keys` registers the table in each parent's `children`.
    """

    namespace: str
    name: str
    columns: Columns
    partition_by: str | tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    children: list["Table"] = field(default_factory=list, init=False, repr=False)

    def __post_init__(self) -> None:
        for column, parent, partition_column in self.foreign_keys:
            key_types = {
                self.columns.get(column),
                parent.columns.get(parent.primary_key),
            }
            if not key_types <= {"int", "bigint"}:
                raise ValueError(
                    f"{column} and the primary key of {parent.name} must be integers"
                )
            if partition_column and any(
                table.partition_columns[:1] != [partition_column]
                for table in (self, parent)
            ):
                raise ValueError(
                    f"{self.name} and {parent.name} must be partitioned by {partition_column}"
                )
        for parent in dict.fromkeys(fk.parent for fk in self.foreign_keys):
            parent.children.append(self)

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def generation(self) -> int:
        """The table's maximum depth in the foreign key graph, or 0 if it has no parents."""
        return max((fk.parent.generation + 1 for fk in self.foreign_keys), default=0)

    @property
    def partition_columns(self) -> list[str]:
        return (
            [self.partition_by]
            if isinstance(self.partition_by, str)
            else [*self.partition_by]
        )

    @cached_property
    def journal(self) -> "Table":
        """The staging table that holds updated partitions until they are copied to this table."""
        return Table(f"{self.namespace}_stage", f"changed_{self.name}", self.columns)

    def keys_to(self, parent: "Table") -> list[ForeignKey]:
        """Return the foreign keys that reference `parent`."""
        return [fk for fk in self.foreign_keys if fk.parent is parent]

    def partitions_under(
        self, parent: "Table", partitions: Collection | None
    ) -> set | None:
        """Return the partitions that may reference `partitions` of `parent`. None means all."""
        partition_sets = [fk.across(partitions) for fk in self.keys_to(parent)]
        return None if None in partition_sets else set().union(*partition_sets)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to the table schema, filling missing columns with defaults."""
        column_exprs = {**self.defaults, **{name: name for name in df.columns}}
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )
