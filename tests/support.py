"""Test helpers for building inputs and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.lines import LINE_COLUMNS
from quayside.sources.raw import SCHEMAS
from quayside.sources.tables import Table, to_ddl
from quayside.sources.warehouse import Warehouse

Job = Callable[[SparkSession, str], DataFrame]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Create an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, Mapping) else dict(zip(fields.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, fields)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Build line table rows from a mapping of file names to lines."""
    lines = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def create_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    return create_df(spark, to_ddl(LINE_COLUMNS), make_line_rows(files))


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files to `folder` from a mapping of file names to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def write_tables(folder: Path, tables: Mapping[str, Iterable]) -> Path:
    """Write all raw tables as Parquet. Any missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session configuration within a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values, then by float values, with nulls first."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort a DataFrame's rows, optionally selecting SQL expressions first."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""

    def values_equal(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_one_to_one(
    rows: Sequence[Row], surrogate_key: str, *natural_key: str
) -> None:
    """Assert that natural and surrogate keys map one-to-one and are only ever null together."""
    pairs = {
        (row[surrogate_key], tuple(row[name] for name in natural_key)) for row in rows
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert all((key is None) == (value == (None,)) for key, value in pairs)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan_lines(df: DataFrame) -> list[str]:
    """Execute a DataFrame and return the lines of its final physical plan."""
    df.collect()
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    return [
        re.sub(r"^[ :+-]*(\*\(\d+\) )?", "", line) for line in final_plan.splitlines()
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        rows = metric.get().value() if metric.isDefined() else 0
        return rows + sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


class CrashingWarehouse(Warehouse):
    """Simulates a crash before or after a write to `table`, once `allowed_writes` have succeeded."""

    def __init__(
        self, warehouse: Warehouse, when: str, table: Table, allowed_writes: int = 0
    ) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self._when = when
        self._table = table
        self._spared = allowed_writes
        for name in ("append", "replace", "replace_partitions"):
            setattr(self, name, partial(self._write, getattr(self, name)))

    def _write(self, write_fn, table, *args, **kwargs):
        self._spared -= table is self._table
        if self._spared >= 0:
            return write_fn(table, *args, **kwargs)
        if table is self._table and self._spared == -1 and self._when == "after":
            write_fn(table, *args, **kwargs)
        raise OSError("simulated crash")


class RawTables:
    """A directory of raw Parquet tables that can be queried with both Spark and DuckDB."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        names: Iterable[str] = SCHEMAS,
        may_use_arrow: bool = False,
    ) -> None:
        self._spark = spark
        self._may_use_arrow = may_use_arrow
        self._folder = str(folder)
        self._duckdb = duckdb.connect()
        for name in names:
            self._duckdb.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def run(self, job: Job) -> list[Row]:
        return self._result(job).collect()

    def sql(self, query: str) -> list[tuple]:
        return self._duckdb.execute(query).fetchall()

    def check(
        self, job: Job, query: str, ignored_columns: Sequence[str] = ()
    ) -> list[Row]:
        """Assert that a job matches a SQL query, except for `ignored_columns`, and return its rows."""
        result = self._result(job)
        cursor = self._duckdb.execute(query)
        types = [
            (c[0], _SPARK_TYPES.get(str(c[1]), str(c[1]).lower()))
            for c in cursor.description
        ]
        assert [
            column for column in result.dtypes if column[0] not in ignored_columns
        ] == types

        rows = result.collect()
        compared_indices = [
            n for n, name in enumerate(result.columns) if name not in ignored_columns
        ]
        assert_same_rows(
            ([row[n] for n in compared_indices] for row in rows), cursor.fetchall()
        )
        return rows

    def _result(self, job: Job) -> DataFrame:
        result = job(self._spark, self._folder)
        plan = get_physical_plan(result)
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert "EvalPython" not in plan or self._may_use_arrow
        return result
