"""Monthly file sources for a load, backed by CSV files or staged tables."""

import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.sql import literal, with_exprs
from quayside.plans.scratch import staged
from quayside.prescriptions.discovery import FILE_PERIOD_EXPR, SAVED_KIND_EXPR
from quayside.prescriptions.kinds import FILE_KEY, KINDS, FileKind, MonthlyFile
from quayside.sources.csv import parse_lines
from quayside.sources.lines import LineSource, FileVersion
from quayside.sources.tables import create_literal_df

RowsContext = AbstractContextManager[DataFrame]


class MonthlyFileSource(Protocol):
    """A source of monthly prescription, address and substance files."""

    @property
    def landed(self) -> list[MonthlyFile]:
        """All file versions available in the source."""

    def screened(self, kind: FileKind, files: Sequence[MonthlyFile]) -> RowsContext:
        """Return a context manager that yields the validated rows of `files`, including rejects.

        File names must be unique. The yielded DataFrame is cheap to read twice.
        """


class StagedTableSource:
    """A source backed by staged tables, treating each `file_period` of a table as one file."""

    def __init__(self, tables: Mapping[FileKind, DataFrame]) -> None:
        self._tables = tables

    @cached_property
    def landed(self) -> list[MonthlyFile]:
        period_dfs = [
            df.select("file_period")
            .distinct()
            .selectExpr(f"{KINDS.index(kind)}", "file_period")
            for kind, df in self._tables.items()
        ]
        files = reduce(DataFrame.union, period_dfs).collect()
        return [KINDS[kind_index].staged_file(period) for kind_index, period in files]

    def screened(self, kind: FileKind, files: Sequence[MonthlyFile]) -> RowsContext:
        return nullcontext(kind.screen(_select_staged_rows(self._tables[kind], files)))


class VersionedTableSource:
    """A source backed by staged file versions in multiple folders.

    `folders` maps each version to its folder. `opened(folder, kind)` reads that folder's rows of
    the given kind.
    """

    def __init__(
        self,
        folders: Mapping[FileVersion, str],
        opened: Callable[[str, FileKind], DataFrame],
    ) -> None:
        self._folders = folders
        self._opened = opened

    @cached_property
    def landed(self) -> list[MonthlyFile]:
        return [
            MonthlyFile(kind.name, int(period_match[1]), *version)
            for version in self._folders
            for kind in KINDS
            if (
                period_match := re.fullmatch(
                    rf"T(-?[0-9]+){kind.marker}\.csv", version.file_name
                )
            )
        ]

    def screened(self, kind: FileKind, files: Sequence[MonthlyFile]) -> RowsContext:
        folder_by_file = {file: self._folders[file.version] for file in files}
        folder_dfs = (
            _select_staged_rows(
                self._opened(folder, kind),
                [f for f in files if folder_by_file[f] == folder],
            )
            for folder in sorted(set(folder_by_file.values()))
        )
        return nullcontext(kind.screen(reduce(DataFrame.union, folder_dfs)))


class MonthlyCsvSource:
    """CSV files under names such as `T201810PDPI BNFT.csv`. `naming` is SQL for a name's kind."""

    def __init__(
        self, spark: SparkSession, source: LineSource, kind_expr: str = SAVED_KIND_EXPR
    ) -> None:
        self._spark = spark
        self._source = source
        self._naming = kind_expr

    @cached_property
    def landed(self) -> list[MonthlyFile]:
        columns = {"file_name": "string", "version_no": "int"}
        versions_df = create_literal_df(self._spark, columns, self._source.versions())
        files_df = versions_df.selectExpr(
            f"{self._naming} AS file_kind", FILE_PERIOD_EXPR, *columns
        )
        return [
            MonthlyFile(*row)
            for row in files_df.filter("file_kind IS NOT NULL").collect()
        ]

    def screened(self, kind: FileKind, files: Sequence[MonthlyFile]) -> RowsContext:
        source = self._source.at([file.version for file in files])
        lines = source.read({file.file_name: file.part_no for file in files})
        files_by_name = {literal(file.file_name): file for file in files}
        validated_df = kind.screen(
            _with_file_key(parse_lines(lines, kind.csv), "file_name", files_by_name)
        )
        return staged(
            validated_df.selectExpr(
                *FILE_KEY,
                "line_id AS row_id",
                *kind.columns,
                "reason",
                "IF(reason IS NULL, NULL, line_text) AS line_text",
            )
        )


def _select_staged_rows(
    staged_df: DataFrame, files: Sequence[MonthlyFile]
) -> DataFrame:
    files_by_period = {file.file_period: file for file in files}
    return _with_file_key(
        staged_df.filter(col("file_period").isin(list(files_by_period))),
        "file_period",
        files_by_period,
    )


def _with_file_key(
    rows: DataFrame, lookup_col: str, files: Mapping[object, MonthlyFile]
) -> DataFrame:
    """Add the `FILE_KEY` columns. `files` is keyed by SQL literals of the `lookup_col` values."""

    def build_key_expr(name: str) -> str:
        values = {key: getattr(file, name) for key, file in files.items()}
        if len(distinct_values := set(values.values())) == 1:
            return str(*distinct_values)
        return f"CASE {lookup_col} {' '.join(f'WHEN {k} THEN {v}' for k, v in values.items())} END"

    return with_exprs(
        rows, **{name: build_key_expr(name) for name in FILE_KEY if name != lookup_col}
    )
