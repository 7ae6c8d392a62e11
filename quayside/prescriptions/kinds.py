"""Schemas and import-time row validation for the three kinds of monthly file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from quayside.functions import fields
from quayside.functions.sql import first_matching_label, matches_any_prefix, with_exprs
from quayside.functions.text import trim_to_null
from quayside.plans import budget
from quayside.sources.csv import IS_ROW, CsvFormat, Layout
from quayside.sources.lines import IN_PLACE_VERSION, FileVersion

IS_REJECTED = "reason IS NOT NULL"

# Columns that identify a row's source file and version within a file kind.
FILE_KEY = {"file_period": "int", "part_no": "int", "version_no": "int"}


class MonthlyFile(NamedTuple):
    """A version of a file. Files of the same kind and month are parts, numbered from 1."""

    file_kind: str
    file_period: int
    file_name: str
    version_no: int = IN_PLACE_VERSION
    part_no: int = 1

    @property
    def version(self) -> FileVersion:
        return FileVersion(self.file_name, self.version_no)

    @property
    def key(self) -> tuple[int, int, int]:
        """The values of the `FILE_KEY` columns."""
        return self.file_period, self.part_no, self.version_no


@dataclass(frozen=True, eq=False)
class FileKind:
    """A kind of file, identified by a filename `marker`. Rows hold its month in `file_period`.

    `columns` are in file order. An integer denotes a text column's maximum length in characters.
    """

    name: str
    marker: str
    raw_table: str
    columns: Mapping[str, fields.FieldType | int]
    header: bool
    reject_budget: int

    @cached_property
    def lengths(self) -> dict[str, int]:
        return {
            name: limit
            for name, limit in self.columns.items()
            if isinstance(limit, int)
        }

    @property
    def staged_name(self) -> str:
        """SQL expression for a staged row's source file name."""
        return f"printf('T%06d{self.marker}.csv', file_period)"

    def staged_file(self, period: int) -> MonthlyFile:
        """Return the single file that represents a month in a staging table."""
        return MonthlyFile(self.name, period, f"T{period:06d}{self.marker}.csv")

    @cached_property
    def csv(self) -> CsvFormat:
        types = {**self.columns, **dict.fromkeys(self.lengths, fields.TEXT)}
        layout = Layout(list(types), allow_surplus=True)
        return CsvFormat(types, [layout], header=self.header, trim=True, multiline=True)

    def screen(self, rows: DataFrame) -> DataFrame:
        """Trim text columns and flag values that are too long, preserving any existing `reason`.

        Rows without a `part_no` column default to the part and version of a `staged_file`.
        """
        if "part_no" not in rows.columns:
            rows = with_exprs(rows, part_no="1", version_no=str(IN_PLACE_VERSION))
        # The cheap byte-length check short-circuits the character count for most values.
        length_error = first_matching_label(
            {
                f"over_long:{name}": f"octet_length({name}) > {n} AND length(trim({name})) > {n}"
                for name, n in self.lengths.items()
            }
        )
        return with_exprs(
            rows,
            reason=(
                f"coalesce(reason, {length_error})"
                if "reason" in rows.columns
                else length_error
            ),
            **{name: trim_to_null(name) for name in self.lengths},
        )

    def judge(
        self,
        screened: DataFrame,
        files: Sequence[MonthlyFile] = (),
        exclusion_expr: str = "NULL",
    ) -> list[budget.FileResult]:
        """Check each file in `screened` or `files` against the reject budget.

        `exclusion_expr` is SQL for the reason, if any, that a non-rejected row is excluded.
        """
        outcome = expr(
            f"IF({IS_REJECTED}, 'rejected', coalesce({exclusion_expr}, 'loaded'))"
        )
        counts = (
            screened.filter(IS_ROW).groupBy(*FILE_KEY, outcome.alias("outcome")).count()
        )
        return self.results(counts, files)

    def results(
        self, counts: DataFrame, files: Sequence[MonthlyFile]
    ) -> list[budget.FileResult]:
        """Collect results from each file's `count` per `outcome`, sorted by `FILE_KEY`."""
        outcomes = counts.select(struct(*FILE_KEY), "outcome", "count")
        return budget.collect_file_results(
            outcomes, self.reject_budget, [file.key for file in files]
        )


def filter_imported_rows(
    screened: DataFrame, results: list[budget.FileResult]
) -> DataFrame:
    """Return the non-rejected rows of files within the reject budget."""
    return screened.filter(
        matches_any_prefix(list(FILE_KEY), budget.get_passed_files(results))
    ).filter("reason IS NULL")


def get_passed_parts(results: list[budget.FileResult]) -> list[tuple[int, int]]:
    """Return the period and part number of each file within the reject budget."""
    return [(period, part) for period, part, _ in budget.get_passed_files(results)]


SUBSTANCES = FileKind(
    name="substances",
    marker="CHEM SUBS",
    raw_table="substances",
    columns={"chem_sub": 9, "chemical_name": 40},
    header=True,
    reject_budget=10,
)

ADDRESS_TEXT_COLUMNS = [
    "practice_name",
    "address_part1",
    "address_part2",
    "address_part3",
    "address_part4",
    "postcode_full",
]
ADDRESSES = FileKind(
    name="addresses",
    marker="ADDR BNFT",
    raw_table="practice_addresses",
    columns={
        "row_period": fields.integer(6),
        "practice": 6,
        **dict.fromkeys(ADDRESS_TEXT_COLUMNS, 50),
    },
    header=False,
    reject_budget=10,
)

PRESCRIPTIONS = FileKind(
    name="prescriptions",
    marker="PDPI BNFT",
    raw_table="prescriptions",
    columns={
        "sha": 3,
        "pct": 3,
        "practice": 6,
        "bnf_code": 15,
        "bnf_name": 60,
        "item_count": fields.integer(9),
        "nic": fields.decimal(10, 2),
        "act_cost": fields.decimal(10, 2),
        "quantity": fields.integer(9),
        "row_period": fields.integer(6),
    },
    header=True,
    reject_budget=10_000,
)

KINDS = (SUBSTANCES, ADDRESSES, PRESCRIPTIONS)

# The union of all kinds' columns, for tables that hold rows of every kind.
ANY_KIND = replace(
    PRESCRIPTIONS,
    name="any",
    columns={**PRESCRIPTIONS.columns, **ADDRESSES.columns, **SUBSTANCES.columns},
    header=False,
)


def summarize_import_status(
    screened_by_kind: Mapping[FileKind, DataFrame],
) -> DataFrame:
    """Return one row per file with its counts, reject budget and status (OK, WARN or FAILED)."""
    counts = [
        budget.count_rejects(rows, "file_period", IS_REJECTED).selectExpr(
            "*", f"'{kind.name}' AS file_kind", f"{kind.reject_budget} AS reject_budget"
        )
        for kind, rows in screened_by_kind.items()
    ]
    return budget.with_status(reduce(DataFrame.union, counts)).select(
        "file_kind",
        "file_period",
        "rows_read",
        "rows_rejected",
        "rows_imported",
        "reject_budget",
        "status",
    )
