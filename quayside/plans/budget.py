"""Reject budgets: the maximum number of invalid rows a file can contain and still be loaded."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from quayside.functions.sql import exprs, first_matching_label, with_exprs

logger = logging.getLogger(__name__)


def count_rejects(rows: DataFrame, file_col: str, reject_condition: str) -> DataFrame:
    """Return `rows_read` and `rows_rejected` counts grouped by `file_col`."""
    return rows.groupBy(file_col).agg(
        *exprs(
            "count(*) AS rows_read", f"count_if({reject_condition}) AS rows_rejected"
        )
    )


def with_status(counts: DataFrame) -> DataFrame:
    """Add `rows_imported` and `status` to `count_rejects` output. Needs a `reject_budget` column."""
    exceeds_budget = "rows_rejected > reject_budget"
    return with_exprs(
        counts,
        rows_imported=f"IF({exceeds_budget}, 0, rows_read - rows_rejected)",
        status=first_matching_label(
            {"FAILED": exceeds_budget, "WARN": "rows_rejected > 0"}, default="OK"
        ),
    )


@dataclass(frozen=True)
class FileResult:
    """The load result for one file. A failed file loads no rows and remains pending.

    `left_out` counts, by reason, parseable rows that were skipped without using the reject budget.
    """

    file: str | tuple
    reject_budget: int
    rows_read: int = 0
    rows_rejected: int = 0
    left_out: Mapping[str, int] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        return self.rows_rejected > self.reject_budget

    @property
    def rows_imported(self) -> int:
        rows_excluded = self.rows_rejected + sum(self.left_out.values())
        return 0 if self.failed else self.rows_read - rows_excluded


FileResultsCallback = Callable[[list[FileResult]], None]


def collect_file_results(
    outcomes: DataFrame, reject_budget: int, files: Iterable = ()
) -> list[FileResult]:
    """Collect (file, outcome, row count) rows into per-file results, sorted by file.

    Outcomes other than 'loaded' and 'rejected' are counted in `left_out`. Every entry in `files`
    gets a result, even if it has no rows.
    """
    counts_by_file: dict = {file: {} for file in files}
    for file, outcome, row_count in outcomes.collect():
        counts_by_file.setdefault(file, {})[outcome] = row_count
    return [
        FileResult(
            file,
            reject_budget,
            rows_read=sum(counts.values()),
            rows_rejected=counts.get("rejected", 0),
            left_out={
                reason: n
                for reason, n in counts.items()
                if reason not in ("loaded", "rejected")
            },
        )
        for file, counts in sorted(counts_by_file.items())
    ]


def log_failed_files(results: Iterable[FileResult]) -> None:
    """Log a warning for each file that exceeded its reject budget."""
    for result in results:
        if result.failed:
            logger.warning(
                "file %s not loaded: %d rejects", result.file, result.rows_rejected
            )


def get_passed_files(results: Iterable[FileResult]) -> list:
    """Return the files that did not exceed their reject budget."""
    return [result.file for result in results if not result.failed]
