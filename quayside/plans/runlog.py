"""An audit log of load runs and their per-file events."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, max_by, struct

from quayside.functions.sql import matches_any_prefix
from quayside.operators.joins import lookup_join
from quayside.operators.merge import last_per_key
from quayside.operators.ordering import number_rows
from quayside.plans.budget import FileResult
from quayside.plans.parallel import run_concurrently
from quayside.sources.tables import Table, create_literal_df
from quayside.sources.warehouse import Warehouse

IMPORTED = "rows imported"
REJECTED = "rows rejected"
EXCLUDED = "rows left out"
OVER_BUDGET = "over the budget"


class LogTables(NamedTuple):
    """The header and detail tables of a run log."""

    runs: Table
    details: Table


def define_log_tables(namespace: str) -> LogTables:
    """Define the run log tables in a namespace."""
    run_columns = {
        "run_id": "int",
        "job_name": "string",
        "status": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    }
    detail_columns = {
        "run_id": "int",
        "detail_no": "int",
        "log_time": "timestamp_ntz",
        "log_level": "string",
        "log_message": "string",
        "row_count": "bigint",
        "file_name": "string",
        "version_no": "int",
        "attempt_no": "int",
    }
    return LogTables(
        Table(
            namespace,
            "job_runs",
            run_columns,
            defaults={"start_time": "localtimestamp()"},
        ),
        Table(
            namespace,
            "job_details",
            detail_columns,
            defaults={"log_time": "localtimestamp()"},
        ),
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


class Attempt(NamedTuple):
    """An attempt to load a file version. A retry after a crash reuses the attempt number."""

    file_name: str
    version_no: int
    attempt_no: int


class _LogEntry(NamedTuple):
    log_level: str
    log_message: str
    row_count: int | None = None
    file_name: str | None = None
    version_no: int | None = None
    attempt_no: int | None = None


class Run:
    """A run in progress. Entries are written immediately, so they survive if the run is killed."""

    def __init__(self, warehouse: Warehouse, tables: LogTables, job_name: str) -> None:
        self._warehouse = warehouse
        self._tables = tables
        self._job_name = job_name
        self._start_time = utc_now()
        self._failed = False
        self._rows_imported = self._entry_count = 0

        runs_df, details_df = map(warehouse.read, tables)
        log_df = runs_df.selectExpr("run_id", "'' AS log_level").union(
            details_df["run_id", "log_level"]
        )
        last_run_id, finished_count = log_df.selectExpr(
            "coalesce(max(run_id), 0)", "count_if(log_level = 'FINISH')"
        ).first()
        self.run_id = last_run_id + 1
        self._follows_a_stop = finished_count < last_run_id

    def log_files(self, results: Mapping[Attempt, FileResult]) -> None:
        """Log an error for each failed file, and row and reject counts for the others.

        Call this before updating the manifest. If a run crashes in between, a later run repeats the
        same attempts without duplicating their log entries.
        """
        existing_entries = self._logged(results) if self._follows_a_stop else {}
        entries = []
        for attempt, result in results.items():
            self._failed |= result.failed
            self._rows_imported += result.rows_imported
            attempt_entries = [
                _LogEntry(*entry, *attempt) for entry in _iter_file_log_entries(result)
            ]
            if set(attempt_entries) != existing_entries.get(attempt):
                entries += attempt_entries
        self._store(entries)

    def finish(self) -> None:
        """End the run, with status 'FAILED' if any file failed."""
        self._store(
            [_LogEntry("FINISH", "run finished", self._rows_imported)], ended=True
        )

    def stop(self, error: BaseException) -> None:
        """Log `error` and end the run with status 'FAILED'."""
        self._failed = True
        message = f"run stopped by {type(error).__name__}: {error}"
        self._store([_LogEntry("ERROR", message)], ended=True)

    def _logged(self, attempts: Collection[Attempt]) -> dict[tuple, set[tuple]]:
        """Return each attempt's entries from the latest run that logged it, if any."""
        by_run_df = (
            self._warehouse.read(self._tables.details)
            .filter(matches_any_prefix(Attempt._fields, attempts))
            .groupBy(*Attempt._fields, "run_id")
            .agg(collect_list(struct(*_LogEntry._fields)).alias("entries"))
        )
        latest_rows = last_per_key(by_run_df, Attempt._fields, ["run_id"]).collect()
        return {row[: len(Attempt._fields)]: set(row.entries) for row in latest_rows}

    def _store(self, entries: list[_LogEntry], ended: bool = False) -> None:
        warehouse, (runs_table, details_table) = self._warehouse, self._tables
        numbered = enumerate(entries, self._entry_count + 1)
        rows = [
            (self.run_id, detail_no, utc_now(), *entry) for detail_no, entry in numbered
        ]
        rows = create_literal_df(warehouse.spark, details_table.columns, rows).coalesce(
            1
        )
        steps = [lambda: warehouse.append(details_table, rows)]

        if ended or not self._entry_count:
            status = ("FAILED" if self._failed else "OK") if ended else "RUNNING"
            run_row = (
                self.run_id,
                self._job_name,
                status,
                self._start_time,
                utc_now() if ended else None,
            )
            other_runs_df = warehouse.read(runs_table).filter(
                f"run_id <> {self.run_id}"
            )
            runs_df = other_runs_df.union(
                create_literal_df(warehouse.spark, runs_table.columns, [run_row])
            )
            steps.append(lambda: warehouse.replace(runs_table, runs_df.coalesce(1)))
        self._entry_count += len(entries)
        run_concurrently(warehouse.spark, *steps)


class RunLog:
    """Records and queries run history in a warehouse. Timestamps are in UTC."""

    def __init__(self, warehouse: Warehouse, tables: LogTables) -> None:
        self._warehouse = warehouse
        self._tables = tables

    @contextmanager
    def run(self, job_name: str) -> Iterator[Run]:
        """Log the `with` block as a run. A killed run keeps the status 'RUNNING'."""
        run = Run(self._warehouse, self._tables, job_name)
        try:
            yield run
        except BaseException as error:
            run.stop(error)
            raise
        run.finish()

    def entries(self) -> DataFrame:
        """Return all entries with their run's job name and status. `entry_no` 1 is the latest."""
        runs_df, details_df = map(self._warehouse.read, self._tables)
        numbered_df = number_rows(
            details_df, [desc("run_id"), desc("detail_no")], "entry_no"
        ).rows
        headers_df = runs_df.selectExpr("run_id", "job_name", "status AS run_status")
        return lookup_join(numbered_df, headers_df, ["run_id"])

    def by_file(self, *extra_keys: str) -> DataFrame:
        """Return each file's `logged_loads` and latest `imported`, `rejected` and `left_out` counts.

        Include 'version_no' in `extra_keys` to get one row per version.
        """

        def sum_rows_sql(*prefixes: str) -> str:
            condition = " OR ".join(
                f"startswith(log_message, '{prefix}')" for prefix in prefixes
            )
            return f"sum(IF({condition}, row_count, 0))"

        count_exprs = {
            "imported": sum_rows_sql(IMPORTED),
            "rejected": sum_rows_sql(REJECTED, OVER_BUDGET),
            "left_out": sum_rows_sql(EXCLUDED),
        }
        return (
            self._warehouse.read(self._tables.details)
            .filter("file_name IS NOT NULL")
            .groupBy(*Attempt._fields, "run_id")
            .agg(
                F.expr(f"count_if(log_message = '{IMPORTED}') AS loads"),
                *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            )
            .groupBy("file_name", *extra_keys)
            .agg(
                F.expr("int(sum(loads)) AS logged_loads"),
                *(
                    max_by(name, struct("run_id", "attempt_no")).alias(name)
                    for name in count_exprs
                ),
            )
        )


def _iter_file_log_entries(result: FileResult) -> Iterator[tuple[str, str, int]]:
    if result.failed:
        cause = f"{OVER_BUDGET} of {result.reject_budget} rejects"
        yield "ERROR", f"{cause}; the file stays pending", result.rows_rejected
        return
    yield "INFO", IMPORTED, result.rows_imported
    if result.rows_rejected:
        yield "WARN", REJECTED, result.rows_rejected
    for reason, row_count in sorted(result.left_out.items()):
        yield "WARN", f"{EXCLUDED}: {reason}", row_count
