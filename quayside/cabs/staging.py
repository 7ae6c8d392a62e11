"""Stage trip files: cast and validate records, without cleaning them or assigning zones."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.cabs import layouts, tables
from quayside.functions.sql import with_exprs
from quayside.operators.dimensions import insert_with_surrogate_keys
from quayside.plans import budget
from quayside.plans.parallel import run_concurrently
from quayside.plans.queue import FileQueue
from quayside.plans.runlog import RunLog
from quayside.plans.scratch import staged
from quayside.sources.csv import IS_MALFORMED, filter_valid_records, filter_rejects
from quayside.sources.lines import LineSource, FileVersion
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse

REJECT_BUDGET = 10_000

_OUTCOME = f"IF({IS_MALFORMED}, 'rejected', coalesce(reason, 'loaded'))"


def evaluate_reject_budgets(
    lines: DataFrame, reject_budgets: Sequence[int]
) -> DataFrame:
    """Evaluate each file with a known layout against each reject budget, without writing."""
    reject_counts = layouts.rejected_trip_lines(lines).groupBy("file_name").count()
    counts = (
        layouts.route_files(lines)
        .filter("layout IS NOT NULL")
        .join(reject_counts, "file_name", "left")
        .selectExpr(
            "file_name",
            "data_lines AS rows_read",
            "coalesce(count, 0) AS rows_rejected",
            f"explode(array({', '.join(map(str, reject_budgets))})) AS reject_budget",
        )
    )
    return budget.with_status(counts).selectExpr(
        "file_name",
        "reject_budget",
        "rows_read AS data_lines",
        "rows_rejected AS rejected_lines",
        "rows_imported AS imported_lines",
        "status",
    )


def store_rejects(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite the reject table with the lines that cannot be imported."""
    warehouse.replace(tables.REJECTED_LINES, layouts.rejected_trip_lines(lines))


def harmonize(warehouse: Warehouse, source: LineSource) -> None:
    """Overwrite the imported trips table with all valid records, ignoring reject budgets."""
    warehouse.replace(
        tables.IMPORTED_TRIPS,
        filter_valid_records(layouts.parse_trip_lines(source.all_files())),
    )


def store_files(
    warehouse: Warehouse,
    parsed: DataFrame,
    file_names: Collection[str],
    store_trips: Callable[[DataFrame, list[str]], None],
    reject_budget: int,
) -> list[budget.FileResult]:
    """Check whole parsed files against the reject budget, then store rejects and accepted trips.

    `store_trips` receives the valid trips and the names of the passing files, whose trips it must
    replace. Lines are parsed once into a staged table that retains raw text only for rejects.
    """
    with staged(
        with_exprs(parsed, line_text="IF(reason IS NULL, NULL, line_text)")
    ) as rows:
        outcome_counts = rows.groupBy("file_name", expr(_OUTCOME)).count()
        results = budget.collect_file_results(outcome_counts, reject_budget, file_names)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(
                tables.REJECTED_LINES, filter_rejects(rows), file_names
            ),
            lambda: store_trips(
                filter_valid_records(rows), budget.get_passed_files(results)
            ),
        )
    return results


def import_files(
    warehouse: Warehouse, source: LineSource, reject_budget: int = REJECT_BUDGET
) -> list[budget.FileResult]:
    """Import all pending landed files with a known layout in a single logged run."""

    def store_trips(trips: DataFrame, file_names: list[str]) -> None:
        warehouse.replace_partitions(tables.IMPORTED_TRIPS, trips, file_names)

    with RunLog(warehouse, tables.LOG).run("import_trip_files") as run:
        file_names = source.landed()
        landed = create_literal_df(
            warehouse.spark, {"file_name": "string"}, zip(file_names)
        )
        routed = layouts.with_layout(layouts.with_type_and_month(landed))
        supported = routed.filter("layout IS NOT NULL")
        insert_with_surrogate_keys(
            warehouse, tables.IMPORT_MANIFEST, supported, ["file_name"], "file_id"
        )

        queue = FileQueue(warehouse, tables.IMPORT_MANIFEST)
        queue.register(map(FileVersion, file_names))
        pending = {name: queue.entries[name]["file_id"] for name, _ in queue.due()}
        if not pending:
            return []
        parsed = layouts.parse_trip_lines(source.read(pending))
        results = store_files(warehouse, parsed, pending, store_trips, reject_budget)
        queue.commit(run, {FileVersion(result.file): result for result in results})
        return results
