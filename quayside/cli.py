"""Command-line interface for loads, reports and warehouse maintenance."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from quayside.cabs import load as cab_load
from quayside.cabs import staging as cab_staging
from quayside.cabs import tables as cab_tables
from quayside.cabs.relocation import relocate_trips
from quayside.cabs.setup import set_up
from quayside.jobs import JOBS
from quayside.operators.grid import register_box_grid
from quayside.plans.budget import FileResult
from quayside.plans.manifest import IS_SKIPPED, STATUS_EXPR, Manifest
from quayside.plans.runlog import RunLog
from quayside.plans.scratch import materialize
from quayside.prescriptions import discovery
from quayside.prescriptions import load as prescription_load
from quayside.prescriptions import staging as prescription_staging
from quayside.prescriptions import tables as prescription_tables
from quayside.prescriptions.facts import relink_substances
from quayside.rides import load as ride_load
from quayside.rides import tables as ride_tables
from quayside.sales import countries, generate, reports
from quayside.sales import tables as sales_tables
from quayside.session import build_session
from quayside.sources.lines import LandingFolder
from quayside.sources.raw import SCHEMAS
from quayside.sources.references import build_foreign_key_report
from quayside.sources.warehouse import Warehouse
from quayside.streaming import cabs as cab_streams
from quayside.streaming import prescriptions as prescription_streams
from quayside.streaming.feed import Feed
from quayside.zones.dimension import require_zone_index

Options = argparse.Namespace

_TABLES_BY_SUBJECT = {
    "cabs": cab_tables,
    "rides": ride_tables,
    "prescriptions": prescription_tables,
    "sales": sales_tables,
}
_SUBJECTS_WITH_LOG = ["cabs", "prescriptions"]
_SUBJECTS_WITH_MANIFEST = [*_SUBJECTS_WITH_LOG, "rides"]

_SALES_REPORT_TABLES = [
    sales_tables.SALES,
    sales_tables.AGENTS,
    sales_tables.TERRITORIES,
]
_SALES_REPORTS = {
    "top-agents": (reports.top_agents, _SALES_REPORT_TABLES[:1]),
    "worst-country-ids": (reports.worst_country_ids, _SALES_REPORT_TABLES),
    "worst-countries": (
        reports.worst_countries,
        [*_SALES_REPORT_TABLES, sales_tables.COUNTRIES],
    ),
    "idle-agents": (reports.idle_agents, _SALES_REPORT_TABLES[:2]),
    "days-since-sale": (reports.days_since_sale, _SALES_REPORT_TABLES[:2]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a file import or foreign key check fails."""
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _list_jobs(_: Options) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: Options) -> None:
    """Run a built-in job on a directory of raw tables."""
    _output_result(JOBS[options.job](build_session(), options.data_dir), options)


def _load(options: Options) -> int:
    """Load pending CSV files from a landing folder."""
    warehouse = _warehouse(options)
    if options.subject == "rides":
        report, malformed_counts = ride_load.load_landing_folder(
            warehouse, options.landing
        )
        print(report)
        for name, line_count in malformed_counts.items():
            print(f"{name}: {line_count} unreadable lines; it stays pending")
        return int(bool(malformed_counts))
    if options.subject == "cabs":
        results = cab_load.load_landing_folder(warehouse, options.landing)
        return _report_files((result.file, result) for result in results)
    return _report_files(
        prescription_load.load_landing_folder(warehouse, options.landing).items()
    )


def _reload_cabs(options: Options) -> int:
    """Reload corrected versions of the given trip files, replacing their stored data."""
    warehouse = _warehouse(options)
    folder = LandingFolder(warehouse.spark, options.landing)
    zones = require_zone_index(warehouse)
    results = cab_load.reload_files(warehouse, folder, zones, options.files)
    return _report_files((result.file, result) for result in results)


def _relink(options: Options) -> None:
    """Link stored prescriptions to late-arriving substances."""
    _output_result(
        relink_substances(_warehouse(options)).filter("old_chem_sub <> new_chem_sub"),
        options,
    )


def _relocate(options: Options) -> None:
    """Reassign stored trips to the current zones."""
    _output_result(relocate_trips(_warehouse(options)), options)


def _rebucket_rides(options: Options) -> None:
    """Rewrite the ride fact table into the given number of buckets, one file per bucket."""
    _warehouse(options).rebucket(ride_tables.TRIPS, options.buckets)


def _list_versions(options: Options) -> None:
    """List every trip file version received by the watcher, with its outcome."""
    versions = cab_streams.build_version_report(_warehouse(options))
    _output_result(versions.orderBy("file_name", "version_no"), options)


def _stage_prescriptions(options: Options) -> None:
    """Overwrite the prescription staging tables with the rows of all monthly files in a folder."""
    prescription_staging.import_folder(_warehouse(options), options.landing)


def _stage_cabs(options: Options) -> None:
    """Overwrite the cab staging table with the valid records of all trip files in a folder."""
    warehouse = _warehouse(options)
    cab_staging.harmonize(warehouse, LandingFolder(warehouse.spark, options.landing))


def _watch(options: Options) -> None:
    """Load CSV files as they land, tracking processed files in a checkpoint."""
    warehouse = _warehouse(options)
    feed = Feed(options.landing, options.checkpoint, options.every)
    if options.subject == "cabs":
        set_up(warehouse)
        stream = cab_streams.load_trip_files(warehouse, zones=None, feed=feed)
    else:
        stream = prescription_streams.load_monthly_files(warehouse, feed)
    stream.awaitTermination()


def _discover(options: Options) -> None:
    """Register prescription files linked from catalog pages and list the pending downloads."""
    warehouse = _warehouse(options)
    pages = warehouse.spark.read.schema(SCHEMAS["portal_pages"]).parquet(options.pages)
    discovery.refresh_manifest(warehouse, pages)
    _output_result(discovery.read_pending_files(warehouse), options)


def _manage_files(options: Options) -> None:
    """List the files in a manifest, optionally skipping or requeueing some first."""
    manifest = Manifest(
        _warehouse(options), _TABLES_BY_SUBJECT[options.subject].MANIFEST
    )
    if options.skip:
        manifest.skip(options.skip)
    if options.requeue:
        manifest.requeue(options.requeue)
    _output_result(
        manifest.files()
        .selectExpr(f"{STATUS_EXPR} AS status", "*")
        .orderBy("file_name"),
        options,
    )


def _show_log(options: Options) -> None:
    """List the entries of a run log, newest first."""
    entries = RunLog(
        _warehouse(options), _TABLES_BY_SUBJECT[options.subject].LOG
    ).entries()
    _output_result(entries.orderBy("entry_no"), options)


def _verify(options: Options) -> int:
    """Validate all foreign keys, e.g. after a restore or a write by an external tool."""
    tables = [table for subject in _TABLES_BY_SUBJECT.values() for table in subject.ALL]
    report = materialize(build_foreign_key_report(_warehouse(options).read, tables))
    _output_result(report.orderBy("passed", "table_name", "column_name"), options)
    return int(not report.filter("NOT passed").isEmpty())


def _reset(options: Options) -> None:
    """Truncate or drop all tables in a subject area."""
    warehouse = _warehouse(options)
    (warehouse.drop if options.drop else warehouse.truncate)(
        *_TABLES_BY_SUBJECT[options.subject].ALL
    )


def _sql(options: Options) -> None:
    """Query the warehouse. Its tables are named <prefix>_<namespace>.<table>."""
    warehouse = _warehouse(options)
    for tables in _TABLES_BY_SUBJECT.values():
        warehouse.create(*tables.ALL)
    register_box_grid(warehouse.spark)
    _output_result(warehouse.spark.sql(options.query), options)


def _generate_sales(options: Options) -> None:
    """Overwrite the sales database with randomly generated data."""
    size = generate.PRESETS[options.size]
    generate.generate_database(_warehouse(options), size, options.seed, options.as_of)


def _import_countries(options: Options) -> int:
    """Overwrite the country table from a file, unless it contains malformed lines."""
    warehouse = _warehouse(options)
    folder, _, name = options.file.rpartition("/")
    lines = LandingFolder(warehouse.spark, folder or ".").file(name)
    return 0 if countries.import_countries(warehouse, lines) else 1


def _sales_report(options: Options) -> None:
    """Run a report on the sales database."""
    report, inputs = _SALES_REPORTS[options.report]
    _output_result(
        report(*map(_warehouse(options).read, inputs), options.as_of), options
    )


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.catalog_prefix)


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _report_files(results: Iterable[tuple[str, FileResult]]) -> int:
    any_failed = False
    for name, result in results:
        status = (
            "over its budget"
            if result.failed
            else f"{result.rows_imported} rows imported"
        )
        print(f"{name}: {result.rows_rejected} rejected, {status}")
        any_failed |= result.failed
    return int(any_failed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        uses_warehouse: bool = True,
        has_output: bool = False,
        prefix: str | None = None,
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if uses_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="root folder of the tables"
            )
            sub.add_argument(
                "--catalog-prefix", default=prefix, help="register tables for SQL"
            )
        if has_output:
            sub.add_argument(
                "--rows", type=int, default=20, help="how many rows to show"
            )
            sub.add_argument(
                "--output", help="write all rows to this new Parquet folder instead"
            )
        return sub

    as_of_kwargs = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the report date",
    }

    add_command("jobs", _list_jobs, uses_warehouse=False)

    sub = add_command("run", _run_job, uses_warehouse=False, has_output=True)
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument("data_dir")

    sub = add_command("load", _load)
    sub.add_argument("subject", choices=_SUBJECTS_WITH_MANIFEST)
    sub.add_argument("landing")

    sub = add_command("reload-cabs", _reload_cabs)
    sub.add_argument("landing")
    sub.add_argument("files", nargs="+")

    add_command("relink", _relink, has_output=True)

    add_command("relocate", _relocate, has_output=True)

    add_command("rebucket-rides", _rebucket_rides).add_argument("buckets", type=int)

    add_command("stage-cabs", _stage_cabs).add_argument("landing")

    add_command("stage-prescriptions", _stage_prescriptions).add_argument("landing")

    add_command("versions", _list_versions, has_output=True)

    sub = add_command("watch", _watch)
    sub.add_argument("subject", choices=_SUBJECTS_WITH_LOG)
    sub.add_argument("landing")
    sub.add_argument("--checkpoint", required=True)
    sub.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )

    add_command("discover", _discover, has_output=True).add_argument(
        "pages", help="a Parquet table"
    )

    sub = add_command("files", _manage_files, has_output=True)
    sub.add_argument("subject", choices=_SUBJECTS_WITH_MANIFEST)
    sub.add_argument(
        "--skip", metavar="CONDITION", help="keep these pending files out of loads"
    )
    sub.add_argument(
        "--requeue",
        metavar="CONDITION",
        nargs="?",
        const=IS_SKIPPED,
        help="by default the skipped",
    )

    add_command("log", _show_log, has_output=True).add_argument(
        "subject", choices=_SUBJECTS_WITH_LOG
    )

    add_command("verify", _verify, has_output=True)

    sub = add_command("reset", _reset)
    sub.add_argument("subject", choices=_TABLES_BY_SUBJECT)
    sub.add_argument(
        "--drop", action="store_true", help="also take them off the catalog"
    )

    add_command("sql", _sql, has_output=True, prefix="quayside").add_argument("query")

    sub = add_command("generate-sales", _generate_sales)
    sub.add_argument("size", choices=generate.PRESETS)
    sub.add_argument("--seed", type=int, default=0)
    sub.add_argument("--as-of", **as_of_kwargs)

    add_command("import-countries", _import_countries).add_argument("file")

    sub = add_command("sales-report", _sales_report, has_output=True)
    sub.add_argument("report", choices=_SALES_REPORTS)
    sub.add_argument("--as-of", **as_of_kwargs)
    return parser
