"""Incremental load of monthly trip files into the trip table."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.cabs import codes, tables
from quayside.cabs.layouts import TRIP_CSV, parse_trip_lines, with_layout
from quayside.cabs.manifest import URL_FILE, refresh_manifest
from quayside.cabs.relocation import sync_and_get_zone_index
from quayside.cabs.setup import set_up
from quayside.cabs.staging import REJECT_BUDGET, store_files
from quayside.functions.sql import exprs, literal, with_exprs
from quayside.operators.constraints import (
    first_invalid_column_sql,
    find_groups_with_invalid_ids,
    require_no_violations,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import number_rows
from quayside.operators.spatial import ShapeIndex
from quayside.plans.budget import FileResult, FileResultsCallback
from quayside.plans.manifest import Manifest
from quayside.plans.queue import FileQueue
from quayside.plans.runlog import RunLog
from quayside.plans.scratch import scratch_scope
from quayside.sources.csv import Layout
from quayside.sources.lines import IDS_PER_FILE, LandingFolder, LineSource
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse
from quayside.zones import dimension
from quayside.zones.locate import backfill_zones

# Files are marked as loaded in batches of this size, so an interrupted run redoes only one batch.
FILES_PER_COMMIT = 200


def load_landing_folder(warehouse: Warehouse, landing_dir: str) -> list[FileResult]:
    """Incrementally load a landing folder of trip files into the warehouse.

    The manifest is refreshed first if the folder contains the URL list, as are the zones if it
    contains both zone files. Only if the zones have changed is their index rebuilt, after which
    the stored trips are reassigned to their new zones.
    """
    folder = LandingFolder(warehouse.spark, landing_dir)
    landed_files = folder.landed()
    set_up(warehouse)
    if URL_FILE in landed_files:
        refresh_manifest(warehouse, folder.file(URL_FILE))
    if all(name in landed_files for name in dimension.FILES):
        dimension.import_zone_files(warehouse, *map(folder.file, dimension.FILES))
    return load_pending(warehouse, folder, sync_and_get_zone_index(warehouse))


def load_pending(
    warehouse: Warehouse,
    source: LineSource,
    zones: ShapeIndex,
    *,
    reject_budget: int = REJECT_BUDGET,
    files_per_commit: int = FILES_PER_COMMIT,
    log_idle: bool = True,
    before_stamp: FileResultsCallback | None = None,
    after_stamp: FileResultsCallback | None = None,
) -> list[FileResult]:
    """Load the manifest's pending files as one logged run.

    Every version of a file is loaded in order. Files that have not landed, have no layout or exceed
    the reject budget stay pending. `before_stamp` is called with each batch once it is written and
    logged, and may raise to leave it pending too; `after_stamp` is called once the batch is marked
    as loaded. A run with nothing to load is logged only if `log_idle` is set.
    """
    loadable_files = get_loadable_files(warehouse.read(tables.MANIFEST))
    queue = FileQueue(warehouse, tables.MANIFEST)
    queue.register(source.versions(loadable_files))
    results: list[FileResult] = []
    if not (log_idle or queue.due()):
        return results
    with RunLog(warehouse, tables.LOG).run("load_trips") as run:
        while versions := queue.due()[:files_per_commit]:
            file_ids = {name: loadable_files[name] for name, _ in versions}
            with scratch_scope():
                lines = source.at(versions).read(file_ids)
                batch_results = store_trips(
                    warehouse, lines, file_ids, zones, reject_budget
                )
            queue.commit(
                run,
                dict(zip(versions, batch_results, strict=True)),
                before_stamp,
                after_stamp,
            )
            results += batch_results
    return results


def reload_files(
    warehouse: Warehouse,
    source: LineSource,
    zones: ShapeIndex,
    file_names: Collection[str],
) -> list[FileResult]:
    """Requeue the manifest files in `file_names` and load their new versions in a separate run.

    Each file's rejected lines are overwritten, as are its trips unless it exceeds the reject
    budget. The trips, rejects and load timestamps of other loaded files are unchanged.
    """
    Manifest(warehouse, tables.MANIFEST).requeue(
        col("file_name").isin(list(file_names))
    )
    return load_pending(warehouse, source, zones)


def get_loadable_files(manifest_df: DataFrame) -> dict[str, int]:
    """Map file name to file id for each manifest file with a known layout."""
    routed = with_layout(manifest_df).filter("layout IS NOT NULL")
    return dict(routed.select("file_name", "file_id").collect())


def store_trips(
    warehouse: Warehouse,
    lines: DataFrame,
    file_ids: Mapping[str, int],
    zones: ShapeIndex,
    reject_budget: int = REJECT_BUDGET,
) -> list[FileResult]:
    """Overwrite the trips and rejected lines of whole files. Large loads do not shuffle trips.

    Trips that violate the trip table's domain rules are rejected as 'domain:<column>' and do not
    count toward the reject budget.
    """
    file_id_lookup = create_literal_df(
        warehouse.spark,
        {"file_name": "string", "src_file_id": "bigint"},
        file_ids.items(),
    )

    def publish(trips: DataFrame, file_names: list[str]) -> None:
        keyed = _with_trip_ids(
            lookup_join(trips, file_id_lookup, ["file_name"], "inner")
        )
        partition_values = [file_ids[name] for name in file_names]
        warehouse.replace_partitions(
            tables.TRIPS, _to_production_rows(keyed, zones), partition_values
        )

    return store_files(
        warehouse, _parse_and_validate_lines(lines), file_ids, publish, reject_budget
    )


def summarize_reject_causes(lines: DataFrame) -> DataFrame:
    """Count lines a load would reject by file, reason and column, with the first line number."""

    def field_name_sql(layout: Layout) -> str:
        names = ", ".join(literal(name or "") for name in layout.fields)
        return f"try_element_at(array({names}), field_no)"

    invalid_column = "nullif(split_part(reason, ':', 2), '')"
    cause_cols = exprs(
        "split_part(reason, ':', 1) AS reason",
        f"coalesce({TRIP_CSV.by_layout(field_name_sql)}, {invalid_column}) AS column_name",
    )
    return (
        _parse_and_validate_lines(lines)
        .filter("reason IS NOT NULL")
        .groupBy("file_name", *cause_cols)
        .agg(*exprs("count(*) AS lines", "min(line_no) AS first_line_no"))
    )


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    domain_reason = f"'domain:' || {first_invalid_column_sql(codes.DOMAIN_RULES)}"
    return with_exprs(
        parse_trip_lines(lines), reason=f"coalesce(reason, {domain_reason})"
    )


def _with_trip_ids(trips: DataFrame) -> DataFrame:
    """Derive `trip_id` from the file id and line number, and validate the key.

    This prevents id collisions across files, regardless of how the source identifies lines. Only
    files with duplicate or out-of-range line numbers need to be sorted and renumbered.
    """

    def with_ids(df: DataFrame, seq_col: str) -> DataFrame:
        offset = f"IF({seq_col} >= 0 AND {seq_col} < {IDS_PER_FILE}, {seq_col}, NULL)"
        return with_exprs(df, trip_id=f"src_file_id * {IDS_PER_FILE} + {offset}")

    keyed = with_ids(trips, "line_no")
    invalid_files = find_groups_with_invalid_ids(
        keyed, "src_file_id", "trip_id"
    ).collect()
    if not invalid_files:
        return keyed
    needs_rekey = col("src_file_id").isin([row.src_file_id for row in invalid_files])
    renumbered = number_rows(
        trips.filter(needs_rekey), ["src_file_id", "line_no", "line_id"], "n"
    ).rows
    rekeyed = with_ids(renumbered, "n").drop("n")
    require_no_violations(
        find_groups_with_invalid_ids(rekeyed, "src_file_id", "trip_id"),
        "the key of the trips",
    )
    return keyed.filter(~needs_rekey).union(rekeyed)


def _to_production_rows(trips: DataFrame, zones: ShapeIndex) -> DataFrame:
    return with_exprs(
        codes.normalize_codes(backfill_zones(trips, zones)),
        pickup_date="CAST(pickup_datetime AS DATE)",
        dropoff_date="CAST(dropoff_datetime AS DATE)",
        pickup_location_id="pickup_locationid",
        dropoff_location_id="dropoff_locationid",
    )
