"""Merge ride exports into the star schema.

Every step inserts only missing rows, and dimension members are written before the facts that
reference them. A merge is therefore idempotent and safe to rerun after a failure at any point.
"""

import re
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from quayside.functions.sql import exprs, first_matching_label, money_sum, with_exprs
from quayside.functions.text import matches
from quayside.operators import constraints
from quayside.operators.dimensions import insert_missing
from quayside.operators.increments import find_rows_to_insert
from quayside.operators.joins import lookup_join
from quayside.operators.merge import first_per_key
from quayside.plans.budget import count_rejects
from quayside.plans.manifest import Manifest
from quayside.plans.parallel import run_concurrently
from quayside.plans.scratch import staged
from quayside.rides import dimensions, formats, tables
from quayside.rides.dimensions import KEYED_DIMENSIONS, MASKED_ID, KeyedDimension
from quayside.sources.csv import find_rejects, parse_lines, filter_valid_records
from quayside.sources.lines import LandingFolder
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse

_EXPORT_FILE_PATTERN = re.compile(r"rides_(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv")
_TRIP_ID_PATTERN = r"\p{ASCII}{1,40}"
_IS_REJECTED = "reason IS NOT NULL"


class MergeReport(NamedTuple):
    """Row counts for a merge. Skipped rows are duplicates or corrections of an existing trip."""

    rows_read: int
    rows_rejected: int
    trips_inserted: int
    rows_skipped: int
    new_taxis: int
    new_companies: int
    new_payment_types: int
    fact_rows: int


def load_star_schema(
    warehouse: Warehouse,
    rides: DataFrame,
    tract_lines: DataFrame,
    area_lines: DataFrame,
) -> MergeReport:
    """Create any missing tables, then merge the two lookup files and the staged rides."""
    warehouse.create(*tables.ALL)
    dimensions.load_places(warehouse, tract_lines, area_lines)
    return merge_rides(warehouse, rides)


def load_landing_folder(
    warehouse: Warehouse, landing_dir: str
) -> tuple[MergeReport, dict[str, int]]:
    """Run `load_star_schema` on the tract and area files and pending rides_YYYY-MM-DD.csv exports.

    Returns the merge report and the malformed line count for each export that has any. Malformed
    lines count as rejected. The export's other lines are merged, and it stays pending until it is
    fixed or skipped.
    """
    folder = LandingFolder(warehouse.spark, landing_dir)
    manifest = Manifest(warehouse, tables.MANIFEST)
    dates_by_file = {
        match[0]: match["date"]
        for match in map(_EXPORT_FILE_PATTERN.fullmatch, folder.landed())
        if match
    }
    landed_files = create_literal_df(
        warehouse.spark, {"file_name": "string"}, zip(dates_by_file)
    )
    insert_missing(warehouse, tables.MANIFEST, landed_files.coalesce(1), ["file_name"])
    pending_files = dates_by_file.keys() & {
        row.file_name for row in manifest.pending().collect()
    }

    lines = folder.read(
        {
            name: date.fromisoformat(dates_by_file[name]).toordinal()
            for name in pending_files
        }
    )
    malformed_lines = find_rejects(lines, formats.EXPORT_CSV)
    warehouse.replace_partitions(tables.REJECTED_LINES, malformed_lines, pending_files)
    rides = filter_valid_records(parse_lines(lines, formats.EXPORT_CSV)).selectExpr(
        "line_id AS row_id",
        "CAST(substring(file_name, -14, 10) AS DATE) AS export_date",
        *formats.EXPORT_CSV.types,
    )
    geography_lookups = [
        folder.file(formats.TRACT_FILE),
        folder.file(formats.AREA_FILE),
    ]
    report = load_star_schema(warehouse, rides, *geography_lookups)

    rejected_lines = warehouse.read(tables.REJECTED_LINES, pending_files)
    malformed_counts = dict(rejected_lines.groupBy("file_name").count().collect())
    manifest.mark_loaded(
        col("file_name").isin(list(pending_files - malformed_counts.keys()))
    )
    total_malformed = sum(malformed_counts.values())
    counts = {
        "rows_read": report.rows_read + total_malformed,
        "rows_rejected": report.rows_rejected + total_malformed,
    }
    return report._replace(**counts), malformed_counts


def merge_rides(warehouse: Warehouse, rides: DataFrame) -> MergeReport:
    """Insert new dimension members and trips from staged rides, and quarantine rejected rows."""
    with staged(_validate_rides(rides, warehouse.read(tables.COMMUNITY_AREAS))) as rows:
        return _merge(warehouse, rows, _prepare_merge(warehouse, rows))


def merge_each_export(
    warehouse: Warehouse, rides: DataFrame
) -> dict[date, MergeReport]:
    """Merge exports sequentially, oldest first. Rows are cast and validated only once."""
    validated_rides = _validate_rides(rides, warehouse.read(tables.COMMUNITY_AREAS))
    with staged(validated_rides, partition_by="export_date") as rows:
        reports = {}
        for export in _prepare_merge(warehouse, rows):
            export_rows = rows.filter(col("export_date") == export.export_date)
            reports[export.export_date] = _merge(warehouse, export_rows, [export])
        return reports


def read_trips(
    warehouse: Warehouse, join_dimensions: Sequence[KeyedDimension] = KEYED_DIMENSIONS
) -> DataFrame:
    """Read the fact table, adding each joined dimension's natural key after its surrogate key."""
    trips = warehouse.read(tables.TRIPS)
    columns = list(trips.columns)
    for dimension in join_dimensions:
        trips = lookup_join(trips, dimension.keys(warehouse), [dimension.surrogate])
        columns.insert(columns.index(dimension.surrogate) + 1, dimension.column)
    return trips.selectExpr(*columns)


def summarize_rejects(rides: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the count and total amount of rows a merge would reject, by export and reason."""
    rejected_rides = _validate_rides(rides, areas).filter(_IS_REJECTED)
    return rejected_rides.groupBy("export_date", "reason").agg(
        *exprs("count(*) AS row_count", f"{money_sum('trip_total')} AS amount_total")
    )


def _validate_rides(rides: DataFrame, areas: DataFrame) -> DataFrame:
    """Cast fields, fill defaults, and tag rejects with a `reason` and the raw row as `row_json`."""
    typed_rides = with_exprs(
        formats.cast_fields(rides.selectExpr("*", "struct(*) AS _staged")),
        **{
            name: f"coalesce({name}, {MASKED_ID})"
            for name in formats.TRACT_COLUMNS + formats.AREA_COLUMNS
        },
        **{dimension.column: dimension.value for dimension in KEYED_DIMENSIONS},
    )
    for column in formats.AREA_COLUMNS:
        area_lookup = areas.selectExpr(
            f"community_area_id AS {column}", f"true AS _listed_{column}"
        )
        typed_rides = lookup_join(typed_rides, area_lookup, [column])

    reason_exprs = [
        f"IF({matches('trip_id', _TRIP_ID_PATTERN)}, NULL, 'invalid:trip_id')",
        "'unreadable:' || bad_fields",
        first_matching_label(
            {
                f"unlisted:{column}": f"_listed_{column} IS NULL"
                for column in formats.AREA_COLUMNS
            }
        ),
    ]
    validated_rides = typed_rides.selectExpr(
        "*", f"coalesce({', '.join(reason_exprs)}) AS reason"
    )
    return validated_rides.selectExpr(
        *(name for name in rides.columns if name in tables.TRIPS.columns),
        *(dimension.column for dimension in KEYED_DIMENSIONS),
        "reason",
        "IF(reason IS NULL, NULL, to_json(_staged)) AS row_json",
    )


def _prepare_merge(warehouse: Warehouse, rows: DataFrame) -> list[Row]:
    """Write rejected rows and inferred tracts, and return row and reject counts per export.

    These steps do not depend on the order of the exports.
    """
    rejected_rides = rows.filter(_IS_REJECTED)
    export_counts, _, _ = run_concurrently(
        warehouse.spark,
        count_rejects(rows, "export_date", _IS_REJECTED).collect,
        lambda: insert_missing(
            warehouse,
            tables.REJECTED_RIDES,
            rejected_rides,
            formats.ARRIVAL_ORDER_COLUMNS,
        ),
        lambda: dimensions.add_inferred_tracts(
            warehouse, rows.filter(f"NOT {_IS_REJECTED}")
        ),
    )
    return sorted(export_counts)


def _merge(
    warehouse: Warehouse, rows: DataFrame, export_counts: Sequence[Row]
) -> MergeReport:
    valid_rides = rows.filter(f"NOT {_IS_REJECTED}").drop("reason", "row_json")
    initial_fact_count, *new_member_counts = run_concurrently(
        warehouse.spark,
        warehouse.read(tables.TRIPS).count,
        *(
            partial(dimension.grow, warehouse, valid_rides)
            for dimension in KEYED_DIMENSIONS
        ),
    )
    inserted = _insert_facts(warehouse, valid_rides)

    fact_count = initial_fact_count + inserted
    read = sum(export.rows_read for export in export_counts)
    rejected = sum(export.rows_rejected for export in export_counts)
    return MergeReport(
        read,
        rejected,
        inserted,
        read - rejected - inserted,
        *new_member_counts,
        fact_count,
    )


def _insert_facts(warehouse: Warehouse, valid_rides: DataFrame) -> int:
    # Replace the long taxi ids and names with surrogate keys before shuffling by trip id.
    keyed_rides = valid_rides
    for dimension in KEYED_DIMENSIONS:
        keyed_rides = lookup_join(
            keyed_rides, dimension.keys(warehouse), [dimension.column]
        ).drop(dimension.column)
    trips = first_per_key(keyed_rides, ["trip_id"], formats.ARRIVAL_ORDER_COLUMNS)
    warehouse.tend_buckets(tables.TRIPS)
    new_trips = find_rows_to_insert(warehouse, tables.TRIPS, trips, valid_rides)
    return warehouse.append(tables.TRIPS, new_trips, audit=_validate_and_count)


def _validate_and_count(facts: DataFrame) -> int:
    duplicate_keys = constraints.find_duplicate_keys(facts, ["trip_id"])
    row_count, _ = run_concurrently(
        facts.sparkSession,
        facts.count,
        lambda: constraints.require_no_violations(
            duplicate_keys, "the primary key of the trips"
        ),
    )
    return row_count
