"""Versioned CSV layouts for trip files, and routing of files to layouts by file name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions import fields
from quayside.functions.sql import (
    prevent_filter_pushdown,
    first_matching_label,
    position_in,
    with_exprs,
)
from quayside.functions.text import matches
from quayside.plans.parallel import repartition_if_small
from quayside.sources.csv import CsvFormat, Layout, find_rejects, parse_lines
from quayside.sources.lines import is_data_line

FARE_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]
AMOUNT_COLUMNS = [*FARE_COLUMNS, "ehail_fee", "improvement_surcharge", "total_amount"]

# Staging types for the union of all layouts' columns.
_FIELD_TYPES = {
    "vendor_id": fields.text(20),
    "hvfhs_license_num": fields.text(20),
    "pickup_datetime": fields.ISO_TIME,
    "dropoff_datetime": fields.ISO_TIME,
    "passenger_count": fields.integer(10, "bigint"),
    "trip_distance": fields.decimal(18, 3),
    "pickup_longitude": fields.DOUBLE,
    "pickup_latitude": fields.DOUBLE,
    "pickup_locationid": fields.integer(9, "bigint"),
    "rate_code_id": fields.integer(9),
    "store_and_fwd_flag": fields.text(10),
    "dropoff_longitude": fields.DOUBLE,
    "dropoff_latitude": fields.DOUBLE,
    "dropoff_locationid": fields.integer(9, "bigint"),
    "payment_type": fields.text(20),
    **dict.fromkeys(AMOUNT_COLUMNS, fields.decimal(9, 2)),
    "trip_type": fields.integer(9),
}


@dataclass(frozen=True)
class LayoutVersion:
    """A cab type's file layout, effective from `first_month` (YYYY-MM) until the next version."""

    name: str
    cab_type: str
    first_month: str
    layout: Layout


def _build_layout_versions() -> list[LayoutVersion]:
    times = ["pickup_datetime", "dropoff_datetime"]
    prefix = ["vendor_id", *times]
    metrics = ["passenger_count", "trip_distance"]
    pickup = ["pickup_longitude", "pickup_latitude"]
    dropoff = ["dropoff_longitude", "dropoff_latitude"]
    zones = ["pickup_locationid", "dropoff_locationid"]
    rate, flag = "rate_code_id", "store_and_fwd_flag"
    surcharge = "improvement_surcharge"
    total = "total_amount"

    yellow_coords = [
        *prefix,
        *metrics,
        *pickup,
        rate,
        flag,
        *dropoff,
        "payment_type",
        *FARE_COLUMNS,
    ]
    yellow_zones = [
        *prefix,
        *metrics,
        rate,
        flag,
        *zones,
        "payment_type",
        *FARE_COLUMNS,
    ]
    green_coords = [
        *prefix,
        flag,
        rate,
        *pickup,
        *dropoff,
        *metrics,
        *FARE_COLUMNS,
        "ehail_fee",
    ]
    green_zones = [*prefix, flag, rate, *zones, *metrics, *FARE_COLUMNS, "ehail_fee"]
    green_suffix = [total, "payment_type", "trip_type"]
    fhvhv_columns = ["hvfhs_license_num", None, *times, *zones, flag]

    def allow_extra(*columns: str | None) -> Layout:
        return Layout(columns, allow_surplus=True)

    return [
        LayoutVersion(
            "yellow_v1", "yellow", "0001-01", Layout([*yellow_coords, total])
        ),
        LayoutVersion(
            "yellow_v2", "yellow", "2015-01", Layout([*yellow_coords, surcharge, total])
        ),
        LayoutVersion(
            "yellow_v3",
            "yellow",
            "2016-07",
            allow_extra(*yellow_zones, surcharge, total),
        ),
        LayoutVersion(
            "green_v1", "green", "0001-01", allow_extra(*green_coords, *green_suffix)
        ),
        LayoutVersion(
            "green_v2",
            "green",
            "2015-01",
            allow_extra(*green_coords, surcharge, *green_suffix),
        ),
        LayoutVersion(
            "green_v3",
            "green",
            "2017-01",
            allow_extra(*green_zones, surcharge, *green_suffix),
        ),
        LayoutVersion("fhvhv_v1", "fhvhv", "0001-01", allow_extra(*fhvhv_columns)),
    ]


LAYOUT_VERSIONS = _build_layout_versions()
TRIP_CSV = CsvFormat(_FIELD_TYPES, [version.layout for version in LAYOUT_VERSIONS])

_FILE_NAME_PATTERN = rf"[^/_]++_tripdata_{fields.YEAR}-(?:0[1-9]|1[0-2])\.csv"

# Repartition lines in blocks so that a small file stays in one task and one output file.
_LINES_PER_BLOCK = 10_000


def with_type_and_month(files: DataFrame) -> DataFrame:
    """Add `cab_type` and `trip_month` from `file_name`; null unless TYPE_tripdata_YYYY-MM.csv."""
    valid_name = f"IF({matches('file_name', _FILE_NAME_PATTERN)}, file_name, NULL)"
    validated = files.selectExpr("*", f"{valid_name} AS _name")
    return validated.selectExpr(
        *files.columns,
        "substring_index(_name, '_', 1) AS cab_type",
        "CAST(substring(_name, -11, 7) AS DATE) AS trip_month",
    )


def with_layout(files: DataFrame) -> DataFrame:
    """Add the name of the `layout` for each `cab_type` and `trip_month`; null if there is none."""
    newest_first = sorted(
        LAYOUT_VERSIONS, key=lambda version: version.first_month, reverse=True
    )
    conditions = {
        version.name: f"cab_type = '{version.cab_type}' AND trip_month >= DATE '{version.first_month}-01'"
        for version in newest_first
    }
    return prevent_filter_pushdown(
        with_exprs(files, layout=first_matching_label(conditions)), "layout"
    )


def route_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its cab type, month, layout and `data_lines` count."""
    counts = lines.groupBy("file_name").agg(
        expr(f"count_if({is_data_line(header=True)}) AS data_lines")
    )
    routed = with_layout(with_type_and_month(counts))
    return routed.select("file_name", "cab_type", "trip_month", "layout", "data_lines")


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of all files with a known layout, adding the cab type as `vendor_type`."""
    return parse_lines(_with_layout_index(lines), TRIP_CSV)


def rejected_trip_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_trip_lines` cannot parse."""
    return find_rejects(_with_layout_index(lines), TRIP_CSV)


def _with_layout_index(lines: DataFrame) -> DataFrame:
    partitioned = repartition_if_small(
        lines, "file_name", f"line_id DIV {_LINES_PER_BLOCK}"
    )
    routed = with_layout(with_type_and_month(partitioned)).filter("layout IS NOT NULL")
    return routed.selectExpr(
        *lines.columns,
        "cab_type AS vendor_type",
        f"{position_in('layout', [version.name for version in LAYOUT_VERSIONS])} - 1 AS layout_index",
    )
