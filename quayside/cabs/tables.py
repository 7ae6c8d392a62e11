"""Table definitions for the cab warehouse."""

from quayside.cabs.codes import LOOKUPS
from quayside.cabs.layouts import AMOUNT_COLUMNS, TRIP_CSV
from quayside.plans.deliveries import define_delivery_table
from quayside.plans.manifest import define_manifest_table
from quayside.plans.runlog import define_log_tables
from quayside.sources.csv import REJECT_COLUMNS
from quayside.sources.lines import LINE_COLUMNS
from quayside.sources.tables import Table
from quayside.zones import dimension as zones

PRODUCTION = "cabs"
STAGING = "cabs_stage"

# `backfilled` marks trips whose zone IDs were derived from coordinates, not read from the source.
TRIPS = Table(
    PRODUCTION,
    "trips",
    {
        "line_id": "bigint",
        "trip_id": "bigint",
        "src_file_id": "bigint",
        "file_name": "string",
        "cab_type_id": "int",
        "vendorid": "string",
        "hvfhs_license_num_id": "int",
        "pickup_date": "date",
        "dropoff_date": "date",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "rate_code_id": "int",
        "pickup_longitude": "double",
        "pickup_latitude": "double",
        "pickup_location_id": "bigint",
        "dropoff_longitude": "double",
        "dropoff_latitude": "double",
        "dropoff_location_id": "bigint",
        "passenger_count": "bigint",
        "trip_distance": "decimal(12,3)",
        **dict.fromkeys(AMOUNT_COLUMNS, "decimal(9,2)"),
        "payment_type": "string",
        "trip_type": "string",
        "backfilled": "boolean",
    },
    partition_by="src_file_id",
)

TRIP_NUMBERS = Table(
    PRODUCTION,
    "trip_numbers",
    {"stage_id": "bigint", "load_no": "int", "trip_id": "bigint"},
)

ZONE_DEMAND = Table(
    PRODUCTION,
    "zone_demand",
    {
        "pickup_location_id": "bigint",
        "hour_start": "timestamp_ntz",
        "trips": "bigint",
        "amount_total": "decimal(20,2)",
        "pickup_month": "int",
    },
    partition_by="pickup_month",
)

LOOKUP_TABLES = {
    name: Table(
        PRODUCTION,
        f"{name}_lookup",
        {"member_id": "int", "label": "string", "full_name": "string"},
    )
    for name in LOOKUPS
}

MANIFEST = define_manifest_table(
    STAGING,
    "trip_files",
    {
        "file_id": "bigint",
        "cab_type": "string",
        "trip_month": "date",
        "site_url": "string",
        "file_name": "string",
    },
)

# Landed files that are pending or already imported into `IMPORTED_TRIPS`.
IMPORT_MANIFEST = define_manifest_table(
    STAGING, "imported_files", {"file_id": "bigint", "file_name": "string"}
)

# Typed trips from all layouts, before cleaning and zone assignment.
IMPORTED_TRIPS = Table(
    STAGING,
    "imported_trips",
    {
        "line_id": "bigint",
        "file_name": "string",
        "vendor_type": "string",
        **TRIP_CSV.columns,
    },
    partition_by="file_name",
)

# Trips that arrive already typed. Their zone IDs are backfilled in place.
STAGED_TRIPS = Table(
    STAGING,
    "staged_trips",
    {
        "stage_id": "bigint",
        "file_id": "bigint",
        "file_month": "date",
        "vendor_type": "string",
        **TRIP_CSV.columns,
        "backfilled": "boolean",
    },
    partition_by=("file_month", "file_id"),
    defaults={"backfilled": "false"},
)

# Number of trips per file reassigned by the latest zone map change.
RELOCATIONS = Table(
    STAGING,
    "relocations",
    {"table_name": "string", "file_id": "bigint", "trips_moved": "bigint"},
)

REJECTED_LINES = Table(
    STAGING, "rejected_trip_lines", REJECT_COLUMNS, partition_by="file_name"
)
REJECTED_URLS = Table(STAGING, "rejected_urls", LINE_COLUMNS)
DELIVERIES = define_delivery_table(STAGING)
ZONE_DELIVERIES = define_delivery_table(STAGING, "zone_deliveries")
LOG = define_log_tables(STAGING)

ALL = (
    TRIPS,
    TRIP_NUMBERS,
    ZONE_DEMAND,
    ZONE_DEMAND.journal,
    *LOOKUP_TABLES.values(),
    MANIFEST,
    IMPORT_MANIFEST,
    IMPORTED_TRIPS,
    STAGED_TRIPS,
    RELOCATIONS,
    REJECTED_LINES,
    REJECTED_URLS,
    DELIVERIES,
    ZONE_DELIVERIES,
    *LOG,
    *zones.TABLES,
)
