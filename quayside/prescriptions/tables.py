"""Table definitions for the prescription warehouse."""

from quayside.plans.deliveries import define_delivery_table
from quayside.plans.manifest import define_manifest_table
from quayside.plans.runlog import define_log_tables
from quayside.prescriptions import kinds
from quayside.sources.tables import ForeignKey, Table

PRODUCTION = "prescriptions"
STAGING = "prescriptions_stage"

SUBSTANCES = Table(
    PRODUCTION,
    "substances",
    {
        "chem_sub": "string",
        "sk_chem_sub": "bigint",
        "chemical_name": "string",
        "last_period": "int",
        "first_period": "int",
    },
    primary_key="sk_chem_sub",
)

# `withdrawn` soft-deletes an address that is no longer in any file but is still referenced by facts.
ADDRESSES = Table(
    PRODUCTION,
    "practice_addresses",
    {
        "row_period": "int",
        "practice": "string",
        "sk_practice_address": "bigint",
        **dict.fromkeys([*kinds.ADDRESS_TEXT_COLUMNS, "postcode"], "string"),
        "withdrawn": "boolean",
    },
    partition_by="row_period",
    primary_key="sk_practice_address",
)

# Valid rows from the current version of each address file, used to build the monthly snapshots.
ADDRESS_ROWS = Table(
    STAGING,
    "address_rows",
    {**kinds.FILE_KEY, "row_id": "bigint", **kinds.ADDRESSES.csv.columns},
    partition_by=("file_period", "part_no"),
)

# Every surrogate key ever assigned to a practice and month, so that a reload never reassigns one.
ADDRESS_KEYS = Table(
    STAGING,
    "address_keys",
    {"row_period": "int", "practice": "string", "sk_practice_address": "bigint"},
)

# A fact's source file part, version and row, and the date it was last loaded.
LINEAGE_COLUMNS = {
    "part_no": "int",
    "version_no": "int",
    "row_id": "bigint",
    "loaded_on": "date",
}

FACTS = Table(
    PRODUCTION,
    "prescriptions",
    {
        "row_period": "int",
        "period_start": "date",
        **kinds.PRESCRIPTIONS.csv.columns,
        "sk_chem_sub": "bigint",
        "sk_practice_address": "bigint",
        **LINEAGE_COLUMNS,
    },
    partition_by=("row_period", "part_no"),
    foreign_keys=(
        ForeignKey("sk_chem_sub", SUBSTANCES),
        ForeignKey("sk_practice_address", ADDRESSES, within="row_period"),
    ),
)

# Raw prescription rows, partitioned by the row's period rather than the file's.
STAGED_ROWS = Table(
    STAGING,
    "staged_prescriptions",
    {"file_period": "int", **kinds.PRESCRIPTIONS.csv.columns},
    partition_by="row_period",
)

# Output of importing all deliveries with no error budget: typed rows and the raw text of rejects.
_CSV_ROW_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "delivery": "string",
    "file_kind": "string",
    "line_no": "bigint",
    "line_count": "bigint",
}
IMPORTED_ROWS = Table(
    STAGING,
    "imported_rows",
    {**_CSV_ROW_COLUMNS, "row_period": "int", **kinds.ANY_KIND.csv.columns},
    partition_by="file_kind",
)
UNREADABLE_ROWS = Table(
    STAGING,
    "unreadable_rows",
    {**_CSV_ROW_COLUMNS, "reason": "string", "line_text": "string"},
)

MANIFEST = define_manifest_table(
    STAGING,
    "monthly_files",
    {
        "file_name": "string",
        "site_url": "string",
        "file_period": "int",
        "description": "string",
        "file_kind": "string",
        "part_no": "int",
    },
)

# Per-file discovery state from the stream of catalogue pages.
DISCOVERED_FILES = Table(
    STAGING,
    "discovered_files",
    {
        "file_name": "string",
        "file_period": "int",
        "site_url": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "page_count": "bigint",
        "file_year": "int",
    },
    partition_by="file_year",
)

# `line_text` is populated for rows that came from a CSV file.
REJECTED_ROWS = {
    kind: Table(
        STAGING,
        f"rejected_{kind.name}",
        {
            **kinds.FILE_KEY,
            "file_name": "string",
            "row_id": "bigint",
            "reason": "string",
            **kind.csv.columns,
            "line_text": "string",
        },
        partition_by=tuple(kinds.FILE_KEY),
    )
    for kind in kinds.KINDS
}

REJECTED_LINKS = Table(
    STAGING, "rejected_links", {"href": "string", "first_seen": "timestamp_ntz"}
)
DELIVERIES = define_delivery_table(STAGING)
LOG = define_log_tables(STAGING)

ALL = (
    SUBSTANCES,
    ADDRESSES,
    ADDRESS_ROWS,
    ADDRESS_KEYS,
    FACTS,
    STAGED_ROWS,
    IMPORTED_ROWS,
    UNREADABLE_ROWS,
    MANIFEST,
    DISCOVERED_FILES,
    DISCOVERED_FILES.journal,
    *REJECTED_ROWS.values(),
    REJECTED_LINKS,
    DELIVERIES,
    *LOG,
)
