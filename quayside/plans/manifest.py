"""The source file manifest that drives incremental loads.

A file is pending while its `loaded_timestamp` is null. It is marked as loaded only after its rows
are written, and those writes are idempotent, so a load can stop at any point and be rerun.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from quayside.operators.merge import Condition, as_column, delete_where, update_where
from quayside.sources.tables import Columns, Table
from quayside.sources.warehouse import Warehouse

SKIPPED_TIMESTAMP = datetime(1900, 1, 1)
_SKIPPED_TIMESTAMP_SQL = f"TIMESTAMP_NTZ '{SKIPPED_TIMESTAMP}'"

IS_PENDING = "loaded_timestamp IS NULL"
IS_SKIPPED = f"loaded_timestamp <=> {_SKIPPED_TIMESTAMP_SQL}"
STATUS_EXPR = f"CASE WHEN {IS_PENDING} THEN 'pending' WHEN {IS_SKIPPED} THEN 'skipped' ELSE 'loaded' END"

# The loaded version, whether its rows are up to date, the latest attempted version, and the number
# of completed attempts. `in_step` is false once an upstream file has changed, and null if the file
# itself may have changed.
PROGRESS_COLUMNS = {
    "loaded_version": "int",
    "in_step": "boolean",
    "tried_version": "int",
    "attempts": "int",
}

# Distinguishes a pending file that failed to load from one awaiting its first load or a reload.
FAILED = "(tried_version IS NOT NULL AND NOT tried_version <=> loaded_version)"


def define_manifest_table(namespace: str, name: str, columns: Columns) -> Table:
    """Define a manifest table with the file metadata `columns`, which must include `file_name`."""
    return Table(
        namespace,
        name,
        {**columns, "loaded_timestamp": "timestamp_ntz", **PROGRESS_COLUMNS},
    )


class Manifest:
    """A warehouse table with one row per source file and a `loaded_timestamp`."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._warehouse = warehouse
        self._table = table

    def files(self) -> DataFrame:
        return self._warehouse.read(self._table)

    def pending(self) -> DataFrame:
        return self.files().filter(IS_PENDING)

    def mark_loaded(self, condition: Condition) -> None:
        self._stamp(condition, "localtimestamp()")

    def skip(self, condition: Condition) -> None:
        """Exclude matching pending files from later loads by setting a sentinel timestamp."""
        self._stamp(
            as_column(condition) & as_column(IS_PENDING), _SKIPPED_TIMESTAMP_SQL
        )

    def requeue(self, condition: Condition = IS_SKIPPED) -> None:
        """Reset matching files to pending. Defaults to all skipped files."""
        self._stamp(condition, "NULL", in_step="NULL")

    def remove(self, condition: Condition) -> None:
        """Delete matching files from the manifest, keeping any rows loaded from them."""
        manifest_df = self.files()
        if not manifest_df.filter(condition).isEmpty():
            self._warehouse.replace(self._table, delete_where(manifest_df, condition))

    def _stamp(
        self, condition: Condition, timestamp_expr: str, **progress: str
    ) -> None:
        updated_df = update_where(
            self.files(), condition, loaded_timestamp=timestamp_expr, **progress
        )
        self._warehouse.replace(self._table, updated_df)
