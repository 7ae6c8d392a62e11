"""Track the folder of each landed file version so that it can be queued or reloaded."""

from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from quayside.sources.files import Folder
from quayside.sources.lines import IN_PLACE_VERSION, FileVersion
from quayside.sources.tables import Table, create_literal_df
from quayside.sources.warehouse import Warehouse

LandedFiles = Collection[tuple[str, str]]
"""(file name, folder) pairs. Folder names sort in arrival order."""


def define_delivery_table(namespace: str, name: str = "deliveries") -> Table:
    """Define the append-only table of landed files in a namespace."""
    columns = {"file_name": "string", "version_no": "int", "folder": "string"}
    return Table(namespace, name, columns)


def record_deliveries(
    warehouse: Warehouse, table: Table, landed_files: LandedFiles
) -> dict[FileVersion, str]:
    """Record each new delivery as its file's next version and return every version's folder."""
    folders = {
        FileVersion(name, n): folder
        for name, n, folder in warehouse.read(table).collect()
    }
    recorded_files = {
        (version.file_name, folder) for version, folder in folders.items()
    }
    latest_versions = dict(sorted(folders))
    new_deliveries = {}
    for name, folder in sorted(set(landed_files) - recorded_files):
        latest_versions[name] = latest_versions.get(name, IN_PLACE_VERSION) + 1
        new_deliveries[FileVersion(name, latest_versions[name])] = folder
    if new_deliveries:
        rows = ((*version, folder) for version, folder in new_deliveries.items())
        warehouse.append(
            table, create_literal_df(warehouse.spark, table.columns, rows).coalesce(1)
        )
    return folders | new_deliveries


def filter_existing_folders(
    spark: SparkSession, folders: Mapping[FileVersion, str]
) -> dict[FileVersion, str]:
    """Return the versions whose folder still exists."""
    existing = {
        folder for folder in set(folders.values()) if Folder(spark, folder).exists()
    }
    return {
        version: folder for version, folder in folders.items() if folder in existing
    }


def list_csv_files(
    spark: SparkSession, landing_path: str
) -> tuple[LandedFiles, LandedFiles]:
    """Return a landing folder's top-level CSV files and those in its immediate subfolders."""

    def list_files(folder: Folder) -> LandedFiles:
        names = (name for name in folder.names() if name.lower().endswith(".csv"))
        return [(name, folder.path) for name in names]

    root = Folder(spark, Folder(spark, landing_path).absolute_path())
    subfolders = (
        root.child(name) for name in root.names() if not name.lower().endswith(".csv")
    )
    return list_files(root), [
        file for folder in subfolders for file in list_files(folder)
    ]
