"""Register warehouse tables in the Spark catalog so they can be queried with SQL.

They are registered as external tables, so dropping one never deletes data files.
"""

from pyspark.sql import SparkSession

from quayside.functions.sql import literal
from quayside.sources.tables import Table

# Dropping a database deletes its directory, so each gets a location that contains no table data.
_DATABASE_FOLDERS = "_databases"


class Catalog:
    """Exposes each namespace as the database `<prefix>_<namespace>`."""

    def __init__(self, spark: SparkSession, prefix: str, root: str) -> None:
        self._spark = spark
        self._prefix = prefix
        self._root = root

    def database(self, namespace: str) -> str:
        return f"{self._prefix}_{namespace}"

    def name(self, table: Table) -> str:
        """Return the table's database-qualified name."""
        return f"{self.database(table.namespace)}.{table.name}"

    def register(self, table: Table, location: str) -> None:
        """Create or replace a table's catalog entry, creating its database if needed."""
        database = self.database(table.namespace)
        database_location = literal(f"{self._root}/{_DATABASE_FOLDERS}/{database}")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
        )

        default_clauses = {
            name: f" DEFAULT {value}" for name, value in table.defaults.items()
        }
        columns_ddl = ", ".join(
            f"{name} {sql_type}{default_clauses.get(name, '')}"
            for name, sql_type in table.columns.items()
        )
        layout_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_columns)})"
            if table.partition_by
            else "OPTIONS (recursiveFileLookup true)"
        )
        self.drop_table(table)
        self._spark.sql(
            f"CREATE TABLE {self.name(table)} ({columns_ddl}) USING parquet {layout_clause} "
            f"LOCATION {literal(location)}"
        )
        if table.partition_by:
            self._spark.catalog.recoverPartitions(self.name(table))

    def drop_table(self, table: Table) -> None:
        """Drop a catalog entry. Raise for managed tables, which the warehouse does not own."""
        name = self.name(table)
        if not self._spark.catalog.tableExists(name):
            return
        if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not a warehouse table; choose another catalog prefix"
            )
        self._spark.sql(f"DROP TABLE {name}")

    def drop_database_if_empty(self, namespace: str) -> None:
        """Drop a database only if the warehouse created it and it contains no tables."""
        database = self.database(namespace)
        if not self._spark.catalog.databaseExists(database):
            return
        database_location = self._spark.catalog.getDatabase(database).locationUri
        tables = self._spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary")
        if (
            database_location.endswith(f"/{_DATABASE_FOLDERS}/{database}")
            and tables.isEmpty()
        ):
            self._spark.sql(f"DROP DATABASE {database}")
