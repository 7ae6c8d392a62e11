"""Versioned Parquet tables under one root folder, with writes that are safe to retry.

A table is stored in `<root>/<namespace>/<table>/v<number>`. Replacing it writes the next version,
and readers use the latest version with a success marker. A table can therefore be overwritten from
its own data, and a failed job leaves the previous version intact. Each table supports only one
writer at a time.

Foreign keys are enforced on both child and parent tables. A write that would insert an orphan row
or delete a referenced parent raises `ConstraintError` and leaves the table unchanged.
"""

import re
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterator
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql import matches_any_prefix
from quayside.plans.parallel import run_concurrently
from quayside.plans.scratch import ScratchFolder, create_scratch_folder, staged
from quayside.sources.buckets import (
    recommend_bucket_count,
    get_default_bucket_count,
    read_buckets,
    write_bucketed,
)
from quayside.sources.catalog import Catalog
from quayside.sources.files import Folder
from quayside.sources.references import require_no_orphans, require_parents
from quayside.sources.tables import Table, to_ddl, create_empty_df, partition_values

_VERSION_PATTERN = re.compile(r"v(?P<number>[0-9]{8})(?:-(?P<label>.+))?")
_FIRST_VERSION = "v00000000"
_SUCCESS_MARKER = "_SUCCESS"

# A bucketed table stores its bucket count in the version label.
_BUCKET_COUNT_PATTERN = re.compile(r"(?P<count>[0-9]+)-buckets")

# Number of versions written by the current run to retain for readers that may still be using them.
_RETAINED_VERSIONS = 5


class Warehouse:
    """Reads and writes the tables under `root`. Set `catalog_prefix` to also query them in SQL."""

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).absolute_path()
        self.catalog = (
            Catalog(spark, catalog_prefix, self.root) if catalog_prefix else None
        )
        self._written: dict[Table, deque[ScratchFolder]] = defaultdict(deque)

    @classmethod
    def temporary(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty, session-scoped warehouse in the cluster's shared folder."""
        prefix = f"tmp_{uuid.uuid4().hex[:12]}" if in_catalog else None
        return cls(spark, create_scratch_folder(spark, "warehouse").path, prefix)

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the current table or selected `partitions`. An unwritten table reads as empty."""
        folder = self._data_folder(table)
        sources = (
            [folder]
            if partitions is None
            else _list_partition_folders(folder, table, partitions)
        )
        if not sources or not folder.exists():
            return create_empty_df(self.spark, table.columns)
        options = (
            {"basePath": folder.path}
            if table.partition_by
            else {"recursiveFileLookup": True}
        )
        reader = self.spark.read.schema(to_ddl(table.columns)).options(**options)
        return reader.parquet(*(source.path for source in sources)).selectExpr(
            *table.columns
        )

    def read_buckets(self, table: Table) -> DataFrame:
        """Read a bucketed table so that joins on its bucket key do not shuffle it."""
        num_buckets = self.buckets(table)
        folder = self._data_folder(table)
        if not folder.names():
            return create_empty_df(self.spark, table.columns)
        return read_buckets(self.spark, table, num_buckets, folder.path)

    def appended(self, table: Table, label: str) -> DataFrame | None:
        """Return the rows appended under `label` since the table was last replaced, or None."""
        folder = self._data_folder(table).child(f"add-{label}")
        return self._rows_in(folder, table) if folder.exists() else None

    def buckets(self, table: Table) -> int:
        """Return the table's bucket count, first rebucketing to the default if none is set."""
        if not _BUCKET_COUNT_PATTERN.fullmatch(self.label(table) or ""):
            self.rebucket(table, get_default_bucket_count(self.spark))
        return int(_BUCKET_COUNT_PATTERN.fullmatch(self.label(table))["count"])

    def rebucket(self, table: Table, num_buckets: int) -> None:
        """Rewrite a bucketed table into `num_buckets` buckets, with one file per bucket."""
        if self._data_folder(table).names():
            self._replace(
                table, self.read(table), f"{num_buckets}-buckets", num_buckets
            )
        else:
            self._next_version(table, f"{num_buckets}-buckets").touch(_SUCCESS_MARKER)

    def tend_buckets(self, table: Table) -> None:
        """Rebucket a table if its buckets are too large or its small files need compaction.

        Rewriting discards `append` labels, so call this before merging a batch, when the existing
        labels are no longer needed.
        """
        num_buckets = self.buckets(table)
        if recommended_count := recommend_bucket_count(
            self.spark, num_buckets, *self._data_folder(table).usage()
        ):
            self.rebucket(table, recommended_count)

    def version(self, table: Table) -> str:
        """Return the current version name, which changes whenever the table is replaced."""
        folder = self._table_folder(table)
        for name in reversed(folder.names()):
            if _VERSION_PATTERN.fullmatch(name) and folder.has(
                f"{name}/{_SUCCESS_MARKER}"
            ):
                return name
        return _FIRST_VERSION

    def label(self, table: Table) -> str | None:
        """Return the label of the table's latest committed version, if any."""
        return _VERSION_PATTERN.fullmatch(self.version(table))["label"]

    def create(self, *tables: Table) -> None:
        """Create any tables that do not exist, preserving existing data."""
        for table in tables:
            self._data_folder(table).create()
            self._register(table)

    def append[T](
        self,
        table: Table,
        rows: DataFrame,
        audit: Callable[[DataFrame], T] | None = None,
        label: str | None = None,
    ) -> T | None:
        """Atomically append rows to an unpartitioned table using write-audit-publish.

        The rows are staged first, so `audit` can inspect them and raise to reject the write.
        Returns the result of `audit`. Pass a `label` to retrieve the rows later with `appended`.
        """
        if table.partition_by:
            raise ValueError(
                f"{table.name} is loaded by partition; use replace_partitions"
            )
        buckets = table.bucket_by and self.buckets(table)
        staging_name = f"add-{uuid.uuid4().hex}"
        table_folder = self._table_folder(table)
        staging_folder = ScratchFolder(
            self.spark, f"{table_folder.path}/{staging_name}"
        )
        try:
            self._write_new(staging_folder, table, rows, buckets)
            audit_result = self._audit(table, staging_folder, audit)
        except Exception:
            staging_folder.discard()
            raise
        table_folder.move(
            staging_name, self._data_folder(table), label and f"add-{label}"
        )
        self._register(table)
        return audit_result

    def replace(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Atomically overwrite the table with `rows`, which may be derived from the same table."""
        buckets = table.bucket_by and self.buckets(table)
        validate_keys = bool(table.foreign_keys or self._stored_children(table))
        self._replace(
            table,
            rows,
            f"{buckets}-buckets" if buckets else label,
            buckets,
            validate_keys,
        )

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection | None = None,
        linked: bool = False,
    ) -> None:
        """Overwrite `partitions` with `rows`, defaulting to the partitions present in `rows`.

        Identify a partition by its value, or by a tuple for multiple partition columns. Listed
        partitions with no incoming rows are emptied. All other partitions are left unchanged.

        If the write could violate a foreign key, the rows are staged and validated first. Set
        `linked` if their foreign keys were just joined from the parent tables. This skips the
        staging copy unless child tables also need to be checked.
        """
        if not table.partition_by:
            raise ValueError(f"{table.name} has no partitions")
        rows = table.conform(rows)
        if partitions is not None:
            rows = rows.filter(
                matches_any_prefix(
                    table.partition_columns, map(partition_values, partitions)
                )
            )
        if (table.foreign_keys and not linked) or self._stored_children(
            table, partitions
        ):
            with staged(rows) as staged_df:
                if partitions is None:
                    partitions = (
                        staged_df.select(*table.partition_columns).distinct().collect()
                    )
                self._require_keys(table, staged_df, partitions)
                self._overwrite(table, staged_df, partitions)
        else:
            self._overwrite(table, rows, partitions)

    def truncate(self, *tables: Table) -> None:
        """Truncate the tables by committing an empty version of each, children before parents."""
        for table in self._emptying_order(tables):
            self._next_version(table).touch(_SUCCESS_MARKER)
            self._register(table)

    def drop(self, *tables: Table) -> None:
        """Truncate the tables, then drop them and any namespaces left empty from the catalog."""
        for table in self._emptying_order(tables):
            if self._table_folder(table).exists():
                self._next_version(table).touch(_SUCCESS_MARKER)
        if self.catalog:
            for table in tables:
                self.catalog.drop_table(table)
            for namespace in {table.namespace for table in tables}:
                self.catalog.drop_database_if_empty(namespace)

    def _stored_children(
        self, table: Table, partitions: Collection | None = None
    ) -> list[Table]:
        """Return child tables that may reference the table's rows, based on folder listings."""
        return [
            child
            for child in table.children
            if self._has_files(child, child.partitions_under(table, partitions))
            and self._has_files(table, partitions)
        ]

    def _has_files(self, table: Table, partitions: Collection | None) -> bool:
        folder = self._data_folder(table)
        if partitions is None:
            return bool(folder.names())
        return bool(_list_partition_folders(folder, table, partitions))

    def _require_keys(
        self, table: Table, rows: DataFrame, partitions: Collection | None
    ) -> None:
        if table.foreign_keys:
            require_parents(self.read, table, rows, partitions)
        if children := self._stored_children(table, partitions):
            require_no_orphans(self.read, table, rows, children, partitions)

    def _audit[T](
        self,
        table: Table,
        staging_folder: Folder,
        audit: Callable[[DataFrame], T] | None,
    ) -> T | None:
        if not table.foreign_keys:
            return audit and audit(self._rows_in(staging_folder, table))
        staged_df = self._rows_in(staging_folder, table)
        check_foreign_keys = partial(require_parents, self.read, table, staged_df)
        return run_concurrently(
            self.spark, lambda: audit and audit(staged_df), check_foreign_keys
        )[0]

    def _emptying_order(self, tables: Collection[Table]) -> list[Table]:
        """Sort tables children first, so a failure during truncation leaves no orphan rows.

        Raises `ConstraintError` if a table outside `tables` references any of their rows.
        """
        for table in tables:
            if other_children := [
                child for child in self._stored_children(table) if child not in tables
            ]:
                empty_df = create_empty_df(self.spark, table.columns)
                require_no_orphans(self.read, table, empty_df, other_children)
        return sorted(tables, key=lambda table: -table.generation)

    def _overwrite(
        self, table: Table, rows: DataFrame, partitions: Collection | None
    ) -> None:
        folder = self._data_folder(table)
        existing_partitions = _list_partition_folders(folder, table, partitions or ())
        old_files = [partition.names() for partition in existing_partitions]

        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            folder.path, mode="overwrite", partitionBy=table.partition_columns
        )

        # Dynamic overwrite skips partitions with no incoming rows, so empty those explicitly.
        for partition, files in zip(existing_partitions, old_files, strict=True):
            if partition.names() == files:
                empty_df = create_empty_df(self.spark, table.columns).drop(
                    *table.partition_columns
                )
                empty_df.write.parquet(partition.path, mode="overwrite")
        self._register(table)

    def _replace(
        self,
        table: Table,
        rows: DataFrame,
        label: str | None,
        buckets: int | None,
        validate_keys: bool = False,
    ) -> None:
        version = self._next_version(table, label)
        self._write_new(version, table, rows, buckets, complete=not validate_keys)
        if validate_keys:
            try:
                self._require_keys(table, self._rows_in(version, table), None)
            except Exception:
                version.discard()
                raise
            version.touch(_SUCCESS_MARKER)
        self._register(table)

        written_versions = self._written[table]
        written_versions.append(version)
        if len(written_versions) > _RETAINED_VERSIONS:
            written_versions.popleft().discard()

    def _write_new(
        self,
        target: Folder,
        table: Table,
        rows: DataFrame,
        buckets: int | None,
        complete: bool = True,
    ) -> None:
        rows = table.conform(rows)
        bucket_key = table.bucket_by
        writer = (rows.repartition(buckets, bucket_key) if buckets else rows).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", complete)
        if buckets:
            write_bucketed(
                rows.sparkSession, writer.bucketBy(buckets, bucket_key), target.path
            )
        else:
            writer.parquet(target.path, partitionBy=table.partition_columns or None)

    def _rows_in(self, folder: Folder, table: Table) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.columns)).parquet(folder.path)

    def _table_folder(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.root}/{table.namespace}/{table.name}")

    def _data_folder(self, table: Table) -> Folder:
        return self._table_folder(table).child(self.version(table))

    def _next_version(self, table: Table, label: str | None = None) -> ScratchFolder:
        folder = self._table_folder(table)
        versions = filter(None, map(_VERSION_PATTERN.fullmatch, folder.names()))
        next_number = (
            max((int(version["number"]) for version in versions), default=0) + 1
        )
        suffix = f"-{label}" if label else ""
        return ScratchFolder(self.spark, f"{folder.path}/v{next_number:08d}{suffix}")

    def _register(self, table: Table) -> None:
        if self.catalog:
            self.catalog.register(table, self._data_folder(table).path)


def _list_partition_folders(
    folder: Folder, table: Table, partitions: Collection
) -> list[Folder]:
    """List the existing folders for `partitions`. A value prefix covers all its subpartitions."""
    specs = (
        zip(table.partition_columns, partition_values(partition), strict=False)
        for partition in partitions
    )
    target_paths = {
        tuple(f"{column}={value}" for column, value in spec) for spec in specs
    }
    ancestor_paths = {
        path[:depth] for path in target_paths for depth in range(1, len(path))
    }

    def walk(parent: Folder, path: tuple[str, ...]) -> Iterator[Folder]:
        for name in parent.names():
            if (child_path := (*path, unquote(name))) in target_paths:
                yield parent.child(name)
            elif child_path in ancestor_paths:
                yield from walk(parent.child(name), child_path)

    return list(walk(folder, ()))
