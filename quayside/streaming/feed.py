"""Structured Streaming helpers for ingesting files from a landing folder."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quayside.functions.text import last_segment, parent_path, percent_decode
from quayside.operators.increments import apply_changes
from quayside.operators.joins import lookup_join
from quayside.plans.scratch import materialize, scratch_scope
from quayside.sources.files import Folder
from quayside.sources.tables import Table, create_literal_df
from quayside.sources.warehouse import Warehouse

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A landing folder and the checkpoint that tracks one stream's progress through it.

    A delivery is a subfolder that is moved in once complete. Delivery names must sort in arrival
    order. Each batch reads all newly landed files, so it never contains a partial delivery.
    With a `poll_interval` such as '1 minute', the stream keeps running. Otherwise it stops after
    processing all available data, which suits scheduled jobs.
    """

    landing: str
    checkpoint: str
    poll_interval: str | None = None

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream rows from new Parquet files."""
        return self._reader(spark).schema(schema).parquet(self.landing)

    def delivered_rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream `rows` with their source file `path`, for use with `filter_latest_deliveries`."""
        return self.rows(spark, schema).selectExpr("*", "_metadata.file_path AS path")

    def file_paths(self, spark: SparkSession) -> DataFrame:
        """Stream the `path` of each new file without reading its contents."""
        reader = self._reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.load(self.landing).select("path")

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its ID.

        The last batch is replayed after a failure. A batch's scratch tables are removed when it
        finishes.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            process_in_scratch_scope
        )
        writer.options(checkpointLocation=self.checkpoint)
        if self.poll_interval:
            return writer.trigger(processingTime=self.poll_interval).start()
        return writer.trigger(availableNow=True).start()

    def keep_totals(
        self,
        totals_df: DataFrame,
        warehouse: Warehouse,
        table: Table,
        keys: Sequence[str],
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a partitioned `table` on non-null `keys`.

        Totals are held in Spark's state store, within the checkpoint. There is no watermark, so
        late data is always counted. Each batch emits only the updated totals, and only their
        partitions are rewritten. A new checkpoint has no state, so its first batch truncates
        `table`.
        """
        stream_id = self.stream_id(warehouse.spark)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State only advances when the batch is consumed, so materialize replayed batches too.
            updates_df = materialize(table.conform(batch_df))
            if batch_id == 0:
                warehouse.truncate(table)
            apply_changes(
                warehouse, table, keys, f"{stream_id}-{batch_id}", lambda: updates_df
            )

        return self.start(totals_df, upsert_batch, "update")

    def stream_id(self, spark: SparkSession) -> str:
        """Return a unique ID that is stable for the lifetime of the checkpoint.

        Batch IDs restart in a new checkpoint, even at the same path. Combining them with this ID
        distinguishes a replayed batch from a different batch with the same number.
        """
        return self._settled(spark, "id", uuid.uuid4().hex)

    def require_terms(self, spark: SparkSession, **params: object) -> None:
        """Raise `ValueError` if the checkpoint's state was built with different `params`."""
        requested_params = urlencode(sorted(params.items()))
        if (
            stored_params := self._settled(spark, "terms", requested_params)
        ) != requested_params:
            raise ValueError(
                f"{self.checkpoint} was begun with {stored_params}; use a new checkpoint"
            )

    def _settled(self, spark: SparkSession, name: str, initial_value: str) -> str:
        """Return the checkpoint metadata value for `name`, storing `initial_value` if it is unset.

        The value is stored as a file name, so it can never be partially written.
        """
        folder = Folder(spark, self.checkpoint).child(f"quayside-{name}")
        if not folder.names():
            folder.touch(initial_value)
        return folder.names()[0]

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files that are more than a week older than the newest one.
        return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def filter_latest_deliveries(
    batch_df: DataFrame, file_column: str
) -> tuple[DataFrame, list]:
    """Return the rows of the latest delivery per `file_column` value, and a list of the values."""
    delivery_expr = f"{parent_path('path', keep_slash=False)} AS delivery"
    deliveries_df = (
        batch_df.select(file_column, "path")
        .distinct()
        .selectExpr(file_column, delivery_expr)
    )
    deliveries = sorted(set(deliveries_df.collect()))
    latest_by_file = dict(deliveries)
    if len(latest_by_file) < len(deliveries):
        columns = dict(deliveries_df.dtypes)
        latest_df = create_literal_df(
            batch_df.sparkSession, columns, latest_by_file.items()
        )
        batch_df = lookup_join(
            batch_df.selectExpr("*", delivery_expr),
            latest_df,
            list(columns),
            "left_semi",
        )
    return batch_df.drop("path", "delivery"), list(latest_by_file)


def list_text_file_folders(batch_df: DataFrame) -> list[tuple[str, str]]:
    """Return (name, folder) pairs for a `file_paths` batch, sorted by name, then delivery order."""
    paths_df = batch_df.selectExpr(
        last_segment("path"), parent_path("path", keep_slash=False)
    )
    return sorted(map(tuple, paths_df.collect()))


def list_staged_file_folders(
    batch_df: DataFrame, file_name_expr: str
) -> list[tuple[str, str]]:
    """Return sorted, distinct (name, folder) pairs for a `delivered_rows` batch.

    `file_name_expr` is a SQL expression for the name of each row's source file.
    """
    files_df = batch_df.selectExpr(f"{file_name_expr} AS name", "path").distinct()
    folder_expr = percent_decode(parent_path("path", keep_slash=False))
    return sorted(set(map(tuple, files_df.selectExpr("name", folder_expr).collect())))
