"""Incrementally merge a batch into a large table without shuffling or rewriting unaffected data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quayside.operators.merge import (
    Condition,
    delete_where,
    apply_bloom_filter,
    find_new_rows,
)
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse


def find_rows_to_insert(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch: DataFrame | None = None
) -> DataFrame:
    """Return the `rows` whose keys are missing from a bucketed table, for an insert-only merge.

    `rows` must be unique by key. Only `rows` is shuffled, regardless of its size, and the result is
    already partitioned for writing. Existing keys are read by bucket and pruned with a Bloom filter
    before sorting. Pass the source `batch` of `rows` if it is cheaper to build the filter from.
    """
    keys = [table.bucket_by]
    existing_df = apply_bloom_filter(
        warehouse.read_buckets(table), rows if batch is None else batch, keys
    )
    return find_new_rows(
        rows.repartition(warehouse.buckets(table), *keys),
        existing_df.hint("merge"),
        keys,
    )


def apply_changes(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    label: str,
    get_changes: Callable[[], DataFrame],
    removed: Condition = "false",
) -> None:
    """Upsert the materialized rows from `get_changes` by key, deleting those that match `removed`.

    Only affected partitions are read and rewritten. Their new contents are first staged in the
    table's journal under `label`. A retry with the same label only replays the journal.
    """
    partition_cols = table.partition_columns
    if warehouse.label(table.journal) != label:
        changes_df = get_changes()
        affected_partitions_df = changes_df.select(*partition_cols).distinct()
        unchanged_df = find_new_rows(
            warehouse.read(table, affected_partitions_df.collect()), changes_df, keys
        )
        merged_df = unchanged_df.unionByName(
            table.conform(delete_where(changes_df, removed))
        )
        # Deletes may empty a partition, so add a null-key marker row to keep it in the journal.
        markers_df = changes_df.filter(removed).select(*partition_cols).distinct()
        journal_df = merged_df.unionByName(markers_df, allowMissingColumns=True)
        warehouse.replace(
            table.journal, journal_df.hint("rebalance", *partition_cols), label
        )

    journal_df = warehouse.read(table.journal)
    partitions = journal_df.select(*partition_cols).distinct().collect()
    warehouse.replace_partitions(
        table, journal_df.dropna(subset=list(keys)), partitions
    )
