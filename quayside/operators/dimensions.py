"""Incremental, insert-only dimension loads with stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from quayside.operators.merge import find_new_rows
from quayside.operators.ordering import NumberedRows, Order, number_rows
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse


def insert_missing(
    warehouse: Warehouse, table: Table, members: DataFrame, keys: Sequence[str]
) -> None:
    """Append the members not already in the table. `members` must have one row per key."""
    warehouse.append(table, find_new_rows(members, warehouse.read(table), keys))


def assign_surrogate_keys(
    members: DataFrame, existing_df: DataFrame, surrogate_key: str, order: Order
) -> NumberedRows:
    """Assign sequential keys to `members`, after the maximum `surrogate_key` in `existing_df`."""
    max_key_row = existing_df.select(surrogate_key).orderBy(desc(surrogate_key)).first()
    return number_rows(
        members, order, surrogate_key, after=max_key_row[0] if max_key_row else 0
    )


def insert_with_surrogate_keys(
    warehouse: Warehouse,
    table: Table,
    members: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    order: Order | None = None,
) -> int:
    """Like `insert_missing`, but assign gapless surrogate keys in `order` (default: `keys`).

    Returns the number of members inserted.
    """
    existing_df = warehouse.read(table)
    new_members = assign_surrogate_keys(
        find_new_rows(members, existing_df, keys),
        existing_df,
        surrogate_key,
        order or keys,
    )
    if new_members.total:
        warehouse.append(table, new_members.rows)
    return new_members.total
