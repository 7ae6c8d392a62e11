"""Backfill a stream's output tables by replaying historical data from an existing table."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.drill import PlannedStop
from quayside.plans.scratch import SMALL_ROW_GROUPS, create_scratch_folder
from quayside.streaming.feed import Feed

NUM_DELIVERIES = 3


def assign_delivery_by_key(*columns: str) -> str:
    """Return a SQL expression that hash-partitions rows into deliveries by `columns`."""
    return f"pmod(xxhash64({', '.join(columns)}), {NUM_DELIVERIES})"


def assign_delivery_by_date(rows: DataFrame, date_column: str) -> str:
    """Return a SQL expression that range-partitions rows into deliveries by ascending date."""
    day_expr = f"unix_date({date_column})"
    min_day, max_day = rows.selectExpr(
        f"coalesce(min({day_expr}), 0)", f"coalesce(max({day_expr}), 0)"
    ).first()
    return f"(bigint({day_expr}) - {min_day}) * {NUM_DELIVERIES} DIV {max_day - min_day + 1}"


def replay(
    rows: DataFrame, delivery_expr: str, start_query: Callable[[Feed], StreamingQuery]
) -> None:
    """Land `rows` unchanged, one delivery at a time, restarting the streaming query for each.

    `delivery_expr` assigns each row to a delivery. The query also restarts after a simulated crash.
    """
    scratch_folder = create_scratch_folder(rows.sparkSession, "replay")
    outbox = scratch_folder.child("outbox")
    landing = scratch_folder.child("landing")
    feed = Feed(landing.path, scratch_folder.child("checkpoint").path)
    try:
        writer = rows.selectExpr("*", f"{delivery_expr} AS part").write.options(
            **SMALL_ROW_GROUPS
        )
        writer.parquet(outbox.path, partitionBy="part")
        for partition_name in outbox.names():
            outbox.move(partition_name, landing)
            _run_with_restarts(feed, start_query)
    finally:
        scratch_folder.discard()


def _run_with_restarts(
    feed: Feed, start_query: Callable[[Feed], StreamingQuery]
) -> None:
    while True:
        try:
            start_query(feed).awaitTermination()
            return
        except PlannedStop:
            continue
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
