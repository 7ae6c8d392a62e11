"""The practice address dimension: a monthly snapshot of every practice."""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quayside.functions.sql import first_matching_label, with_exprs
from quayside.operators.dimensions import insert_with_surrogate_keys
from quayside.operators.joins import lookup_join
from quayside.operators.merge import last_per_key, find_new_rows
from quayside.plans.budget import FileResult
from quayside.plans.parallel import run_concurrently
from quayside.plans.scratch import checkpoint
from quayside.prescriptions import tables
from quayside.prescriptions.kinds import (
    ADDRESS_TEXT_COLUMNS,
    ADDRESSES,
    FILE_KEY,
    IS_REJECTED,
    MonthlyFile,
    get_passed_parts,
)
from quayside.prescriptions.rejects import store_rejects
from quayside.sources.csv import IS_ROW
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse

ADDRESS_KEY = ["practice", "row_period"]

_OUTWARD_CODE = "substring_index(postcode_full, ' ', 1)"

# Reason for excluding a parsed row. Exclusions do not count against the reject budget.
# An 'N/A' postcode is excluded because it has no space.
_EXCLUSION_REASON = first_matching_label(
    {
        "missing_key": "practice IS NULL",
        "other_period": "NOT row_period <=> file_period",
        "bad_postcode": f"""postcode_full IS NULL OR NOT contains(postcode_full, ' ')
            OR length({_OUTWARD_CODE}) > 5""",
    }
)


def build_snapshot(rows: DataFrame) -> DataFrame:
    """Return the last valid imported row per practice and month, with its outward `postcode`."""
    valid_df = rows.filter(f"{_EXCLUSION_REASON} IS NULL").selectExpr(
        *ADDRESS_KEY, *ADDRESS_TEXT_COLUMNS, "row_id"
    )
    latest_df = last_per_key(valid_df, ADDRESS_KEY, ["row_id"]).drop("row_id")
    return with_exprs(latest_df, postcode=_OUTWARD_CODE)


def publish_months(warehouse: Warehouse, periods: Collection[int]) -> None:
    """Rebuild the address snapshots for `periods` from the current versions of all their files.

    Surrogate keys are stable per practice and month. An address missing from the new snapshot is
    kept as `withdrawn` while any stored fact references it. This preserves referential integrity,
    even after a crash or while the fact's source file cannot be reloaded.
    """
    snapshot_df = build_snapshot(warehouse.read(tables.ADDRESS_ROWS, periods))
    natural_keys_df = snapshot_df.select(*ADDRESS_KEY)
    insert_with_surrogate_keys(
        warehouse,
        tables.ADDRESS_KEYS,
        natural_keys_df,
        ADDRESS_KEY,
        "sk_practice_address",
    )
    active_df = snapshot_df.join(warehouse.read(tables.ADDRESS_KEYS), ADDRESS_KEY)

    fact_keys_df = (
        warehouse.read(tables.FACTS, periods).select("sk_practice_address").distinct()
    )
    removed_df = find_new_rows(
        warehouse.read(tables.ADDRESSES, periods), natural_keys_df, ADDRESS_KEY
    )
    withdrawn_df = with_exprs(
        removed_df.join(fact_keys_df, "sk_practice_address", "left_semi"),
        withdrawn="true",
    )
    addresses_df = with_exprs(active_df, withdrawn="false").unionByName(withdrawn_df)
    warehouse.replace_partitions(tables.ADDRESSES, addresses_df, periods)


def read_active_addresses(
    warehouse: Warehouse, periods: Collection[int] | None = None
) -> DataFrame:
    """Read the non-withdrawn addresses, which new facts may reference."""
    return (
        warehouse.read(tables.ADDRESSES, periods)
        .filter("NOT withdrawn")
        .drop("withdrawn")
    )


def store_addresses(
    warehouse: Warehouse, screened: DataFrame, files: Sequence[MonthlyFile]
) -> list[FileResult]:
    """Quarantine invalid rows of complete address files and load files within the reject budget."""
    validated_df = with_exprs(screened, reason=f"coalesce(reason, {_EXCLUSION_REASON})")

    def store_valid_rows() -> list[FileResult]:
        results = ADDRESSES.results(_count_outcomes(screened), files)
        if partitions := get_passed_parts(results):
            warehouse.replace_partitions(
                tables.ADDRESS_ROWS, validated_df.filter("reason IS NULL"), partitions
            )
            publish_months(warehouse, {period for period, _ in partitions})
        return results

    results, _ = run_concurrently(
        warehouse.spark,
        store_valid_rows,
        lambda: store_rejects(
            warehouse, ADDRESSES, validated_df.filter(IS_REJECTED), files
        ),
    )
    return results


def _count_outcomes(screened: DataFrame) -> DataFrame:
    """Count rows by file and outcome. All but the last valid row per practice are superseded."""
    reason = expr(f"IF({IS_REJECTED}, 'rejected', {_EXCLUSION_REASON}) AS why")
    outcomes = (
        "IF(why IS NULL, map('loaded', 1, 'superseded', count - 1), map(why, count))"
    )
    return (
        screened.filter(IS_ROW)
        .groupBy(*FILE_KEY, "practice", reason)
        .count()
        .selectExpr(*FILE_KEY, f"explode({outcomes}) AS (outcome, rows)")
        .filter("rows > 0")
        .groupBy(*FILE_KEY, "outcome")
        .agg(F.sum("rows").alias("count"))
    )


def detect_address_changes(addresses_df: DataFrame) -> DataFrame:
    """Return the practices added, removed, moved or renamed between consecutive snapshots."""
    addresses_df = checkpoint(
        addresses_df.select(*ADDRESS_KEY, "practice_name", "postcode_full")
    )
    periods = sorted(
        row.row_period for row in addresses_df.select("row_period").distinct().collect()
    )
    period_pairs_df = create_literal_df(
        addresses_df.sparkSession,
        {"earlier": "int", "row_period": "int"},
        pairwise(periods),
    )
    old_df = addresses_df.toDF("practice", "earlier", "old_name", "old_postcode")
    new_df = addresses_df.toDF("practice", "row_period", "new_name", "new_postcode")
    joined_df = lookup_join(old_df, period_pairs_df, ["earlier"], "inner").join(
        new_df.filter(col("row_period").isin(periods[1:])), ADDRESS_KEY, "full"
    )

    is_moved = "old_postcode <> new_postcode"
    is_renamed = "NOT old_name <=> new_name"
    change_type = first_matching_label(
        {
            "appeared": "old_postcode IS NULL",
            "vanished": "new_postcode IS NULL",
            "moved_renamed": f"{is_moved} AND {is_renamed}",
            "moved": is_moved,
            "renamed": is_renamed,
        }
    )
    return joined_df.selectExpr(
        "practice",
        "row_period",
        f"{change_type} AS change_type",
        "old_name",
        "new_name",
        "old_postcode",
        "new_postcode",
    ).filter("change_type IS NOT NULL")
