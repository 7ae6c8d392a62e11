"""Create and reset the cab warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.cabs import tables
from quayside.cabs.codes import LOOKUPS
from quayside.operators.dimensions import insert_missing
from quayside.plans.parallel import run_concurrently
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse

# Lookup name -> (staged join column, SQL array of the values that identify a member in it).
_LOOKUP_JOIN_KEYS = {
    "cab_type": ("vendor_type", "array(label)"),
    "vendor": ("vendor_id", "array(label, string(member_id))"),
    "trip_type": ("trip_type", "array(string(member_id))"),
    "rate_code": ("rate_code_id", "array(string(member_id))"),
    "license": ("hvfhs_license_num", "array(label)"),
}


def set_up(warehouse: Warehouse) -> None:
    """Create any missing namespaces, tables and lookup members. Idempotent."""
    warehouse.create(*tables.ALL)
    run_concurrently(
        warehouse.spark, *(partial(_seed_lookup, warehouse, name) for name in LOOKUPS)
    )


def reset(warehouse: Warehouse, drop: bool = False) -> None:
    """Truncate all cab tables. With `drop`, also drop tables and namespaces from the catalog."""
    if drop:
        warehouse.drop(*tables.ALL)
    else:
        warehouse.truncate(*tables.ALL)


def lookup_usage(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Return each stored lookup member with the number of `staged_trips` that reference it."""
    code_exprs = [
        f"string({column}) AS {name}" for name, (column, _) in _LOOKUP_JOIN_KEYS.items()
    ]
    usage_counts = (
        trips.groupBy(*(column for column, _ in _LOOKUP_JOIN_KEYS.values()))
        .count()
        .selectExpr("count", *code_exprs)
        .unpivot("count", list(_LOOKUP_JOIN_KEYS), "lookup_name", "code")
    )
    members = [
        warehouse.read(tables.LOOKUP_TABLES[name]).selectExpr(
            f"'{name}' AS lookup_name",
            "member_id",
            "label",
            f"explode({join_keys}) AS code",
        )
        for name, (_, join_keys) in _LOOKUP_JOIN_KEYS.items()
    ]
    return (
        reduce(DataFrame.union, members)
        .join(usage_counts, ["lookup_name", "code"], "left")
        .groupBy("lookup_name", "member_id", "label")
        .agg(expr("coalesce(sum(count), 0) AS staged_trips"))
    )


def _seed_lookup(warehouse: Warehouse, name: str) -> None:
    table = tables.LOOKUP_TABLES[name]
    rows = [
        (member_id, *member)
        for member_id, member in enumerate(LOOKUPS[name].items(), 1)
    ]
    members = create_literal_df(warehouse.spark, table.columns, rows).coalesce(1)
    insert_missing(warehouse, table, members, ["member_id"])
