"""Join prescription rows to both dimensions and write one fact partition per source file."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quayside.functions.dates import period_start
from quayside.functions.sql import (
    exprs,
    first_matching_label,
    money_sum,
    repeat_rows,
    with_exprs,
)
from quayside.operators.constraints import enforce_foreign_keys
from quayside.operators.joins import fits_broadcast, lookup_join
from quayside.plans.budget import FileResult
from quayside.plans.parallel import run_concurrently
from quayside.plans.scratch import materialize, staged
from quayside.prescriptions import kinds, tables
from quayside.prescriptions.addresses import (
    ADDRESS_KEY,
    read_active_addresses,
    publish_months,
)
from quayside.prescriptions.kinds import (
    FILE_KEY,
    PRESCRIPTIONS,
    IS_REJECTED,
    MonthlyFile,
)
from quayside.prescriptions.rejects import store_rejects
from quayside.prescriptions.substances import get_or_init_substances, with_substance
from quayside.sources.csv import IS_ROW
from quayside.sources.references import require_parents
from quayside.sources.warehouse import Warehouse

# Exclusion reasons that can be determined from the row alone.
_EXCLUSION_RULES = {
    "rejected": IS_REJECTED,
    "missing_key": "sha IS NULL OR pct IS NULL OR practice IS NULL OR bnf_code IS NULL",
    "other_period": "NOT row_period <=> file_period",
}


def filter_loadable_rows(screened: DataFrame) -> DataFrame:
    """Return the rows to load, provided their file passes and their practice has an address."""
    return screened.filter(f"NOT ({' OR '.join(_EXCLUSION_RULES.values())})")


def reconcile(screened: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return row counts and total cost per file and outcome ('loaded' or an exclusion reason)."""
    by_practice = screened.groupBy(
        "file_period",
        "practice",
        expr(f"{first_matching_label(_EXCLUSION_RULES)} AS outcome"),
    ).agg(*exprs("count(*) AS row_count", "sum(act_cost) AS cost_total"))

    def aggregate_by_outcome(counts: DataFrame, outcome_expr: str) -> DataFrame:
        return (
            with_exprs(counts, outcome=outcome_expr)
            .groupBy("file_period", "outcome")
            .agg(
                *exprs(
                    "sum(row_count) AS row_count",
                    f"{money_sum('cost_total')} AS cost_total",
                )
            )
        )

    by_outcome = aggregate_by_outcome(
        by_practice.join(
            _build_address_lookup(addresses), ["file_period", "practice"], "left"
        ),
        "coalesce(outcome, found, 'no_address')",
    )
    reject_count = (
        "sum(IF(outcome = 'rejected', row_count, 0)) OVER (PARTITION BY file_period)"
    )
    file_failed = (
        f"outcome <> 'rejected' AND {reject_count} > {PRESCRIPTIONS.reject_budget}"
    )
    return aggregate_by_outcome(
        by_outcome, f"IF({file_failed}, 'file_failed', outcome)"
    )


def store_facts(
    warehouse: Warehouse,
    screened: DataFrame,
    files: Sequence[MonthlyFile],
    today: date | None = None,
    at_the_time: bool = False,
) -> list[FileResult]:
    """Store rejected rows and overwrite the fact partitions of files within the reject budget.

    The input must contain complete prescription files. Rows are joined to the stored dimensions,
    and both foreign keys are validated before anything is overwritten. The files are scanned
    twice: once for rejects and per-practice counts, and once for facts. Withdrawn addresses are
    deleted once they are no longer referenced. For `at_the_time`, see `match_substances`.
    """
    periods = sorted({file.file_period for file in files})
    reject_cols = [
        c for c in screened.columns if c in tables.REJECTED_ROWS[PRESCRIPTIONS].columns
    ]
    reject_expr = f"IF({IS_REJECTED}, struct({', '.join(reject_cols)}), NULL) AS reject"
    group_exprs = exprs(f"{first_matching_label(_EXCLUSION_RULES)} AS why", reject_expr)
    with staged(
        screened.groupBy(*FILE_KEY, "practice", *group_exprs).count()
    ) as counts:
        addresses = _build_address_lookup(read_active_addresses(warehouse, periods))
        outcomes = (
            counts.select("*", "reject.reason")
            .filter(IS_ROW)
            .join(addresses, ["file_period", "practice"], "left")
            .groupBy(*FILE_KEY, expr("coalesce(why, found, 'no_address') AS outcome"))
            .agg(F.sum("count").alias("count"))
        )
        rejected = counts.filter("reject IS NOT NULL").selectExpr("reject.*", "count")
        withdrawn = warehouse.read(tables.ADDRESSES, periods).filter("withdrawn")
        results, facts, withdrawn_periods, _ = run_concurrently(
            warehouse.spark,
            lambda: PRESCRIPTIONS.results(outcomes, files),
            lambda: _resolve_foreign_keys(
                warehouse, filter_loadable_rows(screened), periods, at_the_time
            ),
            lambda: withdrawn.select("row_period").distinct().collect(),
            lambda: store_rejects(
                warehouse, PRESCRIPTIONS, repeat_rows(rejected, "count"), files
            ),
        )
    dated_facts = facts.withColumn("loaded_on", lit(today or date.today()))
    warehouse.replace_partitions(
        tables.FACTS, dated_facts, kinds.get_passed_parts(results), linked=True
    )
    if withdrawn_periods:
        publish_months(warehouse, [row.row_period for row in withdrawn_periods])
    return results


def relink_substances(warehouse: Warehouse) -> DataFrame:
    """Update fact substance keys from the current dimension, rewriting only changed partitions.

    Returns monthly row, item and cost totals by `old_chem_sub` and `new_chem_sub`.
    """
    substances = get_or_init_substances(warehouse).select("chem_sub", "sk_chem_sub")
    product_totals = materialize(
        warehouse.read(tables.FACTS)
        .groupBy("row_period", "part_no", "bnf_code", expr("sk_chem_sub AS old_key"))
        .agg(
            *exprs(
                "count(*) AS rows", "sum(item_count) AS items", "sum(act_cost) AS cost"
            )
        )
    )
    with_old_codes = lookup_join(
        product_totals, substances.toDF("old_chem_sub", "old_key"), ["old_key"]
    )
    remapped = materialize(
        with_substance(with_old_codes, substances).withColumnRenamed(
            "chem_sub", "new_chem_sub"
        )
    )
    changed = remapped.filter("NOT old_chem_sub <=> new_chem_sub").select(
        "row_period", "part_no"
    )
    if partitions := changed.distinct().collect():
        facts = with_substance(
            warehouse.read(tables.FACTS, partitions).drop("sk_chem_sub"), substances
        )
        validated_facts = enforce_foreign_keys(facts, ["sk_chem_sub"])
        warehouse.replace_partitions(
            tables.FACTS, validated_facts, partitions, linked=True
        )
    return remapped.groupBy("row_period", "old_chem_sub", "new_chem_sub").agg(
        *exprs(
            "sum(rows) AS row_count",
            "sum(items) AS item_total",
            f"{money_sum('cost')} AS cost_total",
        )
    )


def check_referential_integrity(
    warehouse: Warehouse, periods: Collection[int] | None = None
) -> None:
    """Raise if any stored fact, optionally limited to `periods`, lacks either dimension row."""
    require_parents(
        warehouse.read, tables.FACTS, warehouse.read(tables.FACTS, periods), periods
    )


def with_lineage(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add each fact's source `file_name` and its delivery `folder`, if any."""
    manifest = warehouse.read(tables.MANIFEST).filter(
        f"file_kind = '{PRESCRIPTIONS.name}'"
    )
    file_names = manifest.selectExpr(
        "file_period AS row_period", "part_no", "file_name"
    )
    with_file_names = lookup_join(facts, file_names, ["row_period", "part_no"])
    return lookup_join(
        with_file_names, warehouse.read(tables.DELIVERIES), ["file_name", "version_no"]
    )


def read_facts(warehouse: Warehouse, lineage: bool = False) -> DataFrame:
    """Read the facts, enriched with substance code and name, practice name and postcode."""
    substances = warehouse.read(tables.SUBSTANCES).select(
        "sk_chem_sub", "chem_sub", "chemical_name"
    )
    addresses = warehouse.read(tables.ADDRESSES).select(
        "sk_practice_address", "practice_name", "postcode"
    )
    facts = warehouse.read(tables.FACTS).drop(
        *(() if lineage else tables.LINEAGE_COLUMNS)
    )
    joined = lookup_join(
        lookup_join(facts, addresses, ["sk_practice_address"]),
        substances,
        ["sk_chem_sub"],
    )
    fact_cols = [name for name in facts.columns if not name.startswith("sk_")]
    return joined.selectExpr(*fact_cols, *substances.columns, *addresses.columns)


def _build_address_lookup(addresses: DataFrame) -> DataFrame:
    return addresses.selectExpr(
        "row_period AS file_period", "practice", "'loaded' AS found"
    )


def _resolve_foreign_keys(
    warehouse: Warehouse, rows: DataFrame, periods: list[int], at_the_time: bool
) -> DataFrame:
    substances = get_or_init_substances(warehouse).select(
        "chem_sub", "sk_chem_sub", "first_period"
    )
    facts = with_substance(
        _with_address(warehouse, rows, periods), substances, at_the_time
    )
    validated_facts = enforce_foreign_keys(
        facts, ["sk_chem_sub", "sk_practice_address"]
    )
    return with_exprs(validated_facts, period_start=period_start("row_period"))


def _with_address(
    warehouse: Warehouse, rows: DataFrame, periods: list[int]
) -> DataFrame:
    """Join address keys, bisecting `periods` until the lookup is broadcastable or one month."""
    address_keys = read_active_addresses(warehouse, periods).select(
        *ADDRESS_KEY, "sk_practice_address"
    )
    if len(periods) < 2 or fits_broadcast(address_keys):
        return lookup_join(
            rows.filter(col("file_period").isin(periods)),
            address_keys,
            ADDRESS_KEY,
            "inner",
        )
    earlier = periods[: len(periods) // 2]
    later = periods[len(periods) // 2 :]
    return _with_address(warehouse, rows, earlier).union(
        _with_address(warehouse, rows, later)
    )
