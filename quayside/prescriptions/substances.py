"""Substance dimension (SCD Type 1): each code has a stable surrogate key and its latest name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from quayside.functions.sql import exprs, first_matching_label
from quayside.operators.dimensions import assign_surrogate_keys
from quayside.operators.joins import prefix_lookup
from quayside.operators.merge import find_new_rows, update_matched
from quayside.plans.budget import FileResult
from quayside.plans.parallel import run_concurrently
from quayside.prescriptions import tables
from quayside.prescriptions.kinds import (
    IS_REJECTED,
    SUBSTANCES,
    MonthlyFile,
    filter_imported_rows,
)
from quayside.prescriptions.rejects import store_rejects
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse

# The dimension's unknown member, used for products that match no substance.
NO_DATA = "*NO_DATA*"
NO_DATA_NAME = "*** DATA MISSING IN LOOKUP TBL ***"

# Lengths of the product code prefixes that identify the substance and the section.
CODE_LENGTH = 9
SECTION_LENGTH = 4

_EXCLUSION_REASON = first_matching_label(
    {"missing_key": "chem_sub IS NULL", "missing_name": "chemical_name IS NULL"}
)


def get_latest_names(rows: DataFrame) -> DataFrame:
    """Return each imported code's latest name and last and first period, plus a `NO_DATA` row."""
    valid_df = rows.dropna(subset=["chem_sub", "chemical_name"]).select(
        "chem_sub", "chemical_name", "file_period", "row_id"
    )
    no_data_df = rows.sparkSession.sql(
        f"SELECT '{NO_DATA}', '{NO_DATA_NAME}', NULL, NULL"
    )
    agg_exprs = exprs(
        "max_by(chemical_name, struct(file_period, row_id)) AS chemical_name",
        "max(file_period) AS last_period",
        "min(file_period) AS first_period",
    )
    return valid_df.union(no_data_df).groupBy("chem_sub").agg(*agg_exprs)


def upsert(warehouse: Warehouse, source_df: DataFrame) -> None:
    """Upsert `get_latest_names` output into the dimension. Older files never overwrite newer names."""
    target_df = warehouse.read(tables.SUBSTANCES)
    is_newer = "last_period IS NULL OR source.last_period >= last_period"
    is_older = "first_period IS NULL OR source.first_period < first_period"
    renamed_df = update_matched(
        target_df, source_df.drop("first_period"), ["chem_sub"], is_newer
    )
    updated_df = update_matched(
        renamed_df, source_df["chem_sub", "first_period"], ["chem_sub"], is_older
    )
    inserts = assign_surrogate_keys(
        find_new_rows(source_df, target_df, ["chem_sub"]),
        target_df,
        "sk_chem_sub",
        ["chem_sub"],
    )
    warehouse.replace(
        tables.SUBSTANCES, updated_df.unionByName(inserts.rows).hint("rebalance")
    )


def store_substances(
    warehouse: Warehouse, screened: DataFrame, files: Sequence[MonthlyFile]
) -> list[FileResult]:
    """Write the rejected rows of whole substance files and upsert files within their error budget."""

    def upsert_accepted_files() -> list[FileResult]:
        results = SUBSTANCES.judge(screened, files, _EXCLUSION_REASON)
        upsert(warehouse, get_latest_names(filter_imported_rows(screened, results)))
        return results

    results, _ = run_concurrently(
        warehouse.spark,
        upsert_accepted_files,
        lambda: store_rejects(
            warehouse, SUBSTANCES, screened.filter(IS_REJECTED), files
        ),
    )
    return results


def get_or_init_substances(warehouse: Warehouse) -> DataFrame:
    """Return the substance dimension, seeding it with the `NO_DATA` member if it is empty."""
    if warehouse.read(tables.SUBSTANCES).isEmpty():
        seed_rows = [(NO_DATA, 1, NO_DATA_NAME, None, None)]
        seed_df = create_literal_df(
            warehouse.spark, tables.SUBSTANCES.columns, seed_rows
        )
        warehouse.replace(tables.SUBSTANCES, seed_df)
    return warehouse.read(tables.SUBSTANCES)


def match_substances(
    products: DataFrame, substance_dim: DataFrame, point_in_time: bool = False
) -> DataFrame:
    """Match each `bnf_code` to its substance with `prefix_lookup`, falling back to its section.

    With `point_in_time`, only codes first listed in or before the product's `row_period` match.
    """

    def build_match_condition(member_col: str) -> str:
        return f"{member_col}.first_period <= row_period" if point_in_time else "true"

    prefix_lengths = [CODE_LENGTH, SECTION_LENGTH]
    return prefix_lookup(
        products,
        "bnf_code",
        substance_dim,
        "chem_sub",
        prefix_lengths,
        build_match_condition,
    )


def with_substance(
    products: DataFrame, substance_dim: DataFrame, point_in_time: bool = False
) -> DataFrame:
    """Add the substance dimension columns to each product, defaulting to `NO_DATA` if unmatched."""
    no_data_member = (
        substance_dim.filter(f"chem_sub = '{NO_DATA}'").selectExpr("struct(*)").scalar()
    )
    matched_df = match_substances(products, substance_dim, point_in_time)
    enriched_df = matched_df.withColumn("member", coalesce("member", no_data_member))
    return enriched_df.selectExpr(*products.columns, "member.*")
