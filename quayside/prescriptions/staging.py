"""Parse and validate monthly files into staging, without error budgets or dimension lookups."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quayside.functions.sql import position_in, with_exprs
from quayside.operators.joins import lookup_join
from quayside.plans.deliveries import list_csv_files
from quayside.plans.parallel import run_concurrently
from quayside.plans.scratch import materialize, scratch_scope
from quayside.prescriptions import tables
from quayside.prescriptions.discovery import SAVED_KIND_EXPR
from quayside.prescriptions.kinds import ANY_KIND, KINDS, IS_REJECTED
from quayside.sources.csv import IS_ROW, parse_lines
from quayside.sources.lines import LINE_COLUMNS, LandingFolder
from quayside.sources.tables import create_empty_df
from quayside.sources.warehouse import Warehouse

_ALL_KINDS_CSV = replace(ANY_KIND.csv, layouts=[kind.csv.layouts[0] for kind in KINDS])


def import_folder(warehouse: Warehouse, landing_dir: str) -> None:
    """Run `import_lines` on a landing folder and its subfolders, treating each as one delivery."""
    spark = warehouse.spark
    root_files, subfolder_files = list_csv_files(spark, landing_dir)
    file_ids = {
        file: file_id for file_id, file in enumerate([*root_files, *subfolder_files], 1)
    }
    delivery_dfs = (
        LandingFolder(spark, folder)
        .read(
            {
                name: file_id
                for (name, file_folder), file_id in file_ids.items()
                if file_folder == folder
            }
        )
        .withColumn("delivery", lit(folder))
        for folder in sorted({folder for _, folder in file_ids})
    )
    empty_df = create_empty_df(spark, {**LINE_COLUMNS, "delivery": "string"})
    import_lines(warehouse, reduce(DataFrame.union, delivery_dfs, empty_df))


@scratch_scope()
def import_lines(
    warehouse: Warehouse, lines: DataFrame, naming: str = SAVED_KIND_EXPR
) -> None:
    """Parse `lines` and overwrite the `IMPORTED_ROWS` and `UNREADABLE_ROWS` tables.

    `lines` must have a `delivery` column. All file kinds are parsed in a single pass. `naming` is
    a SQL expression that derives the file kind from the file name.
    """
    layout_expr = (
        f"{position_in('file_kind', [kind.name for kind in KINDS])} - 1 AS layout_index"
    )
    file_layouts = (
        lines.select("file_name")
        .distinct()
        .selectExpr("*", f"{naming} AS file_kind", layout_expr)
    )
    lines_with_layout = lookup_join(
        lines, materialize(file_layouts).dropna(), ["file_name"], "inner"
    )
    is_header = col("file_kind").isin([k.name for k in KINDS if k.header]) & expr(
        "line_no = 1"
    )
    validated_df = with_exprs(
        ANY_KIND.screen(
            parse_lines(lines_with_layout, _ALL_KINDS_CSV).filter(~is_header)
        ),
        reason="IF(startswith(reason, 'over_long'), 'value', reason)",
        line_text="IF(reason IS NULL, NULL, line_text)",
    )
    rows = materialize(validated_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            tables.IMPORTED_ROWS, rows.filter(f"NOT {IS_REJECTED}")
        ),
        lambda: warehouse.replace(tables.UNREADABLE_ROWS, rows.filter(IS_REJECTED)),
    )


def read_staged_rows(warehouse: Warehouse) -> DataFrame:
    """Return every row of the last import, with either its typed values or a rejection `reason`."""
    unreadable_df = (
        warehouse.read(tables.UNREADABLE_ROWS).filter(IS_ROW).drop("line_text")
    )
    return unreadable_df.unionByName(
        warehouse.read(tables.IMPORTED_ROWS), allowMissingColumns=True
    )
