"""Check the production table constraints against a directory of raw tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.constraints import find_orphan_keys, count_nulls
from quayside.plans.parallel import run_concurrently
from quayside.prescriptions import kinds
from quayside.prescriptions.load import load_pending
from quayside.prescriptions.raw import get_monthly_source
from quayside.prescriptions.substances import get_or_init_substances
from quayside.prescriptions.tables import FACTS
from quayside.rides.formats import AREA_FILE, AREA_COLUMNS
from quayside.rides.load import load_star_schema
from quayside.rides.raw import read_geography_lookups
from quayside.sales.countries import COUNTRY_FILE, parse_country_records
from quayside.sources.raw import read_lookup_file, read_raw
from quayside.sources.references import build_foreign_key_report
from quayside.sources.warehouse import Warehouse
from quayside.zones.dimension import LOOKUP_FILE, parse_lookup_records


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NOT NULL violations in staged data. Blank strings count as null in trimmed tables."""
    read_table = partial(read_raw, spark, data_dir)
    not_null_rules = {
        "prescriptions": (kinds.PRESCRIPTIONS, ["sha", "pct", "practice", "bnf_code"]),
        "practice_addresses": (
            kinds.ADDRESSES,
            ["row_period", "practice", "postcode_full"],
        ),
        "substances": (kinds.SUBSTANCES, ["chem_sub", "chemical_name"]),
        "city_rides": (None, ["trip_id", "taxi_id"]),
    }
    result_dfs = [
        count_nulls(
            kind.screen(read_table(table)) if kind else read_table(table), columns
        ).selectExpr(f"'{table}' AS table_name", "*")
        for table, (kind, columns) in not_null_rules.items()
    ]
    return reduce(DataFrame.union, result_dfs)
