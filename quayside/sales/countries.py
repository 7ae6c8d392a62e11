"""All-or-nothing import of the country file."""

import logging

from pyspark.sql import DataFrame

from quayside.functions import fields
from quayside.sales import tables
from quayside.sources.csv import (
    CsvFormat,
    parse_lines,
    filter_valid_records,
    filter_rejects,
)
from quayside.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

COUNTRY_FILE = "country.csv"
COUNTRY_CSV = CsvFormat(
    {
        **dict.fromkeys(tables.COUNTRIES.columns, fields.TEXT),
        "country_id": fields.digits(18),
    },
    required=["country_id"],
    header=False,
    quote="'",
)


def parse_country_records(lines: DataFrame) -> DataFrame:
    """Return the valid records of a country file, skipping malformed lines."""
    return filter_valid_records(parse_lines(lines, COUNTRY_CSV))


def import_countries(warehouse: Warehouse, lines: DataFrame) -> bool:
    """Overwrite the country table from a file's lines and return whether the import succeeded.

    If any line is malformed, the table is left unchanged and the reject table records the reason.
    """
    warehouse.replace(
        tables.REJECTED_COUNTRY_LINES, filter_rejects(parse_lines(lines, COUNTRY_CSV))
    )
    reject = warehouse.read(tables.REJECTED_COUNTRY_LINES).orderBy("line_no").first()
    if reject:
        logger.error(
            "%s not imported: line %d fails on %s",
            reject.file_name,
            reject.line_no,
            reject.reason,
        )
        return False
    warehouse.replace(tables.COUNTRIES, parse_country_records(lines))
    return True
