"""Sync the trip file manifest with the published list of URLs."""

from pyspark.sql import DataFrame

from quayside.cabs import tables
from quayside.cabs.layouts import with_type_and_month
from quayside.functions.text import last_segment, parent_path
from quayside.operators.dimensions import insert_with_surrogate_keys
from quayside.operators.merge import first_per_key
from quayside.plans.parallel import run_concurrently
from quayside.sources.lines import LINE_CONTENT_EXPR, is_data_line
from quayside.sources.warehouse import Warehouse

URL_FILE = "trip_urls.txt"

_FILE_KEY = ["cab_type", "trip_month"]


def refresh_manifest(warehouse: Warehouse, url_lines: DataFrame) -> int:
    """Insert new files from a list with one URL per line, and return the number inserted.

    URLs are deduplicated by cab type and month, keeping the first. Existing files keep their ids
    and load timestamps. The rejected URLs table is overwritten with the lines that do not match
    SITE/TYPE_tripdata_YYYY-MM.csv.
    """
    urls = with_type_and_month(
        url_lines.filter(is_data_line(header=False))
        .selectExpr("struct(*) AS line", f"{LINE_CONTENT_EXPR} AS url")
        .selectExpr("*", "line.line_id", f"{last_segment('url')} AS file_name")
    )
    is_trip_file = "(cab_type IS NOT NULL AND contains(url, '/'))"
    valid_urls = urls.filter(is_trip_file).selectExpr(
        *_FILE_KEY,
        "line_id",
        "file_name",
        f"{parent_path('url', keep_slash=False)} AS site_url",
    )
    files = first_per_key(valid_urls, _FILE_KEY, ["line_id"])
    rejected_urls = urls.filter(f"NOT {is_trip_file}").select("line.*")
    inserted_count, _ = run_concurrently(
        warehouse.spark,
        lambda: insert_with_surrogate_keys(
            warehouse, tables.MANIFEST, files, _FILE_KEY, "file_id"
        ),
        lambda: warehouse.replace(tables.REJECTED_URLS, rejected_urls),
    )
    return inserted_count
