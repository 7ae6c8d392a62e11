"""Discover the monthly files linked from fetched catalogue pages."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import markup
from quayside.functions.sql import first_matching_label, with_exprs
from quayside.functions.text import last_segment, matches, parent_path, percent_decode
from quayside.operators.dimensions import insert_missing
from quayside.operators.merge import first_per_key
from quayside.plans.manifest import PROGRESS_COLUMNS, Manifest
from quayside.plans.parallel import repartition_if_small, run_concurrently
from quayside.plans.scratch import checkpoint
from quayside.prescriptions import tables
from quayside.prescriptions.kinds import KINDS
from quayside.sources.warehouse import Warehouse

# Matches T, the period as YYYYMM, a description and the extension, case-insensitively.
_MONTHLY_FILE_PATTERN = r"(?is)T[0-9]{6}.+\.csv"
IS_MONTHLY_FILE = matches("file_name", _MONTHLY_FILE_PATTERN)

FILE_PERIOD_EXPR = "try_cast(substring(file_name, 2, 6) AS INT)"
_DESCRIPTION_EXPR = percent_decode("substring(file_name, 8, length(file_name) - 11)")
_KIND_EXPR = first_matching_label(
    {kind.name: f"contains({_DESCRIPTION_EXPR}, '{kind.marker}')" for kind in KINDS}
)

# The file kind parsed from `file_name`, or null. Download tools may URL-decode the name or change
# the case of its prefix or extension. `PUBLISHED_KIND_EXPR` only matches names as published.
SAVED_KIND_EXPR = f"IF({IS_MONTHLY_FILE}, {_KIND_EXPR}, NULL)"
PUBLISHED_KIND_EXPR = first_matching_label(
    {
        kind.name: matches(
            "file_name", rf"(?s)T[0-9]{{6}}.*{quote(kind.marker)}.*\.(?:CSV|csv)"
        )
        for kind in KINDS
    }
)

_LINKED_NAME = last_segment("href")
_LINKED_SITE = parent_path("href", keep_slash=True)
_IS_FILE_LINK = (
    f"(href RLIKE '(?i)^http' AND {matches(_LINKED_NAME, _MONTHLY_FILE_PATTERN)})"
)

# URL substring identifying a host that no longer serves its files.
_DEAD_HOST = "datagov.ic."
_IS_LIVE_LINK = f"{_IS_FILE_LINK} AND NOT contains({_LINKED_SITE}, '{_DEAD_HOST}')"


def extract_download_links(pages_df: DataFrame) -> DataFrame:
    """Return one row per CSV download link, replacing `html` with `link_no` and `href`."""
    passthrough_columns = [name for name in pages_df.columns if name != "html"]
    return (
        repartition_if_small(pages_df, "page_id")
        .selectExpr(
            *passthrough_columns,
            f"posexplode({_download_urls_sql('html')}) AS (n, href)",
        )
        .selectExpr(*passthrough_columns, "n + 1 AS link_no", "href")
    )


def extract_linked_files(pages_df: DataFrame) -> DataFrame:
    """Return one row per page and live monthly file, replacing `html` with the file's metadata.

    Links are deduplicated by `file_name`, keeping the minimum `site_url`. This happens within each
    page's row, so it requires no state when the pages are streamed.
    """
    live_urls = f"filter({_download_urls_sql('html')}, href -> {_IS_LIVE_LINK})"
    file_struct = f"struct({_LINKED_NAME} AS file_name, {_LINKED_SITE} AS site_url)"
    sorted_files = f"sort_array(transform({live_urls}, href -> {file_struct}))"
    unique_files = (
        "filter(files, (file, n) -> NOT file.file_name <=> get(files, n - 1).file_name)"
    )
    exploded_files = (
        f"inline(flatten(transform(array({sorted_files}), files -> {unique_files})))"
    )
    return with_file_metadata(pages_df.selectExpr("* EXCEPT (html)", exploded_files))


def with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add `file_period`, `description` and `file_kind`, parsed from a monthly `file_name`."""
    return with_exprs(
        files_df,
        file_period=FILE_PERIOD_EXPR,
        description=_DESCRIPTION_EXPR,
        file_kind=_KIND_EXPR,
    )


def filter_live_file_links(links_df: DataFrame) -> DataFrame:
    """Return the links to monthly files on live hosts, with `site_url` and file metadata."""
    return with_file_metadata(_split_urls(links_df.filter(_IS_LIVE_LINK)))


def refresh_manifest(warehouse: Warehouse, pages_df: DataFrame) -> None:
    """Insert newly discovered files into the manifest, each with the URL where it was first seen.

    Existing entries keep their `loaded_timestamp`. Dead URLs are removed first so that a live
    mirror can replace them. CSV links in any other format go to the rejected links table.
    """
    links_df = extract_download_links(pages_df)
    links_df = checkpoint(
        links_df.groupBy("href").agg(F.min("fetched_at").alias("first_seen"))
    )
    files_df = first_per_key(
        filter_live_file_links(links_df), ["file_name"], ["first_seen", "site_url"]
    )
    rejected_df = links_df.filter(f"NOT {_IS_FILE_LINK}")

    Manifest(warehouse, tables.MANIFEST).remove(f"contains(site_url, '{_DEAD_HOST}')")
    run_concurrently(
        warehouse.spark,
        lambda: insert_missing(warehouse, tables.MANIFEST, files_df, ["file_name"]),
        lambda: insert_missing(warehouse, tables.REJECTED_LINKS, rejected_df, ["href"]),
    )


def read_pending_files(warehouse: Warehouse) -> DataFrame:
    """Return the pending files, oldest period first."""
    pending_df = (
        Manifest(warehouse, tables.MANIFEST)
        .pending()
        .drop("part_no", *PROGRESS_COLUMNS)
    )
    return pending_df.orderBy("file_period", "file_name")


def _split_urls(links_df: DataFrame) -> DataFrame:
    return with_exprs(links_df, file_name=_LINKED_NAME, site_url=_LINKED_SITE)


def _download_urls_sql(html: str) -> str:
    """Build a SQL expression that extracts a page's CSV download URLs in document order."""
    event, href = (
        markup.extract_attribute("anchor", name) for name in ("data-ga-event", "href")
    )
    event_anchors = f"filter({markup.extract_anchors(html)}, anchor -> anchor RLIKE '(?i)data-ga-event')"
    values = f"transform(array({event}, {href}), value -> {markup.unescape_attribute('value')})"
    is_download = "link[0] = 'download' AND lower(right(link[1], 3)) = 'csv'"
    links = (
        f"filter(transform({event_anchors}, anchor -> {values}), link -> {is_download})"
    )
    return f"transform({links}, link -> link[1])"
