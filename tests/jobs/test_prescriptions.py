from urllib.parse import unquote

import pytest

from quayside.prescriptions import expected, queries
from tests import brute_force
from tests.support import assert_one_to_one, assert_same_rows, sort_rows

EXPECTED_SQL = {
    queries.rx_import_status: expected.RX_IMPORT_STATUS,
    queries.rx_csv_parse: expected.RX_CSV_PARSE,
    queries.rx_delivery_load: expected.RX_DELIVERY_LOAD,
    queries.rx_load_audit: expected.RX_LOAD_AUDIT,
    queries.prescriptions_load_resume: expected.PRESCRIPTIONS_LOAD_RESUME,
    queries.rx_month_replace: expected.RX_MONTH_REPLACE,
    queries.rx_substance_relink: expected.RX_SUBSTANCE_RELINK,
    queries.rx_load_reconciliation: expected.RX_LOAD_RECONCILIATION,
    queries.substance_prefix_lookup: expected.SUBSTANCE_PREFIX_LOOKUP,
    queries.rx_substance_trend: expected.RX_SUBSTANCE_TREND,
    queries.rx_postcode_spend: expected.RX_POSTCODE_SPEND,
    queries.rx_organisation_rollup: expected.RX_ORGANISATION_ROLLUP,
    queries.rx_practice_top_products: expected.RX_PRACTICE_TOP_PRODUCTS,
    queries.rx_price_outliers: expected.RX_PRICE_OUTLIERS,
    queries.rx_demand_forecast: expected.RX_DEMAND_FORECAST,
    queries.practice_address_changes: expected.PRACTICE_ADDRESS_CHANGES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(tables, job):
    tables.check(job, EXPECTED_SQL[job])


def test_substance_upsert_keeps_latest_name(tables):
    rows = tables.check(
        queries.substance_upsert, expected.LATEST_SUBSTANCES, ["sk_chem_sub"]
    )
    assert_one_to_one(rows, "sk_chem_sub", "chem_sub")


def test_addresses_are_stored_as_monthly_snapshots(tables):
    surrogate_key = "sk_practice_address"
    rows = tables.check(
        queries.practice_address_snapshot, expected.MONTHLY_ADDRESSES, [surrogate_key]
    )
    assert_one_to_one(rows, surrogate_key, "row_period", "practice")


@pytest.mark.also_on_sample
def test_facts_are_linked_to_both_dimensions(tables):
    surrogate_keys = ["sk_chem_sub", "sk_practice_address"]
    rows = tables.check(
        queries.prescriptions_load, expected.LOADED_FACTS, surrogate_keys
    )
    assert_one_to_one(rows, "sk_chem_sub", "chem_sub")
    assert_one_to_one(rows, "sk_practice_address", "row_period", "practice")


@pytest.mark.also_on_sample
def test_extracted_links_match_html_parser(tables):
    expected_links = [
        (page_id, link_no, href)
        for page_id, html in tables.sql("SELECT page_id, html FROM portal_pages")
        for link_no, href in enumerate(brute_force.download_links(html), 1)
    ]
    assert_same_rows(tables.run(queries.download_links_extract), expected_links)


@pytest.mark.also_on_sample
def test_manifest_lists_each_file_on_active_hosts_once(tables):
    file_types = {
        "CHEM SUBS": "substances",
        "ADDR BNFT": "addresses",
        "PDPI BNFT": "prescriptions",
    }
    pages = tables.sql("SELECT page_id, fetched_at, html FROM portal_pages")
    expected_files = []
    for name, occurrences in brute_force.find_link_occurrences(pages).items():
        description = unquote(name[7:-4])
        file_type = next(
            (
                file_type
                for marker, file_type in file_types.items()
                if marker in description
            ),
            None,
        )
        expected_files.append(
            (
                name,
                min(occurrences).site_url,
                int(name[1:7]),
                description,
                file_type,
                None,
            )
        )

    manifest = tables.run(queries.rx_manifest_refresh)
    assert_same_rows(manifest, expected_files)
    assert manifest == sorted(manifest, key=lambda file: file.file_period)


@pytest.mark.also_on_sample
def test_frequent_products_are_found_with_counts_within_tolerance(tables):
    exact_counts = tables.sql(
        f"""SELECT file_period, bnf_code, count(*), sum(count(*)) OVER (PARTITION BY file_period)
        FROM {expected.PRESCRIPTION_ROWS} WHERE bnf_code IS NOT NULL GROUP BY 1, 2"""
    )
    estimates = {row[:2]: row for row in tables.run(queries.approx_frequent_products)}
    for period, code, row_count, file_row_count in exact_counts:
        if row := estimates.pop((period, code), None):
            assert row.file_rows == file_row_count
            assert row_count >= 0.004 * file_row_count
            assert abs(row.approx_rows - row_count) <= 0.001 * file_row_count
        else:
            assert row_count < 0.005 * file_row_count
    assert not estimates


@pytest.mark.also_on_sample
def test_key_profile_has_exact_null_counts_and_approximate_distinct_counts(tables):
    exact_counts = tables.sql(
        f"""SELECT file_period, name, count(*), count(*) - count(value), count(DISTINCT value)
        FROM (
            SELECT file_period,
                unnest(['sha', 'pct', 'practice', 'bnf_code', 'practice_product']) AS name,
                unnest([sha, pct, practice, bnf_code, practice || chr(1) || bnf_code]) AS value
            FROM {expected.PRESCRIPTION_ROWS}
        ) GROUP BY 1, 2"""
    )
    profile = tables.run(queries.approx_rx_profile)
    for approx_row, exact_row in zip(
        sort_rows(profile), sort_rows(exact_counts), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert brute_force.is_close_count(approx_row[4], exact_row[4])
