import pytest

from quayside.prescriptions.expected import LATEST_SUBSTANCES
from quayside.streaming import expected, queries
from tests import brute_force
from tests.support import assert_one_to_one, assert_same_rows

EXPECTED_SQL = {
    queries.stream_cab_file_load: expected.STREAM_CAB_FILE_LOAD,
    queries.stream_cab_deliveries: expected.STREAM_CAB_DELIVERIES,
    queries.stream_cab_versions: expected.STREAM_CAB_VERSIONS,
    queries.stream_rx_deliveries: expected.STREAM_RX_DELIVERIES,
    queries.stream_zone_demand: expected.STREAM_ZONE_DEMAND,
    queries.stream_prescriptions_load: expected.STREAM_PRESCRIPTIONS_LOAD,
    queries.stream_agent_activity: expected.STREAM_AGENT_ACTIVITY,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(tables, job):
    tables.check(job, EXPECTED_SQL[job])


def test_streaming_substance_upsert_matches_batch_load(tables):
    rows = tables.check(
        queries.stream_substance_upsert, LATEST_SUBSTANCES, ["sk_chem_sub"]
    )
    assert_one_to_one(rows, "sk_chem_sub", "chem_sub")


def test_file_discovery_counts_distinct_pages(tables):
    pages = tables.sql("SELECT page_id, fetched_at, html FROM portal_pages")
    expected_files = [
        (
            name,
            int(name[1:7]),
            min(occurrences).site_url,
            min(occurrences).fetched_at,
            max(occurrences).fetched_at,
            len({occurrence.page_id for occurrence in occurrences}),
        )
        for name, occurrences in brute_force.find_link_occurrences(pages).items()
    ]
    assert_same_rows(tables.run(queries.stream_file_discovery), expected_files)
