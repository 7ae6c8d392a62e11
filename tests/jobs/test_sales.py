import math

import pytest

from quayside.sales import expected, queries

EXPECTED_SQL = {
    queries.country_import: expected.COUNTRY_IMPORT,
    queries.report_top_agents: expected.REPORT_TOP_AGENTS,
    queries.report_worst_country_ids: expected.REPORT_WORST_COUNTRY_IDS,
    queries.report_worst_countries: expected.REPORT_WORST_COUNTRIES,
    queries.report_idle_agents: expected.REPORT_IDLE_AGENTS,
    queries.report_days_since_sale: expected.REPORT_DAYS_SINCE_SALE,
    queries.sales_commission_rollup: expected.SALES_COMMISSION_ROLLUP,
    queries.agent_rolling_sales: expected.AGENT_ROLLING_SALES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
@pytest.mark.also_on_sample
def test_job_matches_reference_sql(tables, job):
    tables.check(job, EXPECTED_SQL[job])


def test_generated_columns_are_uniform_over_their_ranges(tables):
    [(sale_count, agent_count, territory_count)] = tables.sql(
        """SELECT (SELECT count(*) FROM agent_sales), (SELECT count(*) FROM sales_agents),
            (SELECT count(*) FROM sales_territories)"""
    )
    expected_ranges = {
        "sales_agent_id": (sale_count, 1, 10 * agent_count),
        "sale_age": (sale_count, 0, 1000),
        "software_sales": (sale_count, 1, 10_000),
        "services_sales": (sale_count, 1, 1000),
        "sales_commission_percent": (sale_count, 10, 30),
        "sales_territory_id": (agent_count, 1, max(territory_count, 2)),
        "country_id": (territory_count, 1, 620),
    }
    profile = tables.run(queries.sales_database_generate)
    assert sorted(row.column_name for row in profile) == sorted(expected_ranges)
    for row in profile:
        count, low, high = expected_ranges[row.column_name]
        assert row.value_count == count
        if count:
            assert low <= row.min_value <= row.max_value < high
            tolerance = 0.5 + 2 * (high - low) / math.sqrt(count)
            assert row.mean_value == pytest.approx((low + high) / 2, abs=tolerance)
