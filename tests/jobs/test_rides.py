from collections import defaultdict

import pytest

from quayside.rides import expected, queries
from tests import brute_force
from tests.support import assert_one_to_one, assert_same_rows, sort_rows

EXPECTED_SQL = {
    queries.ride_field_parse: expected.RIDE_FIELD_PARSE,
    queries.ride_unseen_taxis: expected.RIDE_UNSEEN_TAXIS,
    queries.ride_key_check: expected.RIDE_KEY_CHECK,
    queries.ride_company_revenue: expected.RIDE_COMPANY_REVENUE,
    queries.ride_area_masking: expected.RIDE_AREA_MASKING,
    queries.taxi_shifts: expected.TAXI_SHIFTS,
    queries.taxi_company_history: expected.TAXI_COMPANY_HISTORY,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(tables, job):
    tables.check(job, EXPECTED_SQL[job])


@pytest.mark.also_on_sample
def test_star_schema_load_stores_each_trip_once(tables):
    key_mapping = {
        "taxi_sid": "taxi_id",
        "company_sid": "company",
        "payment_type_sid": "payment_type",
    }
    trips = tables.check(
        queries.ride_star_load, expected.STORED_TRIPS, list(key_mapping)
    )
    for surrogate_key, natural_key in key_mapping.items():
        assert_one_to_one(trips, surrogate_key, natural_key)


def test_fleets_match_taxi_company_connected_components(tables):
    taxi_company_pairs = tables.sql(
        "SELECT taxi_id, nullif(company, 'UNKNOWN') FROM city_rides WHERE taxi_id IS NOT NULL"
    )
    edges = [
        (("taxi", taxi), ("taxi", taxi) if company is None else ("company", company))
        for taxi, company in taxi_company_pairs
    ]
    fleets = defaultdict(lambda: defaultdict(list))
    for (node_type, name), component in brute_force.components(edges).items():
        fleets[component][node_type].append(name)
    assert_same_rows(
        tables.run(queries.taxi_fleet_groups),
        [
            (taxi, min(fleet["taxi"]), len(fleet["taxi"]), len(fleet["company"]))
            for fleet in fleets.values()
            for taxi in fleet["taxi"]
        ],
    )


@pytest.mark.also_on_sample
def test_active_taxi_estimates_are_within_tolerance(tables):
    exact_counts = tables.sql(
        """SELECT export_date, coalesce(pickup_community_area, -1) AS area, count(*),
            count(DISTINCT taxi_id), count(DISTINCT trip_id)
        FROM city_rides GROUP BY CUBE (export_date, area)"""
    )
    estimates = tables.run(queries.approx_active_taxis)
    for approx_row, exact_row in zip(
        sort_rows(estimates), sort_rows(exact_counts), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(map(brute_force.is_close_count, approx_row[3:], exact_row[3:]))


@pytest.mark.also_on_sample
def test_tip_model_generalizes_to_holdout_rides(tables):
    baseline = tables.sql(expected.TIP_BASELINE)
    predictions = tables.run(queries.ride_tip_model)
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in baseline])
    assert all(0 <= row.tip_probability <= 1 for row in predictions)

    def sum_squared_errors(rows):
        return sum((probability - tipped) ** 2 for _, tipped, probability in rows)

    assert sum_squared_errors(predictions) <= sum_squared_errors(baseline) + 0.02 * len(
        baseline
    )
