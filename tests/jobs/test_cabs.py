from collections import Counter, defaultdict

import numpy as np
import pytest

from quayside.cabs import expected, queries
from tests import brute_force
from tests.support import assert_one_to_one, assert_same_rows

EXPECTED_SQL = {
    queries.cab_warehouse_setup: expected.CAB_WAREHOUSE_SETUP,
    queries.cab_file_routing: expected.CAB_FILE_ROUTING,
    queries.cab_line_rejects: expected.CAB_LINE_REJECTS,
    queries.cab_reject_causes: expected.CAB_REJECT_CAUSES,
    queries.cab_reject_budget: expected.CAB_REJECT_BUDGET,
    queries.cab_layout_harmonize: expected.CAB_LAYOUT_HARMONIZE,
    queries.cab_load_audit: expected.CAB_LOAD_AUDIT,
    queries.cab_trips_load_resume: expected.CAB_TRIPS_LOAD_RESUME,
    queries.cab_file_reload: expected.CAB_FILE_RELOAD,
    queries.cab_code_normalize: expected.CAB_CODE_NORMALIZE,
    queries.cab_domain_check: expected.CAB_DOMAIN_CHECK,
    queries.cab_trip_numbering: expected.CAB_TRIP_NUMBERING,
    queries.trip_zone_backfill: expected.TRIP_ZONE_BACKFILL,
    queries.zone_change_relocate: expected.ZONE_CHANGE_RELOCATE,
    queries.cab_file_quality: expected.CAB_FILE_QUALITY,
    queries.cab_monthly_summary: expected.CAB_MONTHLY_SUMMARY,
    queries.cab_operator_share: expected.CAB_OPERATOR_SHARE,
    queries.cab_borough_flows: expected.CAB_BOROUGH_FLOWS,
    queries.cab_top_destinations: expected.CAB_TOP_DESTINATIONS,
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(tables, job):
    tables.check(job, EXPECTED_SQL[job])


def test_manifest_lists_each_file_once(tables):
    files = tables.check(
        queries.cab_manifest_refresh, expected.LISTED_FILES, ["file_id"]
    )
    assert_one_to_one(files, "file_id", "file_name")


@pytest.mark.also_on_sample
def test_trip_load_stores_every_valid_line(tables):
    trips = tables.check(
        queries.cab_trips_load, expected.LOADED_TRIPS, ["trip_id", "src_file_id"]
    )
    assert_one_to_one(trips, "trip_id", "line_id")
    assert_one_to_one(trips, "src_file_id", "file_name")


@pytest.mark.also_on_sample
def test_flow_ranks_match_reference_pagerank(tables):
    flows = Counter((src, dst) for src, dst, _ in tables.sql(expected.ZONE_PAIR_TRIPS))
    outbound, inbound = (
        Counter(pair[endpoint] for pair in flows.elements()) for endpoint in (0, 1)
    )
    ranks = brute_force.compute_pagerank(flows, 0.85)
    assert_same_rows(
        tables.run(queries.zone_flow_rank),
        [(zone, outbound[zone], inbound[zone], rank) for zone, rank in ranks.items()],
    )


@pytest.mark.also_on_sample
def test_travel_times_match_shortest_paths(tables):
    durations = defaultdict(list)
    for src, dst, seconds in tables.sql(expected.ZONE_PAIR_TRIPS):
        if seconds and src != dst:
            durations[src, dst].append(seconds)
    median_durations = {
        pair: sorted(d)[(len(d) - 1) // 2]
        for pair, d in durations.items()
        if len(d) >= 2
    }
    assert_same_rows(
        tables.run(queries.zone_travel_times),
        brute_force.compute_shortest_paths(median_durations),
    )


@pytest.mark.also_on_sample
def test_fare_quantile_rank_error_is_within_half_percent(tables):
    groups = tables.sql(
        """SELECT vendor_type, hour(pickup_datetime), list(fare_amount) FROM cab_trips_staged
        WHERE pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    estimates = sorted(tables.run(queries.approx_fare_quantiles))
    for row, (vendor_type, hour, fares) in zip(estimates, groups, strict=True):
        assert row[:3] == (vendor_type, hour, len(fares))
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in fares
            assert np.mean([fare < estimate for fare in fares]) <= q + 0.005
            assert np.mean([fare <= estimate for fare in fares]) >= q - 0.005


@pytest.mark.also_on_sample
def test_fare_model_generalizes_to_holdout_files(tables):
    trips = tables.sql(
        """SELECT stage_id, file_month >= '2019-08-01', fare_amount::DOUBLE,
            [1, trip_distance::DOUBLE, epoch(dropoff_datetime - pickup_datetime)] AS x
        FROM cab_trips_staged WHERE x[2] > 0 AND x[2] <= 200 AND x[3] > 0 AND x[3] <= 21600"""
    )
    rows = tables.run(queries.cab_fare_model)
    assert_same_rows(
        [(row.stage_id, row.fare_amount and float(row.fare_amount)) for row in rows],
        [(stage_id, fare) for stage_id, is_holdout, fare, _ in trips if is_holdout],
    )
    predicted = {row.stage_id: row.predicted_fare for row in rows}
    assert np.isfinite(list(predicted.values())).all()

    labelled = [trip for trip in trips if 0 < (trip[2] or 0) <= 500]
    training = [(x, fare) for _, is_holdout, fare, x in labelled if not is_holdout]
    if training:
        coefficients = np.linalg.lstsq(*zip(*training, strict=True), rcond=None)[0]
        error = sum(
            abs(predicted[stage_id] - fare)
            for stage_id, is_holdout, fare, _ in labelled
            if is_holdout
        )
        assert error <= 1.25 * sum(
            abs(coefficients @ x - fare)
            for _, is_holdout, fare, x in labelled
            if is_holdout
        )
