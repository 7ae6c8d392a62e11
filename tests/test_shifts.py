"""Tests for shift sessionization on synthetic rides: shuffle counts and overlaps across midnight."""

from datetime import date, datetime, timedelta

import pytest

from quayside.operators import sequences
from quayside.rides import expected, queries, taxis
from tests.support import (
    RawTables,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def at(hours):
    return None if hours is None else datetime(2016, 3, 12) + timedelta(hours=hours)


def make_ride_rows(*rides):
    """Build raw export rows from (trip_id, taxi_id, start hour, end hour, total) tuples."""

    def format_timestamp(hours):
        return None if hours is None else f"{at(hours):%m/%d/%Y %I:%M:%S %p}"

    return [
        {
            "row_id": row_id,
            "export_date": date(2016, 6, 5),
            "trip_id": trip_id,
            "taxi_id": taxi_id,
            "trip_start_timestamp": format_timestamp(start),
            "trip_end_timestamp": format_timestamp(end),
            "trip_total": total,
        }
        for row_id, (trip_id, taxi_id, start, end, total) in enumerate(rides)
    ]


@pytest.mark.parametrize(("count", "shuffles"), [(10, 3), (86_401, 4)])
def test_only_skewed_taxi_adds_shuffle_by_start_time(spark, count, shuffles):
    ride_df = create_df(
        spark, "city_rides", make_ride_rows(("t", "a", 23, 25, "$1.00"))
    ).drop("trip_id")
    replicated_df = ride_df.selectExpr("*", f"explode(sequence(1, {count})) AS n")
    shifts_df = taxis.sessionize_shifts(
        replicated_df.selectExpr("*", "string(n) AS trip_id")
    )
    plan = shifts_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "ExistingRDD" not in plan
    assert plan.count("Exchange") == shuffles
    assert collect_sorted_rows(shifts_df) == [("a", at(23), at(25), count, count, 7200)]


def test_shifts_handle_overnight_rides_duplicates_and_nulls(spark, tmp_path):
    intervals = [
        (23, 73),
        (23, 24),
        (24, 24),
        (30, 31),
        (32, 33),
        (47, 97),
        (72, 74),
        (98, 99),
    ]
    intervals += [
        (101, 120),
        (119, 120.5),
        (120, 121),
        (123, 123),
        (130, 129),
        (None, 1),
        (1, None),
    ]
    rows = make_ride_rows(
        *(
            (f"{taxi_id} {n}", taxi_id, start, end, total)
            for taxi_id, total in [("a", "$2.50"), ("", None), (None, "$1.00")]
            for n, (start, end) in enumerate(intervals)
        ),
        ("a 0", "b", 0, 200, "$9.00"),
        (None, "a", 0, 200, "$9.00"),
    )
    tables = RawTables(spark, write_tables(tmp_path, {"city_rides": rows}))
    shifts = tables.check(queries.taxi_shifts, expected.TAXI_SHIFTS)
    assert sorted(row.busy_seconds / 3600 for row in shifts) == [0, 0, 20, 20, 75, 75]


@pytest.mark.parametrize("busy_keys", [True, False])
def test_invalid_intervals_have_zero_duration(spark, busy_keys):
    intervals = [
        (None, 1, 2),
        ("a", None, 2),
        ("a", 1, None),
        ("a", 30, 5),
        *[("a", 47, 49)] * 2,
    ]
    schema = "k string, start_time timestamp_ntz, end_time timestamp_ntz, n int"
    intervals_df = create_df(
        spark, schema, [(key, at(start), at(end), 1) for key, start, end in intervals]
    )
    assert_same_rows(
        sequences.sessionize(
            intervals_df, "k", 7200, ["n"], "seconds", busy_keys
        ).collect(),
        [
            ("a", at(1), None, 1, 0),
            ("a", at(30), at(5), 1, 0),
            ("a", at(47), at(49), 2, 7200),
        ],
    )
    assert sequences.sessionize(
        intervals_df.limit(0), "k", 7200, ["n"], "seconds", busy_keys
    ).isEmpty()
