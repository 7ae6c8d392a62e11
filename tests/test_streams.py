"""Tests for streaming crash recovery, restarts and file redelivery."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from quayside.cabs import tables as cab_tables
from quayside.cabs.manifest import refresh_manifest
from quayside.plans.manifest import Manifest
from quayside.plans.runlog import RunLog
from quayside.prescriptions import kinds
from quayside.prescriptions import tables as prescription_tables
from quayside.sales.tables import AGENT_ACTIVITY
from quayside.sources.raw import SCHEMAS
from quayside.streaming import cabs, prescriptions, rides, sales
from quayside.streaming.feed import Feed
from quayside.zones.dimension import POLYGON_FILE, TILE_INDEX
from quayside.zones.locate import build_zone_index
from tests import awkward
from tests.landed import (
    CAB_LOOKUPS,
    DECEMBER_FILE,
    JANUARY_FILE,
    make_monthly_files,
    make_trip_file,
)
from tests.support import (
    CrashingWarehouse,
    create_arrow_table,
    create_df,
    create_lines_df,
    make_line_rows,
    collect_sorted_rows,
    write_files,
)


def crash_and_restart(start_query, crashing_warehouse, warehouse):
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query(crashing_warehouse).awaitTermination()
    start_query(warehouse).awaitTermination()


@pytest.fixture(scope="module")
def zones(spark):
    return build_zone_index(
        create_df(spark, "location_id long, shape_wkt string", awkward.SHAPES)
    )


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


def write_feed_batch(feed, batch_name, table, rows):
    batch_dir = Path(feed.landing, batch_name)
    batch_dir.mkdir(parents=True)
    pq.write_table(create_arrow_table(SCHEMAS[table], rows), batch_dir / "rows.parquet")


def collect_agent_activity(warehouse, as_of):
    agents_df = create_df(warehouse.spark, "sales_agent_id bigint", [(1,)])
    return collect_sorted_rows(sales.get_agent_activity(warehouse, agents_df, as_of))


def at(offset_hours):
    return datetime(2016, 1, 31, 19) + timedelta(hours=offset_hours)


def make_ride_row(trip_id, start_hour, end_hour):
    timestamps = [f"{at(hour):%m/%d/%Y %I:%M:%S %p}" for hour in (start_hour, end_hour)]
    values = [trip_id, "ant", date.min, 1, *timestamps, "$1"]
    return dict(zip(rides.SHIFT_INPUT_COLUMNS, values, strict=True))


@pytest.mark.parametrize("when", ["before", "after"])
def test_replayed_batch_is_counted_once(warehouse, feed, when):
    as_of = date(2020, 3, 31)
    write_feed_batch(
        feed, "1", "agent_sales", [{"sales_agent_id": 1, "sales_date": as_of}] * 2
    )
    crashing_warehouse = CrashingWarehouse(warehouse, when, AGENT_ACTIVITY)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        sales.track_agents(crashing_warehouse, as_of, feed).awaitTermination()

    write_feed_batch(
        feed,
        "2",
        "agent_sales",
        [{"sales_agent_id": 1, "sales_date": date(2001, 1, 1)}],
    )
    sales.track_agents(warehouse, as_of, feed).awaitTermination()
    assert collect_agent_activity(warehouse, as_of) == [(1, 3, as_of, 2, None, False)]


def test_30_day_window_follows_report_date_without_rewriting_old_partitions(
    warehouse, feed
):
    def ingest_batch(batch_name, *sales_dates):
        write_feed_batch(
            feed,
            batch_name,
            "agent_sales",
            [(1, day, Decimal(10), None, None) for day in sales_dates],
        )
        sales.track_agents(warehouse, date(2020, 3, 31), feed).awaitTermination()
        return sorted(warehouse.read(AGENT_ACTIVITY, [0, 202003]).inputFiles())

    last_sale_date = date(2020, 4, 10)
    files_before = ingest_batch(
        "1", None, date(2019, 1, 1), *(date(2020, 3, day) for day in (1, 2, 20, 20))
    )
    assert ingest_batch("2", last_sale_date) == files_before
    assert collect_agent_activity(warehouse, date(2020, 3, 31)) == [
        (1, 7, last_sale_date, 4, 40, False)
    ]
    assert collect_agent_activity(warehouse, date(2020, 4, 1)) == [
        (1, 7, last_sale_date, 3, 30, False)
    ]
    assert collect_agent_activity(warehouse, date(2020, 5, 11)) == [
        (1, 7, last_sale_date, 0, None, True)
    ]
    with pytest.raises(PySparkException, match="do not reach back"):
        collect_agent_activity(warehouse, date(2020, 3, 30))


def test_changed_parameters_require_new_checkpoint_and_reset_totals(warehouse, feed):
    as_of = date(2020, 3, 31)
    later_as_of = date(2020, 6, 30)
    write_feed_batch(
        feed, "1", "agent_sales", [{"sales_agent_id": 1, "sales_date": as_of}]
    )
    sales.track_agents(warehouse, as_of, feed).awaitTermination()
    with pytest.raises(ValueError, match="first_report=2020-03-31"):
        sales.track_agents(warehouse, later_as_of, feed).awaitTermination()

    new_checkpoint_feed = Feed(feed.landing, f"{feed.checkpoint}-new")
    start_query = partial(
        sales.track_agents, first_report=later_as_of, feed=new_checkpoint_feed
    )
    crash_and_restart(
        start_query, CrashingWarehouse(warehouse, "after", AGENT_ACTIVITY), warehouse
    )
    assert collect_agent_activity(warehouse, later_as_of) == [
        (1, 1, as_of, 0, None, True)
    ]


def test_zone_demand_is_not_double_counted_after_crash(warehouse, zones, feed):
    trip = {"pickup_datetime": datetime(2016, 1, 2), "pickup_locationid": 1}
    write_feed_batch(feed, "1", "cab_trips_staged", [trip])
    start_query = partial(cabs.track_zone_demand, zones=zones, feed=feed)
    crash_and_restart(
        start_query,
        CrashingWarehouse(warehouse, "after", cab_tables.ZONE_DEMAND),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.read(cab_tables.ZONE_DEMAND), "trips") == [
        (1,)
    ]


def test_late_trip_is_counted_and_rewrites_only_its_month_partition(
    warehouse, zones, feed, at_scale
):
    def make_trips(*years):
        point = {"pickup_longitude": 0.5, "pickup_latitude": 0.5}
        return [{**point, "pickup_datetime": datetime(year, 1, 2)} for year in years]

    read_demand = partial(warehouse.read, cab_tables.ZONE_DEMAND)
    write_feed_batch(feed, "1", "cab_trips_staged", make_trips(2009, 2016, 2099))
    cabs.track_zone_demand(warehouse, zones, feed).awaitTermination()
    files_before = sorted(read_demand([201601, 209901]).inputFiles())

    write_feed_batch(feed, "2", "cab_trips_staged", make_trips(2009))
    query = cabs.track_zone_demand(warehouse, zones, feed)
    query.awaitTermination()
    totals = collect_sorted_rows(
        read_demand(), "pickup_month", "pickup_location_id", "trips"
    )
    assert totals == [(200901, 1, 2), (201601, 1, 1), (209901, 1, 1)]
    assert sorted(read_demand([201601, 209901]).inputFiles()) == files_before
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (3, 1)


def test_file_discovery_is_idempotent_after_crash_or_new_checkpoint(warehouse, feed):
    page = (
        1,
        "page",
        datetime(2019, 1, 1),
        awkward.make_download_link("http://a.example/T201801A.csv"),
    )
    write_feed_batch(feed, "1", "portal_pages", [page])
    files_table = prescription_tables.DISCOVERED_FILES
    start_query = partial(prescriptions.discover_files, feed=feed)
    crash_and_restart(
        start_query, CrashingWarehouse(warehouse, "after", files_table), warehouse
    )
    assert collect_sorted_rows(warehouse.read(files_table), "page_count") == [(1,)]
    start_query(
        warehouse, feed=Feed(feed.landing, f"{feed.checkpoint}-new")
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(files_table), "page_count") == [(1,)]


def test_late_page_updates_only_affected_state_rows_and_year_partition(warehouse, feed):
    def ingest_page(day, *paths):
        html = "".join(
            awkward.make_download_link(f"http://{path}.csv") for path in paths
        )
        write_feed_batch(
            feed,
            str(day),
            "portal_pages",
            [(day, "page", datetime(2019, 1, day), html)],
        )
        query = prescriptions.discover_files(warehouse, feed)
        query.awaitTermination()
        return query.lastProgress.stateOperators

    read_discovered = partial(warehouse.read, prescription_tables.DISCOVERED_FILES)
    ingest_page(9, "a.example/T201701A", "a.example/T201801A", "a.example/T201802A")
    files_before = read_discovered([2017]).inputFiles()
    (state_metrics,) = ingest_page(
        2, "c.example/T201801A", "b.example/T201801A", "c.example/T201801A"
    )
    assert collect_sorted_rows(
        read_discovered(), "file_period", "site_url", "day(first_seen)", "page_count"
    ) == [
        (201701, "http://a.example/", 9, 1),
        (201801, "http://b.example/", 2, 2),
        (201802, "http://a.example/", 9, 1),
    ]
    assert read_discovered([2017]).inputFiles() == files_before
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (3, 1)


def test_substance_surrogate_keys_are_stable_after_crash(warehouse, feed):
    write_feed_batch(feed, "1", "substances", [(1, 201812, "0101", "Section")])
    substances_table = prescription_tables.SUBSTANCES
    start_query = partial(
        prescriptions.load_monthly_rows, kind=kinds.SUBSTANCES, feed=feed
    )
    crash_and_restart(
        start_query, CrashingWarehouse(warehouse, "after", substances_table), warehouse
    )
    assert collect_sorted_rows(warehouse.read(substances_table), "sk_chem_sub") == [
        (1,),
        (2,),
    ]


def test_trip_file_is_deferred_while_unlisted_or_skipped(warehouse, zones, feed):
    def collect_report():
        landed_df = cabs.build_delivery_report(warehouse).filter(
            "status <> 'not_landed'"
        )
        return collect_sorted_rows(
            landed_df, "file_name", "status", "logged_loads", "amount_total"
        )

    start_query = partial(cabs.load_trip_files, zones=zones, feed=feed)
    write_files(Path(feed.landing, "1"), {JANUARY_FILE: make_trip_file("1")})
    start_query(warehouse).awaitTermination()
    assert collect_report() == [(JANUARY_FILE, "unlisted", 0, None)]

    # Crash while the URL list is being merged into the manifest.
    write_files(Path(feed.landing, "2"), {"trip_urls.txt": awkward.TRIP_URLS})
    crash_and_restart(
        start_query,
        CrashingWarehouse(warehouse, "before", cab_tables.MANIFEST),
        warehouse,
    )

    manifest = Manifest(warehouse, cab_tables.MANIFEST)
    manifest.skip(f"file_name = '{DECEMBER_FILE}'")
    write_files(Path(feed.landing, "3"), {DECEMBER_FILE: make_trip_file("2")})
    start_query(warehouse).awaitTermination()
    assert collect_report() == [
        (JANUARY_FILE, "loaded", 1, 1),
        (DECEMBER_FILE, "skipped", 0, None),
    ]

    manifest.requeue()
    start_query(warehouse).awaitTermination()
    assert collect_report() == [
        (JANUARY_FILE, "loaded", 1, 1),
        (DECEMBER_FILE, "loaded", 1, 2),
    ]


def test_trips_are_deferred_until_zones_load_and_remapped_despite_crash(
    warehouse, feed
):
    def ingest_batch(batch_name, files):
        write_files(Path(feed.landing, batch_name), files)
        start_query(warehouse).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(cab_tables.TRIPS), "file_name", "dropoff_location_id"
        )

    start_query = partial(cabs.load_trip_files, zones=None, feed=feed)
    lookups = dict(CAB_LOOKUPS)
    header, *shapes = lookups.pop(POLYGON_FILE)
    assert ingest_batch("1", {**lookups, JANUARY_FILE: make_trip_file("1")}) == []
    assert ingest_batch("2", {POLYGON_FILE: [header, *shapes]}) == [(JANUARY_FILE, 3)]

    # Renumber zone 3 to 5. The first attempt crashes after the new index is written.
    renumbered_polygons = {POLYGON_FILE: [header, *shapes[:2], f"5{shapes[2][1:]}"]}
    write_files(Path(feed.landing, "3"), renumbered_polygons)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query(
            CrashingWarehouse(warehouse, "after", TILE_INDEX)
        ).awaitTermination()
    index_version = warehouse.version(TILE_INDEX)
    assert ingest_batch("4", {DECEMBER_FILE: make_trip_file("2")}) == [
        (JANUARY_FILE, 5),
        (DECEMBER_FILE, 5),
    ]
    assert warehouse.version(TILE_INDEX) == index_version
    assert cabs.build_delivery_report(warehouse).filter("status = 'unlisted'").isEmpty()


@pytest.mark.parametrize(
    ("when", "table", "spared", "logged", "stamped"),
    [
        ("after", cab_tables.DELIVERIES, 0, False, False),
        ("after", cab_tables.TRIPS, 0, False, False),
        ("before", cab_tables.MANIFEST, 1, True, False),
        ("after", cab_tables.MANIFEST, 1, True, True),
    ],
)
def test_each_file_version_is_logged_once_regardless_of_crash_point(
    spark, warehouse, zones, feed, when, table, spared, logged, stamped
):
    def write_version(version, *totals):
        write_feed_batch(
            feed,
            str(version),
            "cab_trip_lines",
            make_line_rows({JANUARY_FILE: make_trip_file(*totals)}),
        )

    refresh_manifest(warehouse, create_lines_df(spark, {"urls": awkward.TRIP_URLS}))
    start_query = partial(cabs.load_trip_lines, zones=zones, feed=feed)
    write_version(1, "1", "bad")
    start_query(warehouse).awaitTermination()

    write_version(2, "2", "bad")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query(
            CrashingWarehouse(warehouse, when, table, spared)
        ).awaitTermination()
    assert collect_sorted_rows(
        RunLog(warehouse, cab_tables.LOG).by_file(), "logged_loads"
    ) == [(1 + logged,)]
    assert collect_sorted_rows(
        warehouse.read(cab_tables.MANIFEST), "max(loaded_version)"
    ) == [(1 + stamped,)]

    write_version(3, "3")
    start_query(warehouse).awaitTermination()
    columns = ["version_no", "status", "logged_loads", "rejected_lines", "amount_total"]
    assert collect_sorted_rows(cabs.build_version_report(warehouse), *columns) == [
        (1, "replaced", 1, 1, None),
        (2, "replaced", 1, 1, None),
        (3, "current", 1, 0, 3),
    ]


def test_trip_ids_stay_unique_and_scratch_dir_is_cleaned_across_deliveries(
    spark, warehouse, zones, feed, scratch_dir
):
    file_names = [f"yellow_tripdata_2010-{month:02}.csv" for month in range(1, 11)]
    refresh_manifest(
        warehouse,
        create_lines_df(spark, {"urls": [f"site/{name}" for name in file_names]}),
    )
    for name in file_names:
        # Line IDs restart in every delivery.
        write_feed_batch(
            feed,
            name,
            "cab_trip_lines",
            make_line_rows({name: make_trip_file("1", "2")}),
        )
        cabs.load_trip_lines(warehouse, zones, feed).awaitTermination()
        assert not list(scratch_dir.iterdir())
    count_exprs = ["count(DISTINCT line_id)", "count(DISTINCT trip_id)"]
    assert collect_sorted_rows(warehouse.read(cab_tables.TRIPS), *count_exprs) == [
        (2, 20)
    ]


def test_prescriptions_are_deferred_until_addresses_arrive_and_load_once_after_crash(
    warehouse, feed
):
    def collect_report():
        report_df = prescriptions.delivery_report(warehouse).filter(
            "file_kind = 'prescriptions'"
        )
        return collect_sorted_rows(
            report_df, "status", "logged_loads", "rows_imported", "cost_total"
        )

    start_query = partial(prescriptions.load_monthly_files, feed=feed)
    file_name = "T201812PDPI BNFT.csv"
    files = make_monthly_files(201812, ["1", "2"])
    write_files(Path(feed.landing, "1"), {file_name: files.pop(file_name)})
    start_query(warehouse).awaitTermination()
    assert collect_report() == [("waiting", 0, 0, None)]

    write_files(Path(feed.landing, "2"), files)
    crash_and_restart(
        start_query,
        CrashingWarehouse(warehouse, "after", prescription_tables.FACTS),
        warehouse,
    )
    assert collect_report() == [("loaded", 1, 2, 3)]


def test_latest_delivery_takes_precedence_within_micro_batch(warehouse, feed):
    write_feed_batch(
        feed,
        "1",
        "substances",
        [(9, 201812, "0101", "First"), (1, 201811, "0202", "Other")],
    )
    write_feed_batch(feed, "2", "substances", [(1, 201812, "0101", "Corrected")])
    prescriptions.load_monthly_rows(
        warehouse, kinds.SUBSTANCES, feed
    ).awaitTermination()
    substances_df = warehouse.read(prescription_tables.SUBSTANCES).filter(
        "last_period IS NOT NULL"
    )
    assert collect_sorted_rows(substances_df, "chemical_name") == [
        ("Corrected",),
        ("Other",),
    ]


def test_redelivered_trip_file_overwrites_only_its_own_trips(
    spark, warehouse, zones, feed
):
    refresh_manifest(warehouse, create_lines_df(spark, {"urls": awkward.TRIP_URLS}))
    deliveries = {
        "1": {
            JANUARY_FILE: make_trip_file("1"),
            DECEMBER_FILE: make_trip_file("2", "bad"),
            "unlisted.csv": ["x"],
        },
        "2": {DECEMBER_FILE: make_trip_file("3", "4")},
    }
    for batch_name, files in deliveries.items():
        write_files(Path(feed.landing, batch_name), files)
        cabs.load_trip_files(warehouse, zones, feed).awaitTermination()
    assert collect_sorted_rows(warehouse.read(cab_tables.TRIPS), "total_amount") == [
        (1,),
        (3,),
        (4,),
    ]
    assert warehouse.read(cab_tables.REJECTED_LINES).isEmpty()


def test_redelivered_prescription_file_overwrites_its_month(warehouse, feed):
    file_name = "T201812PDPI BNFT.csv"
    write_files(Path(feed.landing, "1"), make_monthly_files(201812, ["1", "2"]))
    write_files(
        Path(feed.landing, "2"),
        {file_name: make_monthly_files(201812, ["3"])[file_name]},
    )
    prescriptions.load_monthly_files(warehouse, feed).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(prescription_tables.FACTS), "act_cost"
    ) == [(3,)]
