"""Tests for loading the cab warehouse across multiple runs."""

from datetime import date

import pytest

from quayside import LandingFolder, LineTable, Warehouse
from quayside.cabs import setup, staging, tables, upkeep
from quayside.cabs.load import load_landing_folder, load_pending, reload_files
from quayside.cabs.manifest import refresh_manifest
from quayside.cabs.relocation import relocate_trips
from quayside.operators import spatial
from quayside.plans.drill import run_with_simulated_crash
from quayside.plans.manifest import Manifest
from quayside.plans.runlog import RunLog
from quayside.sources.lines import IDS_PER_FILE
from quayside.zones import dimension
from quayside.zones.locate import build_zone_index
from tests import awkward
from tests.landed import CAB_LOOKUPS, DECEMBER_FILE, JANUARY_FILE, make_trip_file
from tests.support import (
    CrashingWarehouse,
    create_df,
    create_lines_df,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture(scope="module")
def zones(spark):
    return build_zone_index(
        create_df(spark, "location_id long, shape_wkt string", awkward.SHAPES)
    )


def list_files(warehouse, *file_names):
    urls_df = create_lines_df(
        warehouse.spark, {"urls": [f"{awkward.SITE}/{name}" for name in file_names]}
    )
    return refresh_manifest(warehouse, urls_df)


def test_landing_folder_load_accounts_for_every_line(warehouse, tmp_path):
    invalid_vendor_line = awkward.make_yellow_line().replace("CMT", "XYZ")
    files = {
        **CAB_LOOKUPS,
        DECEMBER_FILE: [*make_trip_file("1", "1", "oops"), invalid_vendor_line],
        "other.csv": ["x"],
    }
    [result] = load_landing_folder(warehouse, write_files(tmp_path / "landing", files))
    assert (result.file, result.rows_read, result.rows_rejected) == (
        DECEMBER_FILE,
        4,
        1,
    )

    def read_rows(table, *columns):
        return collect_sorted_rows(warehouse.read(table), *columns)

    assert (
        read_rows(tables.TRIPS, "pickup_location_id", "dropoff_location_id")
        == [(1, 3)] * 2
    )
    reasons = read_rows(tables.REJECTED_LINES, "line_no", "reason")
    assert reasons == [(4, "value"), (5, "domain:vendor_id")]
    assert read_rows(tables.REJECTED_URLS, "count(*)") == [(4,)]
    assert read_rows(dimension.INVALID_SHAPES, "zone_name") == [("Dot",)]
    assert read_rows(dimension.REJECTED_LINES, "count(*)") == [(3,)]
    assert read_rows(dimension.GRID_CELLS, "count(*)") == [(3 * 625,)]
    assert read_rows(tables.LOG.details, "detail_no", "log_level", "row_count") == [
        (1, "INFO", 2),
        (2, "WARN", 1),
        (3, "WARN", 1),
        (4, "FINISH", 2),
    ]


def test_trip_load_requires_zones(warehouse):
    with pytest.raises(LookupError, match="no zones"):
        dimension.require_zone_index(warehouse)


def test_restart_loads_trips_exactly_once_with_stable_ids(
    spark, warehouse, zones, tmp_path
):
    def load(**options):
        restarted_warehouse = Warehouse(spark, warehouse.root)
        return load_pending(
            restarted_warehouse, LandingFolder(spark, landing_dir), zones, **options
        )

    def read_trips():
        return collect_sorted_rows(
            warehouse.read(tables.TRIPS), "int(total_amount)", "trip_id"
        )

    manifest = Manifest(warehouse, tables.MANIFEST)
    files = {
        JANUARY_FILE: make_trip_file("1", "2"),
        DECEMBER_FILE: make_trip_file("3", "bad", "bad"),
    }
    landing_dir = write_files(tmp_path / "landing", files)
    list_files(warehouse, JANUARY_FILE, DECEMBER_FILE)

    run_with_simulated_crash(load)
    trips_after_crash = read_trips()
    assert len(trips_after_crash) == 2 and manifest.pending().count() == 2

    assert [result.failed for result in load(reject_budget=1)] == [False, True]
    assert read_trips() == trips_after_crash
    assert collect_sorted_rows(manifest.pending(), "file_name") == [(DECEMBER_FILE,)]

    # Overwrite the already loaded file and fix the failed one. Only the latter should be read.
    write_files(
        tmp_path / "landing",
        {JANUARY_FILE: make_trip_file("9"), DECEMBER_FILE: make_trip_file("3")},
    )
    assert [result.file for result in load()] == [DECEMBER_FILE]
    assert read_trips()[:2] == trips_after_crash and [
        total for total, _ in read_trips()
    ] == [1, 2, 3]
    assert warehouse.read(tables.REJECTED_LINES).isEmpty()

    runs_df = (
        RunLog(warehouse, tables.LOG)
        .entries()
        .select("run_id", "run_status")
        .distinct()
    )
    assert collect_sorted_rows(runs_df) == [(1, "FAILED"), (2, "FAILED"), (3, "OK")]


def test_reload_preserves_other_files_and_keeps_ids_unique(spark, warehouse, zones):
    def read_state():
        trips = collect_sorted_rows(
            warehouse.read(tables.TRIPS), "file_name", "trip_id", "int(total_amount)"
        )
        return trips, collect_sorted_rows(
            warehouse.read(tables.MANIFEST).filter(f"file_name = '{JANUARY_FILE}'")
        )

    list_files(warehouse, JANUARY_FILE, DECEMBER_FILE)
    files = {
        JANUARY_FILE: make_trip_file("1", "2"),
        DECEMBER_FILE: make_trip_file("3", "bad"),
    }
    load_pending(warehouse, LineTable(create_lines_df(spark, files)), zones)
    trips, manifest_entry = read_state()

    corrected_source = LineTable(
        create_lines_df(spark, {DECEMBER_FILE: make_trip_file("7", "8")})
    )
    reloaded_trips = [
        (DECEMBER_FILE, 2 * IDS_PER_FILE + 2, 7),
        (DECEMBER_FILE, 2 * IDS_PER_FILE + 3, 8),
    ]
    for _ in range(2):
        reload_files(
            warehouse, corrected_source, zones, [DECEMBER_FILE, "unlisted.csv"]
        )
        assert read_state() == ([*trips[:2], *reloaded_trips], manifest_entry)
    assert warehouse.read(tables.REJECTED_LINES).isEmpty()


def test_trip_ids_are_unique_regardless_of_line_numbers(spark, warehouse, zones):
    line_numbers = {
        JANUARY_FILE: [2, 2, 3],
        DECEMBER_FILE: [-5, 0, IDS_PER_FILE + 2, 2**63 - 1],
    }
    lines = [
        (1, name, n, awkward.make_yellow_line())
        for name in line_numbers
        for n in line_numbers[name]
    ]
    list_files(warehouse, JANUARY_FILE, DECEMBER_FILE)
    load_pending(warehouse, LineTable(create_df(spark, "cab_trip_lines", lines)), zones)
    ids_in_file_range = f"every(trip_id DIV {IDS_PER_FILE} = src_file_id)"
    trips_df = warehouse.read(tables.TRIPS)
    assert collect_sorted_rows(
        trips_df, "count(DISTINCT trip_id)", ids_in_file_range
    ) == [(7, True)]


def test_only_zone_changes_rebuild_index_and_reassign_trip_zones(
    warehouse, tmp_path, monkeypatch
):
    def load(files, target_warehouse=warehouse):
        load_landing_folder(target_warehouse, write_files(tmp_path / "landing", files))

    def read_trips(*file_ids):
        return warehouse.read(tables.TRIPS, file_ids)

    build_calls, original_tiled = [], spatial._tiled
    monkeypatch.setattr(
        spatial,
        "_tiled",
        lambda *args: build_calls.append(args) or original_tiled(*args),
    )
    header, *shapes = CAB_LOOKUPS[dimension.POLYGON_FILE]
    island_trip_lines = ["header", awkward.make_yellow_line("2,2", "2,2")]
    lines_with_zone_ids = [
        "header",
        f"1,{awkward.TRIP_TIMESTAMPS},1,2,1,N,3,3,2,8,0,0,0,0,.3,8.3",
    ]
    load(
        {
            **CAB_LOOKUPS,
            JANUARY_FILE: make_trip_file("1"),
            "yellow_tripdata_2016-07.csv": lines_with_zone_ids,
        }
    )
    load(
        {
            DECEMBER_FILE: island_trip_lines,
            dimension.POLYGON_FILE: [header, *reversed(shapes), shapes[0]],
        }
    )
    assert len(build_calls) == 1

    january_id, december_id, july_id = (
        n for (n,) in collect_sorted_rows(warehouse.read(tables.TRIPS), "src_file_id")
    )
    zone_columns = ["pickup_location_id", "dropoff_location_id"]
    unaffected_files = sorted(read_trips(december_id, july_id).inputFiles())
    non_zone_values = collect_sorted_rows(read_trips(january_id).drop(*zone_columns))

    # Renumber zone 3 to 5. The first attempt crashes after the new index is written.
    renumbered_zones = {
        dimension.POLYGON_FILE: [header, *shapes[:2], f"5{shapes[2][1:]}"]
    }
    with pytest.raises(OSError, match="simulated crash"):
        load(renumbered_zones, CrashingWarehouse(warehouse, "before", tables.TRIPS))
    load({})
    assert collect_sorted_rows(
        read_trips(january_id, december_id, july_id), *zone_columns
    ) == [(1, 5), (2, 2), (3, 3)]
    assert (
        collect_sorted_rows(read_trips(january_id).drop(*zone_columns))
        == non_zone_values
    )
    assert sorted(read_trips(december_id, july_id).inputFiles()) == unaffected_files
    assert collect_sorted_rows(warehouse.read(tables.RELOCATIONS)) == [
        ("trips", january_id, 1)
    ]
    assert relocate_trips(warehouse).isEmpty() and len(build_calls) == 2


def test_loaded_file_is_logged_before_run_ends(spark, warehouse, zones):
    log_snapshots = []

    def capture_log(_):
        entries_df = RunLog(Warehouse(spark, warehouse.root), tables.LOG).entries()
        log_snapshots.append(collect_sorted_rows(entries_df, "file_name", "run_status"))

    list_files(warehouse, JANUARY_FILE, DECEMBER_FILE)
    source = LineTable(
        create_lines_df(
            spark,
            {JANUARY_FILE: make_trip_file("1"), DECEMBER_FILE: make_trip_file("2")},
        )
    )
    load_pending(warehouse, source, zones, files_per_commit=1, after_stamp=capture_log)
    assert log_snapshots == [
        [(JANUARY_FILE, "RUNNING")],
        [(JANUARY_FILE, "RUNNING"), (DECEMBER_FILE, "RUNNING")],
    ]


def test_manifest_preserves_file_ids_and_load_status(warehouse):
    manifest = Manifest(warehouse, tables.MANIFEST)
    assert list_files(warehouse, DECEMBER_FILE) == 1
    manifest.mark_loaded("true")
    loaded_entries = collect_sorted_rows(manifest.files())

    assert list_files(warehouse, JANUARY_FILE, DECEMBER_FILE) == 1
    assert list_files(warehouse, JANUARY_FILE) == 0
    manifest.skip("true")
    assert manifest.pending().isEmpty()
    manifest.requeue()
    assert collect_sorted_rows(manifest.pending(), "file_id", "file_name") == [
        (2, JANUARY_FILE)
    ]
    assert collect_sorted_rows(manifest.files())[:1] == loaded_entries


def test_staging_a_folder_overwrites_the_table(spark, warehouse, tmp_path):
    for name, total in [(JANUARY_FILE, "1"), (DECEMBER_FILE, "2")]:
        landing_dir = write_files(
            tmp_path / total, {name: make_trip_file(total, "bad")}
        )
        staging.harmonize(warehouse, LandingFolder(spark, landing_dir))
    staged_df = warehouse.read(tables.IMPORTED_TRIPS)
    assert collect_sorted_rows(staged_df, "file_name", "vendor_id", "total_amount") == [
        (DECEMBER_FILE, "CMT", 2)
    ]


def test_setup_is_idempotent_and_reset_clears_tables(warehouse):
    vendor_table = tables.LOOKUP_TABLES["vendor"]
    setup.set_up(warehouse)
    setup.set_up(warehouse)
    assert collect_sorted_rows(warehouse.read(vendor_table), "member_id") == [
        (1,),
        (2,),
        (3,),
    ]
    setup.reset(warehouse)
    assert warehouse.read(vendor_table).isEmpty()


def test_repeated_load_preserves_trip_ids(spark, warehouse):
    def make_trips_df(*stage_ids):
        return create_df(
            spark,
            "cab_trips_staged",
            [{"stage_id": n, "file_id": 1} for n in stage_ids],
        )

    assert upkeep.assign_trip_ids(warehouse, make_trips_df(30, 20), load_no=1) == 2
    assert upkeep.assign_trip_ids(warehouse, make_trips_df(30, 20, 10), load_no=2) == 1
    assert collect_sorted_rows(warehouse.read(tables.TRIP_NUMBERS)) == [
        (10, 2, 3),
        (20, 1, 1),
        (30, 1, 2),
    ]


def test_backfill_updates_only_trips_with_missing_zones(spark, zones, tmp_path):
    coordinates = dict.fromkeys(
        ["pickup_longitude", "pickup_latitude", "dropoff_latitude"], 0.5
    )
    zone_ids = {"pickup_locationid": 8, "dropoff_locationid": 9}
    rows = [
        {
            "stage_id": 1,
            "file_month": date(2015, 1, 1),
            **coordinates,
            "dropoff_longitude": 6.0,
        },
        {
            "stage_id": 2,
            "file_month": date(2015, 1, 1),
            **coordinates,
            "pickup_locationid": 9,
        },
        {"stage_id": 3, "file_month": date(2019, 1, 1), **zone_ids},
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    trips_df = create_df(
        spark, "cab_trips_staged", [{**row, "file_id": 1} for row in rows]
    )
    warehouse.replace(tables.STAGED_TRIPS, trips_df)
    unaffected_files = sorted(tmp_path.glob("**/file_month=2019-01-01/*/*"))
    upkeep.backfill_stored_zones(warehouse, zones)
    upkeep.backfill_stored_zones(warehouse, zones)

    stored_df = warehouse.read(tables.STAGED_TRIPS)
    updated_columns = ["pickup_locationid", "dropoff_locationid", "backfilled"]
    assert collect_sorted_rows(stored_df, *updated_columns) == [
        (None, None, True),
        (1, 3, True),
        (8, 9, False),
    ]
    assert collect_sorted_rows(stored_df.drop(*updated_columns)) == collect_sorted_rows(
        trips_df.drop(*updated_columns)
    )
    assert sorted(tmp_path.glob("**/file_month=2019-01-01/*/*")) == unaffected_files
