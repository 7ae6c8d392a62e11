"""Tests for late, corrected and multi-part monthly files in batch and streaming loads."""

from dataclasses import replace
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from quayside import Warehouse
from quayside.operators.constraints import ConstraintError
from quayside.plans.manifest import Manifest
from quayside.plans.runlog import RunLog
from quayside.prescriptions import facts, kinds, staging, tables
from quayside.prescriptions.load import load_landing_folder
from quayside.streaming.feed import Feed
from quayside.streaming.prescriptions import load_monthly_files
from tests.awkward import make_address_line, make_prescription_line
from tests.support import CrashingWarehouse, collect_sorted_rows, write_files

ADDRESS_FILE = "T201812ADDR%20BNFT.CSV"
FIRST_PRESCRIBING_FILE = "T201812PDPI%20BNFT.CSV"
SECOND_PRESCRIBING_FILE = "T201812PDPI BNFT part2.csv"


def make_address_lines(practices: str, name: str = "Surgery") -> list[str]:
    return [make_address_line(practice, name) for practice in practices]


def make_prescribing_lines(**costs: int) -> list[str]:
    return [
        "header",
        *(
            make_prescription_line(practice, str(cost))
            for practice, cost in costs.items()
        ),
    ]


@pytest.fixture(params=["load", "watch"])
def deliver(request, spark, warehouse, tmp_path):
    """Return a function that lands the next delivery and loads it, by default with a new Warehouse."""
    feed = Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    delivery_numbers = count(1)

    def land_and_load(files, target_warehouse=None):
        write_files(tmp_path / "landing" / str(next(delivery_numbers)), files)
        target_warehouse = target_warehouse or Warehouse(spark, warehouse.root)
        if request.param == "load":
            load_landing_folder(target_warehouse, feed.landing)
        else:
            load_monthly_files(target_warehouse, feed).awaitTermination()

    return land_and_load


def read_stored_facts(warehouse):
    return collect_sorted_rows(
        facts.read_facts(warehouse), "practice", "int(act_cost)", "practice_name"
    )


def pending(warehouse):
    return sorted(
        row.file_name
        for row in Manifest(warehouse, tables.MANIFEST).pending().collect()
    )


def test_facts_wait_for_late_addresses_and_reload_after_corrections(warehouse, deliver):
    def read_surrogate_keys():
        return collect_sorted_rows(
            warehouse.read(tables.ADDRESSES), "practice", "sk_practice_address"
        )

    deliver({FIRST_PRESCRIBING_FILE: make_prescribing_lines(A=1, B=2, C=3)})
    assert pending(warehouse) == [FIRST_PRESCRIBING_FILE]

    deliver({ADDRESS_FILE: make_address_lines("AB")})
    assert read_stored_facts(warehouse) == [("A", 1, "Surgery"), ("B", 2, "Surgery")]
    assert read_surrogate_keys() == [("A", 1), ("B", 2)]

    # Crash after writing the new addresses but before reloading the facts.
    with pytest.raises((OSError, StreamingQueryException), match="simulated crash"):
        deliver(
            {ADDRESS_FILE: make_address_lines("BC", "Clinic")},
            CrashingWarehouse(warehouse, "before", tables.FACTS),
        )
    assert read_stored_facts(warehouse) == [("A", 1, "Surgery"), ("B", 2, "Clinic")]
    assert pending(warehouse) == [FIRST_PRESCRIBING_FILE]

    deliver({})
    assert read_stored_facts(warehouse) == [("B", 2, "Clinic"), ("C", 3, "Clinic")]
    assert read_surrogate_keys() == [("B", 2), ("C", 3)] and pending(warehouse) == []
    load_counts = collect_sorted_rows(
        RunLog(warehouse, tables.LOG).by_file(), "file_name", "logged_loads"
    )
    assert load_counts == [(ADDRESS_FILE, 2), (FIRST_PRESCRIBING_FILE, 2)]


def test_monthly_file_parts_load_and_reload_independently(warehouse, deliver):
    read_first_part = partial(warehouse.read, tables.FACTS, [(201812, 1)])
    deliver(
        {
            ADDRESS_FILE: make_address_lines("A"),
            FIRST_PRESCRIBING_FILE: make_prescribing_lines(A=1),
            SECOND_PRESCRIBING_FILE: make_prescribing_lines(A=2),
        }
    )
    assert read_stored_facts(warehouse) == [("A", 1, "Surgery"), ("A", 2, "Surgery")]
    files_before = read_first_part().inputFiles()

    deliver({SECOND_PRESCRIBING_FILE: make_prescribing_lines(A=3)})
    lineage_df = facts.with_lineage(warehouse, warehouse.read(tables.FACTS))
    lineage_rows = collect_sorted_rows(
        lineage_df, "int(act_cost)", "file_name", "right(folder, 1)"
    )
    assert lineage_rows == [
        (1, FIRST_PRESCRIBING_FILE, "1"),
        (3, SECOND_PRESCRIBING_FILE, "2"),
    ]
    assert read_first_part().inputFiles() == files_before


@pytest.mark.parametrize("deliver", ["load"], indirect=True)
def test_exceeding_reject_limit_keeps_previous_version(warehouse, deliver):
    deliver({FIRST_PRESCRIBING_FILE: make_prescribing_lines(A=1)})
    deliver(
        {
            FIRST_PRESCRIBING_FILE: make_prescribing_lines(A=9) + ["cut"] * 10_001,
            ADDRESS_FILE: make_address_lines("A"),
        }
    )
    deliver({})
    assert read_stored_facts(warehouse) == [("A", 1, "Surgery")] and pending(
        warehouse
    ) == [FIRST_PRESCRIBING_FILE]

    log_df = (
        RunLog(warehouse, tables.LOG)
        .by_file("version_no")
        .filter(f"file_name = '{FIRST_PRESCRIBING_FILE}'")
    )
    assert collect_sorted_rows(log_df, "version_no", "logged_loads", "rejected") == [
        (1, 1, 0),
        (2, 0, 10_001),
    ]
    rejects_df = warehouse.read(tables.REJECTED_ROWS[kinds.PRESCRIPTIONS])
    reject_counts_df = rejects_df.groupBy(
        "file_name", "version_no", "reason", "line_text"
    ).count()
    assert collect_sorted_rows(reject_counts_df) == [
        (FIRST_PRESCRIBING_FILE, 2, "field_count", "cut", 10_001)
    ]


@pytest.mark.parametrize("deliver", ["load"], indirect=True)
def test_referenced_address_is_retained_when_fact_file_is_missing(
    warehouse, deliver, tmp_path
):
    deliver(
        {
            ADDRESS_FILE: make_address_lines("AB"),
            FIRST_PRESCRIBING_FILE: make_prescribing_lines(A=1),
        }
    )
    (tmp_path / "landing" / "1").rename(tmp_path / "archive")
    deliver({ADDRESS_FILE: make_address_lines("C")})
    stored_addresses = collect_sorted_rows(
        warehouse.read(tables.ADDRESSES), "practice", "withdrawn"
    )
    assert stored_addresses == [("A", True), ("C", False)] and pending(warehouse) == [
        FIRST_PRESCRIBING_FILE
    ]

    with pytest.raises(ConstraintError, match="sk_practice_address"):
        warehouse.truncate(tables.ADDRESSES)

    # A copy of the table definition has no child tables, simulating a tool that bypasses foreign keys.
    warehouse.truncate(replace(tables.ADDRESSES))
    with pytest.raises(ConstraintError, match="sk_practice_address"):
        deliver({})


@pytest.mark.parametrize("deliver", ["load"], indirect=True)
def test_address_update_does_not_restore_superseded_facts(warehouse, deliver, tmp_path):
    write_files(
        tmp_path / "landing",
        {
            ADDRESS_FILE: make_address_lines("A"),
            FIRST_PRESCRIBING_FILE: make_prescribing_lines(A=1),
        },
    )
    deliver({FIRST_PRESCRIBING_FILE: make_prescribing_lines(A=2)})
    (tmp_path / "landing" / "1").rename(tmp_path / "archive")
    deliver({ADDRESS_FILE: make_address_lines("A", "Clinic")})
    assert read_stored_facts(warehouse) == [("A", 2, "Clinic")] and pending(
        warehouse
    ) == [FIRST_PRESCRIBING_FILE]


def test_staging_preserves_delivery_and_raw_text_of_malformed_row(warehouse, tmp_path):
    malformed_record = make_prescription_line("A", "free", name='"Two\nlines"')
    write_files(
        tmp_path / "in",
        {ADDRESS_FILE: make_address_lines("A", '"Up\r\nstairs"'), "notes.txt": ["x"]},
    )
    write_files(
        tmp_path / "in" / "monday",
        {FIRST_PRESCRIBING_FILE: ["header", malformed_record]},
    )
    staging.import_folder(warehouse, str(tmp_path / "in"))
    assert collect_sorted_rows(
        warehouse.read(tables.IMPORTED_ROWS), "practice_name"
    ) == [("Up\nstairs",)]
    malformed_df = warehouse.read(tables.UNREADABLE_ROWS)
    columns = ["right(delivery, 6)", "line_count", "reason", "line_text"]
    assert collect_sorted_rows(malformed_df, *columns) == [
        ("monday", 2, "value", malformed_record)
    ]
