"""Tests for incremental loads into the prescription warehouse."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from quayside.plans.manifest import Manifest
from quayside.prescriptions import addresses, discovery, facts, kinds, reports, tables
from quayside.prescriptions.load import load_landing_folder
from tests.awkward import make_address_line, make_download_link
from tests.landed import make_monthly_files
from tests.support import create_df, collect_sorted_rows, write_files


def test_backfill_and_reload_preserve_surrogate_keys_and_latest_name(
    warehouse, tmp_path
):
    def read_stored_facts():
        columns = [
            "row_period",
            "act_cost",
            "sk_chem_sub",
            "chemical_name",
            "sk_practice_address",
        ]
        return collect_sorted_rows(facts.read_facts(warehouse), *columns)

    landing_dir = write_files(
        tmp_path / "in", make_monthly_files(201812, ["1", "1", "x"], "New name")
    )
    assert (
        load_landing_folder(warehouse, landing_dir)[
            "T201812PDPI BNFT.csv"
        ].rows_rejected
        == 1
    )
    assert read_stored_facts() == [(201812, 1, 2, "New name", 1)] * 2
    rejects_df = warehouse.read(tables.REJECTED_ROWS[kinds.PRESCRIPTIONS])
    assert collect_sorted_rows(rejects_df, "reason", "line_text LIKE '%,x,%'") == [
        ("value", True)
    ]
    assert load_landing_folder(warehouse, landing_dir) == {}

    write_files(tmp_path / "in", make_monthly_files(201812, ["3"], "Never read"))
    write_files(tmp_path / "in", make_monthly_files(201811, ["2"], "Old name"))
    Manifest(warehouse, tables.MANIFEST).requeue("file_kind <> 'substances'")
    assert len(load_landing_folder(warehouse, landing_dir)) == 5
    assert read_stored_facts() == [
        (201811, 2, 2, "New name", 2),
        (201812, 3, 2, "New name", 1),
    ]


def test_requeued_address_file_reloads_facts_for_same_month(warehouse, tmp_path):
    address_file = "T201812ADDR BNFT.csv"
    files = make_monthly_files(201812, ["1", "2"])
    landing_dir = write_files(
        tmp_path / "in", {**files, address_file: [make_address_line("B2")]}
    )
    load_landing_folder(warehouse, landing_dir)
    assert warehouse.read(tables.FACTS).isEmpty()

    write_files(tmp_path / "in", files)
    Manifest(warehouse, tables.MANIFEST).requeue(f"file_name = '{address_file}'")
    assert list(load_landing_folder(warehouse, landing_dir)) == [
        address_file,
        "T201812PDPI BNFT.csv",
    ]
    assert collect_sorted_rows(warehouse.read(tables.FACTS), "act_cost") == [(1,), (2,)]


def test_run_log_counts_every_row_by_outcome(warehouse, tmp_path):
    def fact_line(sha="Q1", practice="A1", period=201812):
        return f"{sha},P1,{practice},0101,Tab,2,1,1,3,{period}"

    def address_line(practice="A1", postcode="AB1 2CD", period=201812):
        return f"{period},{practice},Surgery,,,,,{postcode}"

    # Synthetic data; each invalid row has exactly one defect.
    files = {
        "T201812CHEM SUBS.csv": [
            "header",
            "0101,Section",
            ",No code",
            "0102,",
            "0103,",
            "cut",
        ],
        "T201812ADDR BNFT.csv": [
            *(
                address_line(),
                address_line(),
                address_line(),
                address_line(""),
                address_line("B2", "N/A"),
            ),
            *(address_line(period=201811), address_line("TOO LONG")),
        ],
        "T201812PDPI BNFT.csv": [
            *(
                "header",
                fact_line(),
                fact_line(),
                fact_line(""),
                fact_line(period=201811),
                fact_line("LONG"),
                fact_line("LONG"),
            ),
            *[fact_line(practice="B2")] * 3,
        ],
    }
    load_landing_folder(warehouse, write_files(tmp_path / "in", files))
    counts_by_file = defaultdict(dict)
    for entry in warehouse.read(tables.LOG.details).collect():
        counts_by_file[entry.file_name][entry.log_message.split()[-1]] = entry.row_count
    assert [counts_by_file[name] for name in files] == [
        dict(imported=1, rejected=1, missing_key=1, missing_name=2),
        dict(
            imported=1,
            rejected=1,
            missing_key=1,
            other_period=1,
            bad_postcode=1,
            superseded=2,
        ),
        dict(imported=2, rejected=2, missing_key=1, other_period=1, no_address=3),
    ]
    assert warehouse.read(tables.REJECTED_ROWS[kinds.PRESCRIPTIONS]).count() == 2


def test_relinking_rewrites_only_changed_partitions(warehouse, tmp_path):
    november_files = make_monthly_files(201811, ["1"])
    del november_files["T201811CHEM%20SUBS.CSV"]
    for files in (november_files, make_monthly_files(201812, ["2"])):
        load_landing_folder(warehouse, write_files(tmp_path / "in", files))
    december_partition_files = warehouse.read(tables.FACTS, [201812]).inputFiles()

    substance_mappings = collect_sorted_rows(
        facts.relink_substances(warehouse), "old_chem_sub", "new_chem_sub"
    )
    assert substance_mappings == [
        ("*NO_DATA*", "0101010A0"),
        ("0101010A0", "0101010A0"),
    ]
    assert collect_sorted_rows(
        facts.read_facts(warehouse), "act_cost", "sk_chem_sub"
    ) == [(1, 2), (2, 2)]
    assert (
        warehouse.read(tables.FACTS, [201812]).inputFiles() == december_partition_files
    )
    assert (
        facts.relink_substances(warehouse)
        .filter("old_chem_sub <> new_chem_sub")
        .isEmpty()
    )


def test_address_reload_preserves_surrogate_keys_and_rejects_invalid_postcodes(
    spark, warehouse
):
    def load_addresses(postcodes):
        common_fields = {"row_id": 1, "file_period": 201812, "row_period": 201812}
        rows = [
            {
                **common_fields,
                "practice": practice,
                "postcode_full": postcodes[practice],
            }
            for practice in postcodes
        ]
        validated_df = kinds.ADDRESSES.screen(
            create_df(spark, "practice_addresses", rows)
        )
        addresses.store_addresses(
            warehouse, validated_df, [kinds.ADDRESSES.staged_file(201812)]
        )

    load_addresses({"B": "B1 1", "C": "C1 1"})
    load_addresses({"B": "B1 1"})
    load_addresses({"A": "A1 1", "B": "N/A", "C": "C2 2"})
    stored_addresses = collect_sorted_rows(
        warehouse.read(tables.ADDRESSES), "practice", "sk_practice_address", "postcode"
    )
    assert stored_addresses == [("A", 3, "A1"), ("C", 2, "C2")]
    rejects_df = warehouse.read(tables.REJECTED_ROWS[kinds.ADDRESSES])
    assert collect_sorted_rows(rejects_df, "practice", "reason") == [
        ("B", "bad_postcode")
    ]


def test_manifest_refresh_preserves_timestamps_and_replaces_dead_urls(spark, warehouse):
    timestamp = datetime(2019, 1, 1)
    existing_entries = [
        ("T201801A.csv", "http://old.example/", timestamp),
        ("T201802A.csv", "http://datagov.ic.example/", None),
    ]
    schema = "file_name string, site_url string, loaded_timestamp timestamp_ntz"
    warehouse.append(tables.MANIFEST, create_df(spark, schema, existing_entries))
    html = "".join(
        make_download_link(f"http://new.example/{name}.csv")
        for name in ("T201801A", "T201802A", "x")
    )
    pages_df = create_df(spark, "portal_pages", [(1, "page", timestamp, html)])

    discovery.refresh_manifest(warehouse, pages_df)
    discovery.refresh_manifest(warehouse, pages_df)
    manifest_df = warehouse.read(tables.MANIFEST)
    assert collect_sorted_rows(
        manifest_df, "file_name", "site_url", "loaded_timestamp"
    ) == [
        existing_entries[0],
        ("T201802A.csv", "http://new.example/", None),
    ]
    assert collect_sorted_rows(warehouse.read(tables.REJECTED_LINKS), "href") == [
        ("http://new.example/x.csv",)
    ]


def test_price_comparison_is_exact_beyond_double_precision(spark):
    n = 2**31 - 1
    cents_and_quantities = {
        "cheap": (1, n),
        "median": (n, n - 1),
        "just below": (n + 1, n),
        "just twice": (2 * n, n - 1),
        "over twice": (2 * (n - 1), n - 2),
    }
    common_fields = {"file_period": 201812, "row_period": 201812, "bnf_code": "X"}
    rows = [
        {
            **common_fields,
            "practice": practice,
            "act_cost": Decimal(cents) / 100,
            "quantity": quantity,
        }
        for practice, (cents, quantity) in cents_and_quantities.items()
    ]
    outliers_df = reports.price_outliers(create_df(spark, "prescriptions", rows))
    assert collect_sorted_rows(outliers_df, "practice") == [("over twice",)]
