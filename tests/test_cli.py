"""End-to-end tests for the command-line interface."""

import re
from dataclasses import replace

import pytest

from quayside.cli import main
from quayside.prescriptions.tables import SUBSTANCES
from tests import awkward
from tests.landed import make_monthly_files
from tests.support import write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command against the test warehouse, check its exit code and return its stdout."""

    def run_command(*args, code=0):
        assert main([*args, "--warehouse", str(tmp_path / "warehouse")]) == code
        return capsys.readouterr().out

    return run_command


def test_lists_and_runs_jobs(spark, built_tables, tmp_path, capsys):
    main(["jobs"])
    assert "report_top_agents" in capsys.readouterr().out
    output_path = str(tmp_path / "top")
    main(
        [
            "run",
            "report_top_agents",
            str(built_tables["awkward"]),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 10


def test_generated_database_supports_reports_and_sql_queries(run, tmp_path):
    write_files(tmp_path, {"good.csv": awkward.COUNTRIES, "bad.csv": ["cut"]})
    run("generate-sales", "small")
    run("import-countries", str(tmp_path / "good.csv"))
    run("import-countries", str(tmp_path / "bad.csv"), code=1)
    assert "Country " in run("sales-report", "worst-countries")
    assert "350000" in run("sql", "SELECT count(*) FROM quayside_sales.sales")


def test_file_over_reject_budget_fails_load_and_appears_in_manifest_and_log(
    run, tmp_path
):
    file_name = "T201812ADDR BNFT.csv"
    lines = make_monthly_files(201812, [])[file_name] + ["cut"] * 11
    landing_dir = write_files(tmp_path / "in", {file_name: lines})
    assert "11 rejected, over its budget" in run(
        "load", "prescriptions", landing_dir, code=1
    )
    assert "ERROR" in run("log", "prescriptions")
    assert "skipped" in run("files", "prescriptions", "--skip", "file_period = 201812")
    assert "pending" in run("files", "prescriptions", "--requeue")
    run("reset", "prescriptions")
    assert file_name not in run("files", "prescriptions")


def test_verify_fails_after_parent_table_is_truncated_externally(
    run, warehouse, tmp_path
):
    run(
        "load",
        "prescriptions",
        write_files(tmp_path / "in", make_monthly_files(201812, ["1"])),
    )
    assert "false" not in run("verify")
    warehouse.truncate(replace(SUBSTANCES))
    assert re.search(r"sk_chem_sub .*false", run("verify", code=1))
    run("reset", "prescriptions")
    run("verify")


def test_maintenance_commands_work_on_new_warehouse(run, tmp_path):
    run(
        "stage-prescriptions",
        write_files(tmp_path / "in", make_monthly_files(201812, ["1"])),
    )
    assert list(tmp_path.glob("warehouse/*/imported_rows/*/file_kind=addresses"))
    assert "trips_moved" in run("relocate") and "logged_loads" in run("versions")
    run("rebucket-rides", "5")
    assert list(tmp_path.glob("warehouse/rides/trips/*-5-buckets"))
