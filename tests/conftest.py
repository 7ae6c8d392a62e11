"""Shared pytest fixtures for the Spark session and raw test datasets."""

import os
from pathlib import Path

import pytest

from quayside import Warehouse, build_session
from quayside.operators.joins import BROADCAST_SETTING
from quayside.plans.scratch import get_shared_folder
from tests import awkward
from tests.support import RawTables, settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="raw tables for the job tests: 'awkward', 'empty' or a folder under TEST_DATA_DIR",
    )
    parser.addoption(
        "--conf", action="append", help="a further Spark setting, as name=value"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        sample_datasets = (
            ["sf0.01"]
            if metafunc.definition.get_closest_marker("also_on_sample")
            else []
        )
        datasets = metafunc.config.getoption("tables", None) or [
            "awkward",
            *sample_datasets,
        ]
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(pytestconfig):
    # Use a time zone with daylight saving to catch wall-clock times being treated as instants.
    session = build_session(
        "quayside-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Denver",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            **dict(
                setting.split("=", 1)
                for setting in pytestconfig.getoption("conf", None) or []
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built_tables(spark, tmp_path_factory):
    """Write the generated raw tables and return their directories, keyed by dataset name."""
    return {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_raw_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def tables(request, spark, built_tables):
    data_dir = built_tables.get(request.param) or Path(
        os.environ["TEST_DATA_DIR"], request.param
    )
    return RawTables(spark, data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch_dir(spark, tmp_path_factory):
    """Provide an empty shared scratch directory isolated to the current test."""
    get_shared_folder(spark)
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            yield checkpoint_dir


@pytest.fixture
def at_scale(spark):
    """Disable broadcast joins and partition coalescing so small inputs execute like large ones."""
    large_input_conf = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield
