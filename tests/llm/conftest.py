"""Corpus table fixtures shared by the job tests."""

import os
from pathlib import Path

import pytest

from quayside.llm.corpus import SCHEMAS
from tests.support import RawTables


@pytest.fixture(scope="session")
def sample_dir():
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return RawTables(spark, sample_dir, SCHEMAS, may_use_arrow=True)
