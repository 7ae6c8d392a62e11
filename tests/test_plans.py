"""Tests for scratch storage and parallel execution."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from quayside.plans import scratch
from quayside.plans.parallel import repartition_if_small, run_concurrently
from tests.support import get_physical_plan


def test_staged_data_is_written_to_scratch_dir_and_removed_on_exit(spark, scratch_dir):
    (scratch_dir / "kept.txt").touch()
    with scratch.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert Path(urlparse(staged_df.inputFiles()[0]).path).is_relative_to(
            scratch_dir
        )
    assert [path.name for path in scratch_dir.iterdir()] == ["kept.txt"]


def test_scratch_scope_removes_all_tables_except_those_returned(spark, scratch_dir):
    @scratch.tidy
    def materialize_self_union():
        (df,) = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        return scratch.materialize(df.union(df)).select("id")

    with scratch.scratch_scope():
        assert materialize_self_union().count() == 6
        assert len(list(scratch_dir.iterdir())) == 1
    assert not list(scratch_dir.iterdir())


def test_scratch_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        scratch.ScratchFolder(spark, str(tmp_path))


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        repartition_if_small(spark.range(1000), "id")
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12), "id")
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_results = []
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_results.append(spark.range(4).count()),
        )
    assert completed_results == [4]
