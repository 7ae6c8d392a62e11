"""Parallelism helpers for repartitioning small inputs and running independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql import exprs

# Below this size per core, a Parquet table has too few row groups to use every core.
_BYTES_PER_CORE = 8 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which uses file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the SparkContext that `df` belongs to."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores for costly row work. Don't shuffle a large one."""
    if estimate_size_bytes(df) >= get_parallelism(df) * _BYTES_PER_CORE:
        return df
    return df.repartition(get_parallelism(df), *exprs(*keys))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. Wait for all before raising."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
