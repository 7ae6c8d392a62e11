"""Registry of built-in jobs. Each takes a session and a raw data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.cabs import queries as cabs
from quayside.prescriptions import queries as prescriptions
from quayside.quality import queries as quality
from quayside.rides import queries as rides
from quayside.sales import queries as sales
from quayside.streaming import queries as streaming
from quayside.zones import queries as zones

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (cabs, zones, rides, prescriptions, sales, quality, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
