"""Quayside: PySpark jobs that turn messy open-data files into warehouse tables and reports."""

from quayside.session import build_session
from quayside.sources.lines import LandingFolder, LineTable
from quayside.sources.tables import ForeignKey, Table
from quayside.sources.warehouse import Warehouse

__all__ = [
    "ForeignKey",
    "LandingFolder",
    "LineTable",
    "Table",
    "Warehouse",
    "build_session",
]
