"""Fault injection: crash a load just before its manifest update to verify recovery on restart."""

from collections.abc import Callable
from contextlib import suppress

from quayside.plans.budget import FileResult, FileResultsCallback, get_passed_files


class PlannedStop(Exception):
    """Raised to abort a load during a recovery drill."""


def run_with_simulated_crash(load: Callable[..., object]) -> None:
    """Run `load` file by file, crashing after a file's rows are written but before it commits."""

    def crash_after_write(results: list[FileResult]) -> None:
        if any(result.rows_imported for result in results):
            raise PlannedStop("recovery drill")

    with suppress(PlannedStop):
        load(files_per_commit=1, before_stamp=crash_after_write)


def make_crash_once_hook() -> FileResultsCallback:
    """Return a hook that crashes only the first time it receives a successfully loaded file."""
    has_crashed = False

    def crash_once(results: list[FileResult]) -> None:
        nonlocal has_crashed
        if get_passed_files(results) and not has_crashed:
            has_crashed = True
            raise PlannedStop("recovery drill")

    return crash_once
