"""Tests for how the file queue selects the next version to load."""

from quayside.plans.manifest import Manifest, define_manifest_table
from quayside.plans.queue import FileQueue
from quayside.sources.lines import IN_PLACE_VERSION, FileVersion

MANIFEST = define_manifest_table("shop", "files", {"file_name": "string"})
OUT_OF_SYNC = {"tried_version": 2, "in_step": False}


def due(warehouse, landed_versions, **load_state):
    queue = FileQueue(warehouse, MANIFEST)
    queue.register(
        [FileVersion("a.csv", n) for n in landed_versions],
        [{"file_name": "a.csv", **load_state}],
    )
    return [version_no for _, version_no in queue.due()]


def test_requeued_file_reloads_stored_version(warehouse):
    assert due(warehouse, [IN_PLACE_VERSION, 1, 2], tried_version=2) == [
        IN_PLACE_VERSION
    ]
    assert due(
        warehouse,
        [IN_PLACE_VERSION, 1, 2],
        loaded_version=IN_PLACE_VERSION,
        **OUT_OF_SYNC
    ) == [IN_PLACE_VERSION]
    assert due(
        warehouse, [IN_PLACE_VERSION, 1, 2], loaded_version=1, **OUT_OF_SYNC
    ) == [1]


def test_missing_correction_requires_newer_version_or_manual_requeue(warehouse):
    assert due(warehouse, [IN_PLACE_VERSION, 1], loaded_version=2, **OUT_OF_SYNC) == []
    assert due(warehouse, [IN_PLACE_VERSION, 1, 3]) == [3]
    Manifest(warehouse, MANIFEST).requeue("true")
    assert due(warehouse, [IN_PLACE_VERSION, 1]) == [IN_PLACE_VERSION]
