"""Schedule the file versions that a run loads next.

All of a file's load state is committed in one manifest write: its `loaded_timestamp`, loaded
version and attempt count, and the requeueing of dependent files. A restart before that write
repeats the same attempt, which the run log deduplicates.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from quayside.plans.budget import FileResult, FileResultsCallback
from quayside.plans.manifest import SKIPPED_TIMESTAMP
from quayside.plans.runlog import Attempt, Run, utc_now
from quayside.sources.lines import IN_PLACE_VERSION, FileVersion
from quayside.sources.tables import Table, create_literal_df
from quayside.sources.warehouse import Warehouse


class Dependency(NamedTuple):
    """A dependency of `child` files on the `parent` files with the same value in column `shared`.

    `child` and `parent` are `file_kind` values, and `shared` names another manifest column. Loading
    a parent requeues its children. If `wait` is true, they are blocked until a parent has loaded.
    """

    child: str
    parent: str
    shared: str
    wait: bool = True


class FileQueue:
    """An in-memory copy of the manifest for one run. `entries` maps each file name to its row."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        dependencies: Iterable[Dependency] = (),
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._dependencies = list(dependencies)
        self._landed: dict[str, list[int]] = defaultdict(list)
        self._failed: set[FileVersion] = set()
        self.entries = {
            row.file_name: row.asDict() for row in warehouse.read(table).collect()
        }

    def register(
        self, versions: Iterable[FileVersion], metadata: Iterable[Mapping] = ()
    ) -> None:
        """Register the available versions and upsert manifest entries from `metadata`.

        A file with an unattempted version is reset to pending, unless it is skipped.
        """
        original_entries = {name: dict(entry) for name, entry in self.entries.items()}
        for record in metadata:
            empty_entry = dict.fromkeys(self._table.columns)
            self.entries.setdefault(record["file_name"], empty_entry).update(record)
        for name, version_no in sorted(versions):
            if entry := self.entries.get(name):
                self._landed[name].append(version_no)
                if version_no > (entry["tried_version"] or IN_PLACE_VERSION):
                    _reset_loaded_timestamp(entry)
        if self.entries != original_entries:
            self._store()

    def due(self) -> list[FileVersion]:
        """Return the next version to load for each pending, unblocked file, sorted by name.

        New versions are attempted once each, in arrival order. After those, a requeued file reloads
        its loaded version. An in-place file may have been corrected, so it is attempted once per
        run. However, it can replace a missing delivered version only after a manual requeue,
        because it might otherwise revert that delivery.
        """
        blocked, next_versions = self._waiting(), []
        for name, version_nos in sorted(self._landed.items()):
            entry = self.entries[name]
            if entry["loaded_timestamp"] is None and name not in blocked:
                untried = [
                    n
                    for n in version_nos
                    if n > (entry["tried_version"] or IN_PLACE_VERSION)
                ]
                to_reload = [] if entry["in_step"] else [entry["loaded_version"]]
                in_place = [IN_PLACE_VERSION] if entry["in_step"] is None else []
                candidates = [
                    FileVersion(name, n)
                    for n in untried + to_reload + in_place
                    if n in version_nos
                ]
                next_versions += [
                    version for version in candidates[:1] if version not in self._failed
                ]
        return next_versions

    def commit(
        self,
        run: Run,
        results: Mapping[FileVersion, FileResult],
        before_stamp: FileResultsCallback | None = None,
        after_stamp: FileResultsCallback | None = None,
    ) -> None:
        """Log the results, then mark each file as loaded if its latest version succeeded.

        The hooks run before and after the manifest update, and may raise to abort the run.
        """
        run.log_files(
            {self._attempt(version): result for version, result in results.items()}
        )
        if before_stamp:
            before_stamp(list(results.values()))
        for version, result in results.items():
            name, version_no = version
            entry = self.entries[name]
            entry["attempts"] = self._attempt(version).attempt_no
            entry["tried_version"] = max(
                entry["tried_version"] or IN_PLACE_VERSION, version_no
            )
            if result.failed:
                self._failed.add(version)
            else:
                timestamp = utc_now() if version_no == self._landed[name][-1] else None
                entry.update(
                    loaded_timestamp=timestamp, loaded_version=version_no, in_step=True
                )
                self._requeue_children(entry)
        self._store()
        if after_stamp:
            after_stamp(list(results.values()))

    def _attempt(self, version: FileVersion) -> Attempt:
        return Attempt(*version, (self.entries[version.file_name]["attempts"] or 0) + 1)

    def _of_kind(self, kind: str) -> list[dict]:
        return [entry for entry in self.entries.values() if entry["file_kind"] == kind]

    def _waiting(self) -> set[str]:
        blocked = set()
        for child, parent, join_key, _ in (
            dep for dep in self._dependencies if dep.wait
        ):
            loaded_keys = {
                e[join_key]
                for e in self._of_kind(parent)
                if e["loaded_version"] is not None
            }
            blocked |= {
                e["file_name"]
                for e in self._of_kind(child)
                if e[join_key] not in loaded_keys
            }
        return blocked

    def _requeue_children(self, loaded_entry: dict) -> None:
        for child, parent, join_key, _ in self._dependencies:
            if loaded_entry["file_kind"] == parent:
                for entry in self._of_kind(child):
                    if entry[join_key] == loaded_entry[join_key]:
                        entry["in_step"] = None if entry["in_step"] is None else False
                        _reset_loaded_timestamp(entry)

    def _store(self) -> None:
        columns = self._table.columns
        rows = ([entry[name] for name in columns] for entry in self.entries.values())
        manifest_df = create_literal_df(self._warehouse.spark, columns, rows)
        self._warehouse.replace(self._table, manifest_df.coalesce(1))


def _reset_loaded_timestamp(entry: dict) -> None:
    if entry["loaded_timestamp"] != SKIPPED_TIMESTAMP:
        entry["loaded_timestamp"] = None
