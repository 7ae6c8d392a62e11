"""Incrementally load monthly files: substances and addresses first, then prescriptions.

Files may arrive late, be redelivered with corrections, or share a month with other files. Each file
overwrites only its own rows. Loading an address file reloads that month's prescription files.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial

from quayside.plans.budget import FileResult, FileResultsCallback
from quayside.plans.deliveries import (
    list_csv_files,
    record_deliveries,
    filter_existing_folders,
)
from quayside.plans.parallel import run_concurrently
from quayside.plans.queue import Dependency, FileQueue
from quayside.plans.runlog import RunLog
from quayside.plans.scratch import scratch_scope
from quayside.prescriptions import tables
from quayside.prescriptions.addresses import store_addresses
from quayside.prescriptions.facts import check_referential_integrity, store_facts
from quayside.prescriptions.kinds import (
    ADDRESSES,
    PRESCRIPTIONS,
    SUBSTANCES,
    FileKind,
    MonthlyFile,
)
from quayside.prescriptions.sources import MonthlyCsvSource, MonthlyFileSource
from quayside.prescriptions.substances import store_substances
from quayside.sources.lines import LandingFolder, MultiFolderFiles, FileVersion
from quayside.sources.warehouse import Warehouse

# Files are committed in batches of this size, so an interrupted run repeats only its last batch.
FILES_PER_COMMIT = 24

WRITERS_BY_KIND = {
    SUBSTANCES: store_substances,
    ADDRESSES: store_addresses,
    PRESCRIPTIONS: store_facts,
}


def load_landing_folder(
    warehouse: Warehouse, landing_path: str, today: date | None = None
) -> dict[str, FileResult]:
    """Load pending monthly CSV files from a folder and check referential integrity of all facts.

    Each subfolder is a delivery, and their names must sort chronologically. A file in a subfolder
    is a new version of the file with that name. Top-level files are reread only if requeued.
    """
    spark = warehouse.spark
    warehouse.create(*tables.ALL)
    in_place_files, delivered_files = list_csv_files(spark, landing_path)
    folders = filter_existing_folders(
        spark, record_deliveries(warehouse, tables.DELIVERIES, delivered_files)
    )
    folders |= {FileVersion(name): folder for name, folder in in_place_files}
    source = MonthlyCsvSource(
        spark, MultiFolderFiles(folders, partial(LandingFolder, spark))
    )
    return load_pending(warehouse, source, today=today, check_all=True)


def load_pending(
    warehouse: Warehouse,
    source: MonthlyFileSource,
    *,
    today: date | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
    wait_for_addresses: bool = True,
    check_all: bool = False,
    log_idle: bool = True,
    before_stamp: FileResultsCallback | None = None,
    after_stamp: FileResultsCallback | None = None,
) -> dict[str, FileResult]:
    """Load pending files in one logged run and return the result of each file's latest attempt.

    If a version exceeds its reject budget, the file stays pending and the previous version remains
    active. With `wait_for_addresses`, a prescription file is deferred until its month has
    addresses. The run ends with a referential integrity check of the affected months, or of all
    facts if `check_all` is set.

    The small dimension files are loaded all at once, and prescription files in batches.
    `before_stamp` is called after each prescription batch is written, and may raise to leave the
    batch pending. `after_stamp` is called after every batch is committed to the manifest.
    """
    queue, files = register_files(warehouse, source, wait_for_addresses)
    if not (log_idle or queue.due()):
        return {}
    writers = {**WRITERS_BY_KIND, PRESCRIPTIONS: partial(store_facts, today=today)}

    def get_due_files(kind: FileKind) -> list[MonthlyFile]:
        due_files = (
            files[version]
            for version in queue.due()
            if files[version].file_kind == kind.name
        )
        return sorted(due_files, key=lambda file: file.key)

    def load_batch(
        kind: FileKind, batch: Sequence[MonthlyFile]
    ) -> dict[FileVersion, FileResult]:
        if not batch:
            return {}
        with scratch_scope(), source.screened(kind, batch) as rows:
            results = writers[kind](warehouse, rows, batch)
        return {
            file.version: result for file, result in zip(batch, results, strict=True)
        }

    all_results: dict[FileVersion, FileResult] = {}
    with RunLog(warehouse, tables.LOG).run("load_prescriptions") as run:
        while get_due_files(SUBSTANCES) or get_due_files(ADDRESSES):
            tasks = (
                partial(load_batch, kind, get_due_files(kind))
                for kind in (SUBSTANCES, ADDRESSES)
            )
            substance_results, address_results = run_concurrently(
                warehouse.spark, *tasks
            )
            queue.commit(
                run, substance_results | address_results, after_stamp=after_stamp
            )
            all_results |= substance_results | address_results
        while results := load_batch(
            PRESCRIPTIONS, get_due_files(PRESCRIPTIONS)[:files_per_commit]
        ):
            queue.commit(run, results, before_stamp, after_stamp)
            all_results |= results
        check_referential_integrity(
            warehouse,
            None if check_all else {files[v].file_period for v in all_results},
        )
    return {version.file_name: all_results[version] for version in sorted(all_results)}


def register_files(
    warehouse: Warehouse, source: MonthlyFileSource, wait_for_addresses: bool = True
) -> tuple[FileQueue, dict[FileVersion, MonthlyFile]]:
    """Register landed files in the manifest.

    Each new file is permanently assigned the next part number for its kind and month.
    Returns the queue and the landed files with their part numbers.
    """
    dependency = Dependency(
        PRESCRIPTIONS.name, ADDRESSES.name, "file_period", wait_for_addresses
    )
    queue = FileQueue(warehouse, tables.MANIFEST, [dependency])
    part_numbers, max_part = {}, Counter()
    for name, entry in queue.entries.items():
        if entry["part_no"]:
            key = entry["file_kind"], entry["file_period"]
            part_numbers[name], max_part[key] = entry["part_no"], max(
                max_part[key], entry["part_no"]
            )

    files = {}
    for file in sorted(source.landed, key=lambda file: (len(file.file_name), file)):
        if file.file_name not in part_numbers:
            max_part[file.file_kind, file.file_period] += 1
            part_numbers[file.file_name] = max_part[file.file_kind, file.file_period]
        files[file.version] = file._replace(part_no=part_numbers[file.file_name])

    shared_fields = tables.MANIFEST.columns.keys() & MonthlyFile._fields
    queue.register(
        files,
        ({name: getattr(f, name) for name in shared_fields} for f in files.values()),
    )
    return queue, files
