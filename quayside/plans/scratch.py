"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, Row, SparkSession

from quayside.sources.files import Folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups let the next step split a scratch file evenly, regardless of row width.
SMALL_ROW_GROUPS = {
    "parquet.block.row.count.limit": "250000",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "4",
}


class ScratchFolder(Folder):
    """A temporary folder created by this run. Only scratch folders support deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def discard_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


class Scope:
    """Tracks the scratch folders created in one `scratch_scope` block."""

    def __init__(self, outer: "Scope | None") -> None:
        self._outer = outer
        self.folders: list[ScratchFolder] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude the scratch tables that `df` scans from this scope's cleanup."""
        folder_names = {
            path.rpartition("/rows/")[0].rpartition("/")[2] for path in df.inputFiles()
        }
        retained = [
            folder
            for folder in self.folders
            if folder.path.rpartition("/")[2] in folder_names
        ]
        self.folders = [folder for folder in self.folders if folder not in retained]
        if self._outer:
            self._outer.folders += retained
        return df


class _ScopeHolder:
    """Holds the `innermost` scope. Pickles as an empty holder when it is sent to executors."""

    def __init__(self) -> None:
        self.innermost: ContextVar[Scope | None] = ContextVar(
            "scratch_scope", default=None
        )

    def __reduce__(self) -> tuple:
        return type(self), ()


_SCOPE_HOLDER = _ScopeHolder()


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the block's scratch folders on exit, except those retained with `Scope.keep`."""
    scope = Scope(_SCOPE_HOLDER.innermost.get())
    token = _SCOPE_HOLDER.innermost.set(scope)
    try:
        yield scope
    finally:
        _SCOPE_HOLDER.innermost.reset(token)
        for folder in scope.folders:
            folder.discard()


def tidy[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap `compute` to delete its scratch tables, except those backing its materialized result."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as scope:
            return scope.keep(compute(*args, **kwargs))

    return wrapper


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all nodes share"
            )
        folder = tempfile.mkdtemp(prefix="quayside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a folder on shared storage, deleted when its `scratch_scope` or the application ends."""
    folder = ScratchFolder(
        spark, f"{get_shared_folder(spark)}/quayside-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.discard_on_exit()
    if scope := _SCOPE_HOLDER.innermost.get():
        scope.folders.append(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Best for narrow rows read back in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, giving it a known size and column pruning."""
    return _write_and_read_back(create_scratch_folder(df.sparkSession, "table"), df)


def materialize_with_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, Row]:
    """Materialize `df` and return it with the SQL `aggregates` computed over all its rows."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.selectExpr(*aggregates).first()


@contextmanager
def staged(df: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block."""
    folder = create_scratch_folder(df.sparkSession, "stage")
    try:
        yield _write_and_read_back(folder, df, partition_by)
    finally:
        folder.discard()


def _write_and_read_back(
    folder: Folder, df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.options(**SMALL_ROW_GROUPS).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
