"""Read text files as DataFrames of numbered lines, the input format for every file load."""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.sql import exprs
from quayside.functions.text import percent_decode
from quayside.operators.joins import lookup_join
from quayside.plans.scratch import materialize
from quayside.sources.files import Folder
from quayside.sources.tables import create_empty_df, create_literal_df

LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# Strips the carriage return of a CRLF ending. Slicing bytes avoids counting characters.
LINE_CONTENT_EXPR = r"""IF(endswith(line_text, '\r'),
    string(substring(binary(line_text), 1, octet_length(line_text) - 1)), line_text)"""

# A landed line's id is its file id followed by a 12-digit line number.
IDS_PER_FILE = 10**12

# Version number for files that are corrected by overwriting in place and so have only one version.
IN_PLACE_VERSION = 0


class FileVersion(NamedTuple):
    """A complete version of a file. Delivered versions are numbered from 1."""

    file_name: str
    version_no: int = IN_PLACE_VERSION


def is_data_line(header: bool) -> str:
    """Return a SQL predicate that excludes blank lines and, if `header` is set, the header."""
    not_blank = r"line_text NOT IN ('', '\r')"
    return f"(line_no <> 1 AND {not_blank})" if header else not_blank


class LineSource(Protocol):
    """A source of input files for a load."""

    def landed(self, file_names: Collection[str] | None = None) -> list[str]:
        """Return the sorted names of available files, optionally restricted to `file_names`."""

    def read(self, file_ids: Mapping[str, int]) -> DataFrame:
        """Read the lines of the given files. `line_id` is stable across reads."""

    def versions(self, file_names: Collection[str] | None = None) -> list[FileVersion]:
        """Return all versions of the `landed` files."""
        return [FileVersion(name) for name in self.landed(file_names)]

    def at(self, versions: Collection[FileVersion]) -> "LineSource":
        """Return a source pinned to the given file versions instead of the latest."""
        return self

    def file(self, name: str) -> DataFrame:
        """Read the lines of a single file."""
        return self.read({name: 0})

    def all_files(self) -> DataFrame:
        """Read the lines of all available files."""
        return self.read(
            {name: file_id for file_id, name in enumerate(self.landed(), 1)}
        )


class LineTable(LineSource):
    """A line source backed by a DataFrame with the `LINE_COLUMNS` schema."""

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines

    def _only(self, file_names: Collection[str]) -> DataFrame:
        return self._lines.filter(col("file_name").isin(list(file_names)))

    def landed(self, file_names: Collection[str] | None = None) -> list[str]:
        lines = self._lines if file_names is None else self._only(file_names)
        return sorted(
            row.file_name for row in lines.select("file_name").distinct().collect()
        )

    def read(self, file_ids: Mapping[str, int]) -> DataFrame:
        return self._only(file_ids)

    def all_files(self) -> DataFrame:
        return self._lines


class LandingFolder(LineSource):
    """A directory of UTF-8 text files with LF or CRLF line endings.

    A large file may also arrive as a directory of the same name, split on line boundaries into part
    files whose names sort in file order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def landed(self, file_names: Collection[str] | None = None) -> list[str]:
        available_names = self._folder.names()
        return (
            available_names
            if file_names is None
            else sorted(set(available_names) & set(file_names))
        )

    def read(self, file_ids: Mapping[str, int]) -> DataFrame:
        """Read and number lines without shuffling or copying them, for any number of input splits.

        Within a split, monotonically increasing ids follow line order. A first pass counts the
        lines per split, and the file's cumulative counts convert those ids into line numbers.
        """
        if not file_ids:
            return create_empty_df(self._spark, LINE_COLUMNS)
        paths = [_escape_glob(f"{self._folder.path}/{name}") for name in file_ids]
        raw_lines = self._scan(paths)
        splits = materialize(self._splits(raw_lines, file_ids))
        file_changed_error = "raise_error('the lines of ' || part || ' changed while they were being read')"
        line_no_expr = f"IF(scan_id >= first_id AND scan_id <= last_id, scan_id + shift, {file_changed_error})"
        return lookup_join(raw_lines, splits, ["part", "split_start"]).selectExpr(
            f"file_id * {IDS_PER_FILE} + {line_no_expr} AS line_id",
            "file_name",
            f"{line_no_expr} AS line_no",
            "line_text",
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        """Scan the files' lines with partitioning that is deterministic across reads.

        Spark plans splits using the config of the session that opened the files. An isolated
        session keeps them independent of later config changes and cluster scaling.
        """
        isolated_session = self._spark.newSession()
        pinned_conf = {
            "spark.sql.files.minPartitionNum": str(
                isolated_session.sparkContext.defaultParallelism
            )
        }
        for key, value in (
            pinned_conf | self._spark.conf.getAll
        ).items() - isolated_session.conf.getAll.items():
            isolated_session.conf.set(key, value)
        lines = isolated_session.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS scan_id",
            "value AS line_text",
        )
        return create_empty_df(self._spark, dict(lines.dtypes)).union(lines)

    def _splits(self, raw_lines: DataFrame, file_ids: Mapping[str, int]) -> DataFrame:
        path_depth = len(re.split("/+", self._folder.absolute_path()))
        file_name_expr = percent_decode(f"split(part, '/+')[{path_depth}]")
        cumulative_line_count = (
            "sum(lines) OVER (PARTITION BY file_name ORDER BY part, split_start)"
        )
        splits = (
            raw_lines.groupBy("part", "split_start")
            .agg(*exprs("max(scan_id) AS last_id", "count(*) AS lines"))
            .selectExpr(
                "*", "last_id - lines + 1 AS first_id", f"{file_name_expr} AS file_name"
            )
            .selectExpr("*", f"{cumulative_line_count} - last_id AS shift")
        )
        schema = {"file_name": "string", "file_id": "bigint"}
        return lookup_join(
            splits,
            create_literal_df(self._spark, schema, file_ids.items()),
            ["file_name"],
        )


class MultiFolderFiles(LineSource):
    """File versions stored across `folders`. `opened` returns the `LineSource` for a folder."""

    def __init__(
        self, folders: Mapping[FileVersion, str], opened: Callable[[str], LineSource]
    ) -> None:
        self._folders = folders
        self._opened = opened

    def landed(self, file_names: Collection[str] | None = None) -> list[str]:
        return list(dict(self.versions(file_names)))

    def versions(self, file_names: Collection[str] | None = None) -> list[FileVersion]:
        return sorted(
            version
            for version in self._folders
            if file_names is None or version.file_name in file_names
        )

    def at(self, versions: Collection[FileVersion]) -> LineSource:
        return MultiFolderFiles(
            {version: self._folders[version] for version in versions}, self._opened
        )

    def read(self, file_ids: Mapping[str, int]) -> DataFrame:
        file_ids_by_folder = defaultdict(dict)
        for name, latest_version in dict(self.versions(file_ids)).items():
            file_ids_by_folder[self._folders[FileVersion(name, latest_version)]][
                name
            ] = file_ids[name]
        return reduce(
            DataFrame.union,
            (
                self._opened(folder).read(ids)
                for folder, ids in file_ids_by_folder.items()
            ),
        )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
