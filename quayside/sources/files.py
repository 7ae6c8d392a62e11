"""Directory operations using the Hadoop FileSystem API, supporting any path Spark can read."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system available to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the relative path `name` exists in this directory."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file at the relative path `name`, which must not already exist."""
        self._file_system.create(self._entry(name), False).close()

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move an entry to `target` on the same file system, creating `target` if needed."""
        target.create()
        if not self._file_system.rename(
            self._entry(name), target._entry(new_name or name)
        ):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")
