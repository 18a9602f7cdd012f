"""Directory operations on any file system Spark supports: local, HDFS or an object store."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DataFile:
    name: str
    size: int


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing.

        Paths are fetched from the JVM as one string, so the number of Py4J calls stays constant
        even with years of date partitions.
        """
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._location)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def data_files(self) -> list[DataFile]:
        """List the Parquet files in this directory (non-recursively), sorted by name."""
        statuses = self._system.listStatus(self._location) if self.exists() else []
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return [
            DataFile(name, sizes[name])
            for name in sorted(sizes)
            if name.endswith(".parquet")
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._location).getLength()

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._system.open(file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str = "") -> None:
        stream = self._system.create((self / name)._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this directory to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def new_child(self, name: str) -> "OwnFolder":
        """Create a subdirectory, failing if it exists. Only these directories support deletion."""
        child = OwnFolder(self.spark, f"{self.path}/{name}")
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        return child


class OwnFolder(Folder):
    """A directory that the current run created and may therefore delete."""

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
