"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path, child._text = self._path.suffix(f"/{name}"), f"{self}/{name}"
        return child

    def path_to(self, child_path: str) -> str:
        """Return `child_path` relative to this directory."""
        return str(Location(self._spark, child_path)).removeprefix(f"{self}/")

    def uri(self) -> str:
        """Return the percent-encoded URI, for libraries other than Spark."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def set_modified_at(self, epoch_ms: int) -> None:
        self._system.setTimes(self._path, epoch_ms, -1)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self}/") for status in statuses
        )

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def has_folders(self) -> bool:
        return any(
            status.isDirectory() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> "Location":
        self._system.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a file atomically by writing `content` to a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.{uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist."""
        if not self._system.exists(parent_dir := target._path.getParent()):
            self._system.mkdirs(parent_dir)
        if target.exists() or not self._system.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"Could not move {self} to {target}")

    def delete(self) -> None:
        """Delete recursively. Use only on paths created by the running job."""
        self._system.delete(self._path, True)


class ScratchDirectory(Location):
    """A uniquely named temporary directory that is deleted when the process exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self.delete()
        self._system.cancelDeleteOnExit(self._path)
