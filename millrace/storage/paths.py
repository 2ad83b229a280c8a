"""Path utilities for any filesystem Spark is configured to use."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    files: int
    size: int


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, which Spark's readers and writers also use."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{child}")

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self.spark, self.location.rpartition("/")[0])

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> "SharedPath":
        """Return the fully qualified path, including scheme and authority."""
        fs, path = self._resolve()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def _matches(self, pattern: str) -> Sequence:
        escaped_location = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.location)
        fs, path = SharedPath(self.spark, f"{escaped_location}/{pattern}")._resolve()
        return fs.globStatus(path) or []

    def glob(self, pattern: str = "*") -> list["SharedPath"]:
        """Return the matching paths under this directory, sorted by name, or an empty list if it does not exist."""
        statuses = self._matches(pattern)
        return [
            SharedPath(self.spark, statuses[i].getPath().toString())
            for i in range(len(statuses))
        ]

    def last(self, pattern: str) -> "SharedPath | None":
        """Return the last glob match, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return (
            SharedPath(self.spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def usage(self) -> StorageUsage:
        """Return the directory's recursive file count and total size in bytes."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def touch(self) -> None:
        """Write an empty marker file."""
        fs, path = self._resolve()
        fs.create(path).close()

    def make_temporary(self, *, folder: bool) -> None:
        """Create a directory or marker file that is deleted on application exit. The path must not already exist."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.location)
        if folder:
            self.make_folder()
        else:
            self.touch()
        fs.deleteOnExit(fs.makeQualified(path))

    def remove_temporary(self) -> None:
        """Delete this path now if this application created it with `make_temporary`; otherwise do nothing."""
        fs, path = self._resolve()
        if fs.cancelDeleteOnExit(fs.makeQualified(path)):
            fs.delete(path, True)

    def rename(self, target: "SharedPath") -> None:
        fs, path = self._resolve()
        destination = target._resolve()[1]
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")
