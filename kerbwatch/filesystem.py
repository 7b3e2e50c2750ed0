"""Directory operations on Spark's configured file system (local, HDFS or object store)."""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path in a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._here = self._hadoop_path(self.path)
        self._files = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        stream = self._files.open(self._here)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a file at this path by writing and renaming a temporary file.

        Raises:
            FileExistsError: The path already exists.
        """
        temp_path = self._hadoop_path(self._here.getParent(), f"_pending-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._here) or not self._files.rename(
            temp_path, self._here
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.path)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}")) or []


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on :meth:`discard` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/kerbwatch-scratch-{uuid4().hex}")
        self._files.mkdirs(self._here)
        self._files.deleteOnExit(self._here)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._here)
        self._files.delete(self._here, True)


class ManagedFolders:
    """Tracks the table folders written by this run. No other folders are ever deleted."""

    def __init__(self):
        self._parts_in_use: dict[Location, set[str]] = {}
        self._released: set[str] = set()

    def record(self, folder: Location, parts: Collection[str]) -> None:
        """Register a folder created by this run and the names of its parts."""
        self._parts_in_use[folder] = set(parts)

    def release(self, paths: Collection[str]) -> None:
        """Mark part paths as no longer referenced by their table."""
        self._released.update(paths)

    def remove_released(self) -> None:
        """Delete released parts written by this run, and tracked folders with no parts left."""
        for folder, parts in list(self._parts_in_use.items()):
            for part in [
                name for name in parts if f"{folder.path}/{name}" in self._released
            ]:
                folder._files.delete(folder.child(part)._here, True)
                parts.remove(part)
            if not parts:
                folder._files.delete(folder._here, True)
                del self._parts_in_use[folder]
        self._released.clear()
