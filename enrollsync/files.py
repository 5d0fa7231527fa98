"""Read and write small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_hadoop(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def temporary_root(cls, spark: SparkSession) -> Location:
        """Return the temporary directory of the session's default file system."""
        return cls(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and authority of the resolved file system."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        status = self._system.getFileStatus(self._path)
        return None if status.isDirectory() else status.getLen()

    def total_size(self) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def has_child(self, name: str) -> bool:
        return self._system.exists(self._to_hadoop(self._path, name))

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Write a new JSON file atomically. The file must not already exist.

        Where a rename overwrites its target, as on object stores, two concurrent writers can both succeed.
        """
        temp_path = self._to_hadoop(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.path} was written by another job")

    def discard_on_exit(self) -> None:
        """Mark a temporary directory that this application just created for deletion on exit."""
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory now if it was marked by :meth:`discard_on_exit`; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)


class Journal:
    """An append-only log of sequentially numbered JSON files, where the latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)

    def newest(self) -> tuple[int, dict[str, Any]]:
        """Return the version and content of the latest entry, or ``(0, {})`` if the journal is empty."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low, self._entry(low).read_json() if low else {}

    def backwards(self) -> Iterator[dict[str, Any]]:
        """Lazily read the entries from newest to oldest."""
        return (
            self._entry(version).read_json()
            for version in range(self.newest()[0], 0, -1)
        )

    def add(self, previous_version: int, entry: dict[str, Any]) -> None:
        """Commit the entry as version ``previous_version + 1``. Fails if another writer already committed it."""
        self._entry(previous_version + 1).publish_json(entry)

    def _has(self, version: int) -> bool:
        return self._folder.has_child(self._name(version))

    def _entry(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder.path}/{self._name(version)}")

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
