"""File utilities for markers, reports and model weights on the cluster's shared storage."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.location = self._hadoop_path(self.path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        if not self.file_system.exists(self.location):
            return []
        # Join the paths in the JVM so the number of Py4J calls does not grow with the listing.
        statuses = self.file_system.listStatus(self.location)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._hadoop_path(self.location, name))

    def read(self, name: str) -> bytes:
        stream = self.file_system.open(self._hadoop_path(self.location, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        target_path = self._hadoop_path(self.location, name)
        temp_path = self._hadoop_path(self.location, f"_draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class Journal:
    """An append-only log of numbered JSON files in a folder. The highest-numbered entry is the latest."""

    _ENTRY = re.compile(r"(-?\d+)\.json")

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def numbers(self) -> list[int]:
        matches = map(self._ENTRY.fullmatch, self._folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def next_number(self) -> int:
        """Return the highest entry number plus one, assuming other writers leave no gaps.

        The folder is listed only when the cached entry number is stale, so a stream that adds an entry per
        batch does not slow down as the journal grows.
        """
        latest = self._last_seen
        if (
            not latest
            or self._folder.has(_entry_name(latest + 1))
            or not self._folder.has(_entry_name(latest))
        ):
            latest = self._last_seen = max(self.numbers(), default=0)
        return latest + 1

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read(_entry_name(number)))

    def latest(self) -> dict[str, Any] | None:
        latest_number = self.next_number() - 1
        return self.read(latest_number) if latest_number else None

    def add(self, entry: dict[str, Any], number: int | None = None) -> int:
        entry_number = self.next_number() if number is None else number
        self._folder.create(
            _entry_name(entry_number), json.dumps(entry, indent=1).encode()
        )
        self._last_seen = entry_number if number is None else 0
        return entry_number


def _entry_name(number: int) -> str:
    return f"{number:08d}.json"
