"""Metadata files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory identified by a Spark-compatible path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def contains(self, pattern: str) -> bool:
        """Return whether any direct child's name matches the glob pattern."""
        matches = self._system.globStatus(self._hadoop_path.suffix(f"/{pattern}"))
        return matches is not None and len(matches) > 0

    def stamp(self) -> str:
        """Return a token that changes when this path is replaced. Requires one status lookup."""
        status = self._system.getFileStatus(self._hadoop_path)
        return f"{self.path}:{status.getLen()}:{status.getModificationTime()}"

    def fingerprint(self) -> str:
        """Extend ``stamp`` to detect data added at any depth. Requires a recursive listing."""
        summary = self._system.getContentSummary(self._hadoop_path)
        return f"{self.stamp()}:{summary.getFileCount()}:{summary.getLength()}"

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, failing if it already exists."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"Another writer created {self.path} first")


class Journal:
    """A commit log of numbered JSON files, where the latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        filenames = [
            name
            for name in StoragePath(spark, folder).names()
            if name.endswith(".json")
        ]
        self.number = int(filenames[-1].removesuffix(".json")) if filenames else 0
        self.entry: dict[str, Any] = (
            json.loads(self._file(0).read_text()) if filenames else {}
        )

    def add(self, entry: dict[str, Any]) -> None:
        """Commit a new entry. Fail if another writer committed since this journal was opened."""
        self._file(1).create_text(json.dumps(entry, indent=1, sort_keys=True))
        self.number += 1
        self.entry = entry

    def _file(self, offset: int) -> StoragePath:
        return StoragePath(
            self._spark, f"{self._folder}/{self.number + offset:010d}.json"
        )
