"""Small-file I/O and directory listing on any Hadoop file system configured for Spark."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory whose contents are accessed by relative path."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}".rstrip("/")

    def holds(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._hadoop_path(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def versions(self) -> list[int]:
        """Return the version numbers of the ``version=<n>`` subdirectories, latest first."""
        names = self.matching("version=[0-9]*")
        return sorted((int(name.partition("=")[2]) for name in names), reverse=True)

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise OSError(f"Could not create {self.path(new_name)}.")

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))
