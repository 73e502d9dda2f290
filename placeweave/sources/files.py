"""File utilities built on the Hadoop FileSystem API, supporting both HDFS and object stores."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Append path segments to a directory or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a literal path or glob."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a literal path or glob."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def write_note(spark: SparkSession, location: str, metadata: dict[str, Any]) -> None:
    """Write output metadata to a JSON file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(json.dumps(metadata, sort_keys=True).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read metadata written by :func:`write_note`; return ``None`` if missing or truncated."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


class TemporaryOutputs:
    """Tracks the temporary directories a run creates, for cleanup after it succeeds."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: list[str] = []

    def claim(self, folder: str) -> str:
        """Register a directory for cleanup before writing it. Existing ones are never deleted."""
        if not exists(self._spark, folder):
            self._created.append(folder)
        return folder

    def remove(self) -> None:
        """Delete the directories that this run created."""
        while self._created:
            fs, path = _get_filesystem_and_path(self._spark, self._created.pop())
            fs.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
