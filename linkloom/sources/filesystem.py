"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system (local, HDFS or an object store) that contains `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether any file or folder matches the path, which may be a glob pattern."""
        return bool(self._fs.globStatus(self._path(path)))

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by renaming a temporary file. Fails if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path(path)) or not self._fs.rename(
            temp_path, self._path(path)
        ):
            raise FileExistsError(path)

    def move(self, path: str, target: str) -> None:
        """Move a folder to `target`, which must not already exist."""
        if not self._fs.rename(self._path(path), self._path(target)):
            raise OSError(f"cannot move {path} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Intended for paths created by the current run."""
        self._fs.delete(self._path(path), True)
