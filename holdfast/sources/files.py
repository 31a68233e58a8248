"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("\\{}[]*?,")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


class FileSystem:
    """Wrapper around the Hadoop file system for `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in `directory` that match `pattern`."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def names_backwards(self, directory: str, pattern: str) -> Iterator[str]:
        """Iterate over matching names in descending order, fetching each name lazily."""
        matches = self._matches(directory, pattern)
        return (matches[i].getPath().getName() for i in reversed(range(len(matches))))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, content: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._path(f"{directory}/_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        target_path = self._path(f"{directory}/{name}")
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target_path):
            raise OSError(f"could not create {directory}/{name}")
        return False

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory path and delete the directory on exit."""
        temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def _matches(self, directory: str, pattern: str):
        return (
            self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}")) or []
        )
