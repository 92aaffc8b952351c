"""Hadoop file system operations that Spark's reader and writer APIs do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("*?[]{}")


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        if _GLOB_CHARACTERS.intersection(location):
            raise ValueError(
                f"Spark would read {location} as a pattern and miss its files"
            )
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.unfinished"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.rename(temp_path, path)
        except FileExistsError:
            self.remove(temp_path)
            raise

    def rename(self, source: str, target: str) -> None:
        """Rename a file without overwriting an existing target."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths created by this process."""
        self._hadoop.delete(self._path(path), True)
