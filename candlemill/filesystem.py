"""Helpers for folders and small control files on any file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names and patterns are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(root).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or ()

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        return len(self._matches(pattern)) > 0

    def is_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file."""
        return any(status.isFile() for status in self._matches(name))

    def write_text_if_absent(self, name: str, text: str) -> bool:
        """Write a file atomically unless it already exists. Return whether it was written."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique temporary subfolder path and delete the subfolder on exit."""
        temp_path = self._path(f"scratch-{uuid.uuid4().hex}")
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)
