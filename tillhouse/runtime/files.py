"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark splits scans by byte size, and rows that repeat a hot key compress to almost nothing.
# Capping the rows per file and row group keeps such data splittable across many tasks.
MAX_ROWS_PER_FILE = 4_000_000
SPLITTABLE_PARQUET_OPTIONS = {
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    "parquet.block.row.count.limit": 250_000,
}

# HDFS rejects a rename onto an existing file. Other file systems allow it, so renames are also
# serialized across the threads of one application.
_RENAME_LOCK = threading.Lock()


def generate_unique_name(prefix: str) -> str:
    """Return a file, folder or view name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class Folder:
    """A folder on shared storage. All names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in sorted order."""
        return [self._name_of(status) for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return self._name_of(matches[len(matches) - 1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False, changing nothing, if it already exists."""
        temp_path = self._at(f"{name}.{generate_unique_name('draft')}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            written = not self.exists(name) and self._fs.rename(
                temp_path, self._at(name)
            )
        if not written:
            self._fs.delete(temp_path, False)
            if not self.exists(name):
                raise OSError(f"could not write {self / name}")
        return written

    @contextmanager
    def new_subfolder(self, prefix: str, keep: bool = True) -> Iterator[str]:
        """Yield a unique subfolder name, deleting the folder on failure or if ``keep`` is false."""
        name = generate_unique_name(prefix)
        should_keep = False
        try:
            yield name
            should_keep = keep
        finally:
            if not should_keep:
                self._fs.delete(self._at(name), True)

    def new_temporary_subfolder(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its path."""
        name = generate_unique_name(prefix)
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return self / name

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
