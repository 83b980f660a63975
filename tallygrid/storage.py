"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

import os
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maximum time a build waits for concurrent writers to the same table.
WRITER_TIMEOUT_SECONDS = 5


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for file access from Python tasks."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(path)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_paths: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a text file. Fail if it already exists, unless ``overwrite`` is set."""
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def new_path(self, prefix: str) -> str:
        """Generate a unique path. Only paths generated here can be deleted with :meth:`discard`."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._own_paths.add(path)
        return path

    def discard(self, path: str) -> None:
        """Recursively delete a path that this instance generated with :meth:`new_path`."""
        if path not in self._own_paths:
            raise ValueError(f"{path} was not made by this run")
        self._fs.delete(self._path(path), True)
