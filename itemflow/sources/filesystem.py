"""File and folder operations on any file system that Spark is configured for."""

import posixpath

from pyarrow import fs
from pyspark.sql import SparkSession


class FileSystem:
    """A thin wrapper around the Hadoop file system calls needed to publish an output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._hadoop = self._path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the names in a folder in sorted order, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._hadoop.listStatus(self._path(folder))
        # Fetch the listing as one string, because a Py4J call per entry is slow for tables with many batches.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            entry[:-1] for entry in listing.split(f"{self.qualified(folder)}/")[1:]
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def make_folder(self, folder: str) -> None:
        """Create the folder and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder, raising `FileExistsError` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def open_executor_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified folder to an Arrow file system and path, for use on an executor."""
    scheme, location = folder.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), location
    authority, _, path = location.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{root.rstrip('/')}/{path}"
