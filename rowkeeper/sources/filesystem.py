"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, as Python workers cannot use Hadoop's."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class FileSystem:
    """Wraps the Hadoop file system for `location`, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_tail(self, path: str, length: int) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            stream.seek(self._fs.getFileStatus(self._path(path)).getLen() - length)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not rename {source} to {destination}")

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a folder. Use only for folders created by the calling job."""
        self._fs.delete(self._path(path), True)
