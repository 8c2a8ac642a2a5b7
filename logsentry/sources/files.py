"""Helpers for small files and directories on any Hadoop-compatible file system."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._folder = self._hadoop.Path(path)
        self._system = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._folder)

    def uri(self) -> str:
        """Return the fully qualified URI, resolved against the cluster's default file system."""
        return self._system.makeQualified(self._folder).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop.FileUtil.stat2Paths(self._system.listStatus(self._folder))
        if len(paths) == 0:
            return []
        # Fetch the whole listing as "{path,path}" in one Py4J call instead of several per entry.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        prefix = f"{paths[0].getParent().toString()}/"
        return sorted(f",{listing[1:-1]}".split(f",{prefix}")[1:])

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._system.getContentSummary(self._folder).getLength()

    def stamp(self) -> list[tuple[int, int]]:
        """Return a fingerprint of modification times and sizes, for a path with few files."""
        statuses = self._system.listStatus(self._folder) if self.exists() else []
        return sorted(
            (status.getModificationTime(), status.getLen()) for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._hadoop.Path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> Callable[[], object]:
        """Create a new file atomically and return a rollback callback that deletes it."""
        temp_path = self._hadoop.Path(self._folder, f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._hadoop.Path(self._folder, name)
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"could not publish {name} in {self.path}")
        return lambda: self._system.delete(target_path, False)


class TemporaryFolder(Folder):
    """A new, randomly named directory that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/logsentry-{uuid4().hex}")
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def discard(self) -> None:
        """Delete the temporary directory and its contents."""
        self._system.cancelDeleteOnExit(self._folder)
        self._system.delete(self._folder, True)
