"""Directory listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def full_path(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._files.isFile(self._path)

    def names(self, subfolder: str = ".") -> Iterator[str]:
        """Yield the names of the directory's entries, in no particular order."""
        if self.exists(subfolder):
            for status in self._files.listStatus(self._child(subfolder)):
                yield status.getPath().getName()

    def modified(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        statuses = self._files.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_text(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()

    @contextmanager
    def temporary_file(self) -> Iterator[str]:
        """Create an empty file with a random name, yield the name, and delete the file on exit."""
        name = uuid4().hex
        self.write_text(name, "")
        try:
            yield name
        finally:
            self._files.delete(self._child(name), False)
