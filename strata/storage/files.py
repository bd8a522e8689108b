"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from strata.session import new_work_folder


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path(root)
        self._system = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._system.makeQualified(root_path).toString()

    @classmethod
    @contextmanager
    def temporary_folder(cls, spark: SparkSession, label: str) -> Iterator[str]:
        """Create a temporary folder accessible to all executors, and delete it on exit."""
        fs = cls(spark, new_work_folder(spark, label))
        fs.make_folder(fs.root)
        try:
            yield fs.root
        finally:
            fs._system.delete(fs._path(fs.root), True)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def size_of(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        if not self.exists(folder):
            self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def set_aside(self, folder: str) -> None:
        """Archive the folder, if it exists, under ``_replaced``, which Spark's readers ignore."""
        if self.exists(folder):
            parent, _, name = folder.rpartition("/")
            self.move(folder, f"{parent}/_replaced/{uuid.uuid4().hex}/{name}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
