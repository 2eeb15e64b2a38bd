"""Folder operations used by the stores, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._handle)

    def rename(self, target: Folder) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"Cannot rename {self.path} to {target.path}")


class UniqueFolder(Folder):
    """A newly created folder with a unique name. Only this folder type supports deletion."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._system.delete(self._handle, True)
