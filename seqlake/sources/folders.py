"""Basic file operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, resolved like any other Spark path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._location, name))

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total bytes for this path, including hidden files."""
        summary = self._system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def size(self) -> int:
        return self.files_and_bytes()[1]

    def make(self) -> Folder:
        self._system.mkdirs(self._location)
        return self

    def make_temporary(self, name: str) -> Folder:
        """Create a subfolder that is deleted on application exit. Raise if it already exists."""
        folder = self.child(name)
        if folder.exists():
            raise FileExistsError(folder.path)
        self._system.deleteOnExit(folder.make()._location)
        return folder

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raise if it already exists."""
        target = self._new_path(self._location, name)
        if self._system.exists(target):
            raise FileExistsError(target.toString())
        temp_path = self._new_path(self._location, f".{uuid.uuid4().hex}.part")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, target)

    def move_to(self, target: Folder) -> None:
        self._rename(self._location, target._location)

    def _rename(self, source, target) -> None:
        if not self._system.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )
