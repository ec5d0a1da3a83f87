"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> datetime:
        millis = self._system.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def write(self, content: bytes = b"") -> None:
        """Create this file, raising an error if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self._path} to {target._path}")


class NewFolder(SharedPath):
    """A directory with a unique random name. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        self.location = f"{parent}/{self.name}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._system.delete(self._path, True)
