"""Directory operations on the Hadoop file system that Spark resolves for a path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._location).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this directory. Fails if the file already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """List the names of the immediate children. Empty if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def numbered(self, partition_col: str) -> list[int]:
        """Return the integer values of the ``partition_col=N`` subdirectories in ascending order."""
        prefix = f"{partition_col}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two directories are the same or one contains the other."""
        self_path = self.path.rstrip("/") + "/"
        other_path = other.path.rstrip("/") + "/"
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def move_to(self, target: "Folder") -> None:
        """Rename the directory. Raises OSError instead of overwriting an existing target."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        child = self.session_child(prefix)
        try:
            yield child
        finally:
            child.remove()

    def session_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = OwnFolder(self, prefix)
        self._files.deleteOnExit(child._location)
        return child


class OwnFolder(Folder):
    """A uniquely named directory created by this run. Only these directories support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)
