"""File system operations missing from the DataFrame API. They use Hadoop's API, so any Spark path works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob. Unlike `names`, this stays fast on large directories."""
        file_system, path = (self / pattern)._hadoop()
        return len(file_system.globStatus(path) or ())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same way in every session."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def make_folder(self) -> None:
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`. Raises FileExistsError if the target exists."""
        file_system, path = self._hadoop()
        if target.exists():
            raise FileExistsError(target.path)
        if not file_system.rename(path, target._hadoop()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        file_system, path = self._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. Raises FileExistsError if it already exists."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/_{name}.{uuid.uuid4().hex}")
        file_system, path = temp_file._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        file_system, path = self._hadoop()
        file_system.createNewFile(path)

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of path that the library deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / unique_name(prefix)).path)
        self.make_folder()

    def remove(self) -> None:
        file_system, path = self._hadoop()
        file_system.delete(path, True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()


def unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"
