"""File system helpers for any storage that Spark can write to."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._storage.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._storage.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._storage.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._storage.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, or 0 if it does not exist."""
        return (
            self._storage.getContentSummary(self._path).getLength()
            if self._storage.exists(self._path)
            else 0
        )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._storage.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._storage.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._storage.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry into ``target``. Raise OSError if the destination exists or the rename fails."""
        if target.has(new_name) or not self._storage.rename(
            self._entry(name), target._entry(new_name)
        ):
            raise OSError(
                f"Could not move {self.uri}/{name} to {target.uri}/{new_name}."
            )

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")
