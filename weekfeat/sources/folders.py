"""Directory listing and small marker file utilities for any file system supported by Spark."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_of(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path_of(self.path))

    def is_file(self) -> bool:
        return self._files.isFile(self._path_of(self.path))

    def mounted_uri(self) -> str | None:
        """Return the ``file:`` URI, or None if the path is a glob or is not a locally accessible directory."""
        if (
            self._files.getUri().getScheme() != "file"
            or set(self.path) & set("{}[]*?\\")
            or not self.exists()
        ):
            return None
        return (
            "file:"
            + self._files.makeQualified(self._path_of(self.path)).toUri().getRawPath()
        )

    def modified_millis(self) -> int:
        """Return the modification time of the file or directory in epoch milliseconds."""
        return self._files.getFileStatus(self._path_of(self.path)).getModificationTime()

    def ensure(self) -> str:
        """Create the directory if it does not exist and return its path."""
        if not self.exists():
            self._files.mkdirs(self._path_of(self.path))
        return self.path

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._matching(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path_of(f"{self.path}/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists, without listing the directory."""
        return self._files.exists(self._path_of(f"{self.path}/{name}"))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. An existing destination is never overwritten."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(
            self._path_of(f"{self.path}/{name}"),
            self._path_of(f"{self.path}/{new_name}"),
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _matching(self, pattern: str) -> Sequence[Any]:
        """Return the ``FileStatus`` of each glob match. Hadoop sorts the results by name."""
        return self._files.globStatus(self._path_of(f"{self.path}/{pattern}")) or []
