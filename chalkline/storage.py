"""Basic file operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from chalkline.errors import OutputError


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, skipping hidden and marker files; empty if the path is missing."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a new file in this directory by renaming a temporary file."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OutputError(
                f"could not create {target.uri}; is another run writing there?"
            )
