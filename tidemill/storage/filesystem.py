"""Marker files, small JSON records and listings on any file system that Spark supports."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def subfolder(self, name: str) -> "Folder":
        """Return the subdirectory with the given name."""
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._resolve(""))

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with the given name exists."""
        return self._fs.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, which may span several levels."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def last_numbered_record(self) -> int:
        """Return the highest number among records 0.json, 1.json, ..., or -1 if there are none.

        Uses exponential search to avoid listing the directory.
        """
        last, step = -1, 1
        while self.exists(f"{last + step}.json"):
            last, step = last + step, 2 * step
        while step := step // 2:
            last += step * self.exists(f"{last + step}.json")
        return last

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_record(self, name: str) -> dict:
        """Read a JSON record written by `write_record`."""
        stream = self._fs.open(self._resolve(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_record(self, name: str, record: dict) -> None:
        """Write a new JSON record atomically. An existing record is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under `parent`, deleted on application exit at the latest.

    Only temporary directories support removal, so a run cannot delete data it did not create.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._resolve(""))

    def remove(self) -> None:
        """Delete the directory immediately. Repeated calls are no-ops."""
        if self._fs.cancelDeleteOnExit(self._resolve("")):
            self._fs.delete(self._resolve(""), True)
