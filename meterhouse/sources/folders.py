"""Folder and small-file operations on any Hadoop-compatible file system."""

import hashlib
import json
import uuid

from pyspark.sql import SparkSession

from meterhouse.errors import WarehouseError


class Folder:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        filesystem, path = self._hadoop()
        return filesystem.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        filesystem, path = self._hadoop()
        return filesystem.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        filesystem, path = self._hadoop()
        filesystem.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        filesystem, path = self._hadoop()
        if not filesystem.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid two Py4J calls per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            filesystem.listStatus(path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def fingerprint(self) -> str:
        """Return a short hash that changes when files in this folder are added, removed or rewritten."""
        filesystem, path = self._hadoop()
        summary = filesystem.getContentSummary(path)
        status = filesystem.getFileStatus(path)
        metadata = (
            self.uri(),
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        )
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def read_note(self, name: str) -> dict:
        """Read and parse a small JSON file in this folder."""
        filesystem, path = (self / name)._hadoop()
        stream = filesystem.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Write a small JSON file to this folder."""
        self.write_file(name, json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically write a small file to this folder."""
        filesystem, temp_path = (self / f".{uuid.uuid4().hex}")._hadoop()
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not filesystem.rename(temp_path, (self / name)._hadoop()[1]):
            raise WarehouseError(f"could not write {self.path}/{name}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A new, uniquely named folder deleted on application exit. Only temporary folders are ever deleted."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/meterhouse-{uuid.uuid4().hex}")
        filesystem, path = self._hadoop()
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a subfolder, created empty if missing, to a permanent `target` that must not exist yet."""
        (self / name).create()
        filesystem, path = target._hadoop()
        filesystem.mkdirs(path.getParent())
        if filesystem.exists(path) or not filesystem.rename(
            (self / name)._hadoop()[1], path
        ):
            raise WarehouseError(f"could not write {target.path}")

    def discard(self) -> None:
        """Delete the folder immediately."""
        filesystem, path = self._hadoop()
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)
