"""File system helpers for any storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def signature(self) -> str:
        """Return a fingerprint of the file names, sizes and modification times under this path."""
        if not self.exists():
            return f"{self.path}:missing"
        if not self.is_folder():
            status = self._system.getFileStatus(self._path)
            return f"{self.path}:{status.getLen()}:{status.getModificationTime()}"
        files = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
        return f"{self.path}:{files.agg(checksum).first()[0]}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Another writer created {target.path} first.")

    def remove(self) -> None:
        self._system.delete(self._path, True)
