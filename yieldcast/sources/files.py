"""Small-file utilities for any file system Spark supports: HDFS, object storage or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` if the path is not a file."""
        if not self._system.isFile(self._path):
            return None
        return self._system.getFileStatus(self._path).getLen()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when any nested file is added, removed or replaced."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest = "bit_xor(xxhash64(path, length, modificationTime))"
        n_files, digest = (
            reader.load(self.path).selectExpr("count(*)", digest).collect()[0]
        )
        return f"{self.path}: {n_files} files, digest {digest}"

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target_file = self / name
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target_file.exists() or not self._system.rename(
            temp_file._path, target_file._path
        ):
            raise FileExistsError(
                f"another writer has already created {target_file.path}"
            )
