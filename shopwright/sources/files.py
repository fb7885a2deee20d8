"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def move_to(self, path: str) -> None:
        destination = StoragePath(self._spark, path)
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"Cannot move {self.uri} to {path}.")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        return self.publish(text.encode())

    def publish(self, content: bytes) -> bool:
        """Create this file atomically. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        published = not self.exists() and self._fs.rename(temp_path, self._path)
        if not published:
            self._fs.delete(temp_path, False)
        return published


class OwnedDirectory(StoragePath):
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


@contextmanager
def replacing(spark: SparkSession, target: str, name: str) -> Iterator[str]:
    """Yield a staging path that is moved to `target`/`name` if the block succeeds.

    A failed run leaves the previous output in place. Replaced outputs are archived under
    `target`/_earlier and must be cleaned up by their owner.
    """
    staging = OwnedDirectory(spark, target, "_staging")
    try:
        yield f"{staging.uri}/{name}"
        output = StoragePath(spark, f"{target}/{name}")
        if output.exists():
            output.move_to(
                f"{target}/_earlier/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )
        StoragePath(spark, f"{staging.uri}/{name}").move_to(output.uri)
    finally:
        staging.remove()
