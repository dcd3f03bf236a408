"""Hadoop file system operations that PySpark does not expose. Paths are resolved exactly as in Spark's readers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so it resolves identically on every executor."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> set[str]:
    """Return the entry names in a small directory, or an empty set if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return {entry.getPath().getName() for entry in entries}


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


class ScratchFolder:
    """A randomly named temporary directory, owned by its creator and removable only through this handle."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._spark = spark
        self._filesystem, self._target = _resolve_hadoop_path(spark, self.path)
        self._markers: list = []

    def mark(self, name: str) -> None:
        marker = self._target.suffix(f"/{name}")
        self._filesystem.createNewFile(marker)
        self._markers.append(marker)

    def hand_over(self, name: str, destination: str) -> None:
        """Move the subdirectory `name`, if it exists, into `destination` under a unique name."""
        source = self._target.suffix(f"/{name}")
        _, target = _resolve_hadoop_path(
            self._spark, f"{destination}/{uuid.uuid4().hex}"
        )
        make_folder(self._spark, destination)
        if self._filesystem.exists(source) and not self._filesystem.rename(
            source, target
        ):
            raise OSError(f"could not move {source} to {target}")

    def remove(self) -> None:
        """Delete the directory, marker files first, so a partially deleted directory never appears complete."""
        for hadoop_path in [*self._markers, self._target]:
            self._filesystem.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
