"""File system utilities that use Spark's Hadoop client to resolve the file system from each path."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Join path segments onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every machine and client."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths the caller created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a metadata-only digest that changes when a file at or under ``path`` is added, removed or rewritten."""
    if not exists(spark, path):
        return "absent"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return files_df.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


@dataclass(frozen=True)
class Journal:
    """A small JSON value versioned as a log of numbered files, so updates need no atomic rename or overwrite."""

    spark: SparkSession
    folder: str

    def latest(self) -> Any:
        """Return the latest fully written value, or ``None`` if there is none."""
        for name in reversed(self._names()):
            try:
                return json.loads(read_bytes(self.spark, join_path(self.folder, name)))
            except json.JSONDecodeError:
                continue
        return None

    def add(self, value: dict[str, Any] | list[Any]) -> str:
        """Append ``value`` as the latest entry and return its file path."""
        next_version = (
            max((int(name.removesuffix(".json")) for name in self._names()), default=0)
            + 1
        )
        path = join_path(self.folder, f"{next_version:012}.json")
        fs, hadoop_path = _get_fs_and_path(self.spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        return path

    def _names(self) -> list[str]:
        return [
            name
            for name in list_entries(self.spark, self.folder)
            if name.endswith(".json")
        ]
