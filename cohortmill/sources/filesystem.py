"""Hadoop FileSystem helpers that work with any file system Spark is configured to use."""

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It cannot be partially written, so it can safely signal that a step completed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Write a new directory with ``write_fn`` and publish it at ``path``.

    An existing directory is replaced only after the write completes, so a failed write loses no data. The previous
    version is retained indefinitely in a sibling ``_superseded`` directory.
    """
    if not exists(spark, path):
        write_fn(path)
        return
    parent, _, name = path.rpartition("/")
    version_name = f"{name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/_pending/{version_name}"
    write_fn(staging_path)
    _move(spark, path, f"{parent}/_superseded/{version_name}")
    _move(spark, staging_path, path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a path. For a directory, this is when its listing last changed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_signature(spark: SparkSession, path: str) -> str:
    """Return the path, size, file count and modification time of a file or directory as a single line."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()} {summary.getLength()} {summary.getFileCount()} {status.getModificationTime()}"


def digest(lines: Iterable[str]) -> str:
    """Return a short, filename-safe hash of the given signatures or names."""
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()[:16]
