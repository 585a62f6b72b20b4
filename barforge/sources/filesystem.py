"""Hadoop FileSystem helpers for directories and small text files on any storage Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, _PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, directory)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file or directory in bytes, or 0 if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return (
        filesystem.getContentSummary(path).getLength() if filesystem.exists(path) else 0
    )


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _get_filesystem_and_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (filesystem, path), (_, target_path) = _get_filesystem_and_path(
        spark, location
    ), _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(path, target_path):
        raise FileExistsError(target)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/work-{uuid.uuid4().hex}"
    filesystem, path = _get_filesystem_and_path(spark, temp_dir)
    filesystem.mkdirs(path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(path, True)
