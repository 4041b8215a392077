"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path. PySpark has no API for this."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, posixpath.join(path, _SUCCESS_MARKER))


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    )


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists. Results are never overwritten."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def create_marker(spark: SparkSession, path: str, exist_ok: bool = False) -> None:
    """Create an empty marker file. Unlike a rename, this is atomic on every storage backend."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.createNewFile(hadoop_path) and not exist_ok:
        raise FileExistsError(f"{path} already exists")


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file starts with the given bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return all(stream.read() == byte for byte in prefix)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder to write into, and rename it to ``path`` on success.

    A failed write leaves nothing at ``path``, and only the staging folder is deleted. The success
    marker is created after the rename, because object stores rename folders one file at a time.
    """
    raise_if_exists(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f".draft-{name}-{uuid.uuid4().hex}")
    file_system, staging_hadoop_path = resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        file_system.delete(staging_hadoop_path.suffix(f"/{_SUCCESS_MARKER}"), False)
        raise_if_exists(spark, path)
        if not file_system.rename(
            staging_hadoop_path, resolve_hadoop_path(spark, path)[1]
        ):
            raise OSError(f"could not rename {staging_path} to {path}")
    except Exception:
        file_system.delete(staging_hadoop_path, True)
        raise
    create_marker(spark, posixpath.join(path, _SUCCESS_MARKER))
