"""Persist intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from faretally.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Subfolder of the shared folder that holds this process's scratch data.
_PROCESS_FOLDER_NAME = f"faretally-{uuid.uuid4().hex}"

# Tracked by path because Spark writes all of an application's checkpoints to its own folder.
_process_checkpoints: list[str] = []

# Paths created by this thread in its innermost ``scratch_scope``.
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="faretally-", ignore_cleanup_errors=True)


def _get_shared_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _require_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, and set it as Spark's checkpoint directory if unset.

    If none is configured, local mode falls back to a temporary folder. On a cluster this raises
    instead, because executors cannot read each other's local files.
    """
    sc = spark.sparkContext
    shared_folder = _get_shared_folder(spark)
    if not shared_folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_folder = _get_local_temp_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder)
    return _get_shared_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in shared storage."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    path = posixpath.join(_require_shared_folder(spark), _PROCESS_FOLDER_NAME, name)
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and checkpoints created in the block on exit, even on failure.

    Paths created earlier or by other threads are kept. The block must store its result elsewhere.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            _delete_path(spark, path)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders and checkpoints created by this module in this process.

    DataFrames that depend on them become unreadable.
    """
    while _process_checkpoints:
        _delete_path(spark, _process_checkpoints.pop())
    if shared_folder := _get_shared_folder(spark):
        _delete_path(spark, posixpath.join(shared_folder, _PROCESS_FOLDER_NAME))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    _require_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _process_checkpoints.append(path)
    _scoped_paths.get([]).append(path)
    return checkpointed_df


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Suited to large results that are read repeatedly."""
    return _materialize_as_parquet(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete on exit, for long-running jobs that cannot defer cleanup."""
    path = new_scratch_path(df.sparkSession, "table")
    try:
        yield _materialize_as_parquet(df, path)
    finally:
        _delete_path(df.sparkSession, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors until the block exits. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _materialize_as_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
