"""Replay stored tables as streams to backfill streaming jobs."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession

from faretally.sources.folders import has_success_marker, publishing
from faretally.sources.tables import SCHEMAS, read_table, table_path

# Below this row count, the overhead of another file per batch outweighs the added parallelism.
_MIN_FILE_ROWS = 50_000


def replay_table(
    spark: SparkSession, data_dir: str, name: str, folder: str, batches: int = 3
) -> DataFrame:
    """Stream a standard table as is, with its declared schema, in about ``batches`` micro-batches.

    Spark builds micro-batches from whole files. A table with enough files is read in place;
    otherwise it is copied once into smaller files under the consuming job's ``folder``. Either way,
    repeated calls return the same stream, so the job can resume from its checkpoint.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    copy_path = posixpath.join(folder, "input", name)
    if has_success_marker(spark, copy_path):
        if spark.read.schema(df.schema).parquet(copy_path).count() != df.count():
            raise ValueError(
                f"{path} has changed since its replay began; take a new folder"
            )
        path = copy_path
    elif len(df.inputFiles()) < batches:
        batch_size = max(1, math.ceil(df.count() / batches))
        num_tasks = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(batch_size / _MIN_FILE_ROWS),
        )
        with publishing(spark, copy_path) as staging_path:
            df.write.option(
                "maxRecordsPerFile", math.ceil(batch_size / num_tasks)
            ).parquet(staging_path)
        path = copy_path
    files = spark.read.schema(df.schema).parquet(path).inputFiles()
    return stream_table(spark, path, name, math.ceil(len(files) / batches))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using a standard table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max(1, files_per_batch)).parquet(folder)
