"""Read raw input as one row per line."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    when,
)

from faretally.sources.folders import list_names, file_starts_with
from faretally.sources.tables import LINE_SCHEMA

Paths = str | Sequence[str]

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one or more files or folders as ``line_id, file_name, arrived_at, line``.

    LF, CR and CRLF are line terminators. Headers and blank lines are kept, and compressed files
    are decompressed. Paths ending in ``.parquet`` are read as tables of previously ingested lines.

    Sorting by ``line_id`` gives the input order. For text files that is by path, then by position
    in the file, and the id is a struct because sequential numbering would require a second pass.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    is_table_flags = {is_line_table(path) for path in paths}
    if len(is_table_flags) != 1:
        raise ValueError(
            "give at least one path, and either text or .parquet paths, not both"
        )
    if is_table_flags.pop():
        return spark.read.schema(LINE_SCHEMA).parquet(*paths, recursiveFileLookup=True)
    line_id = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return _select_line_columns(
        spark.read.text(paths, recursiveFileLookup=True), line_id
    )


def read_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a job's output folder like ``read_lines``, preserving every line byte for byte.

    Spark treats U+FEFF at the start of a file as a byte order mark (BOM) and strips it. In a job's
    output it is part of a key, so it is restored.
    """
    lines = read_lines(spark, folder)
    bom_files = [
        name
        for name in list_names(spark, folder, "part-*")
        if file_starts_with(
            spark, posixpath.join(folder, name), _BYTE_ORDER_MARK.encode()
        )
    ]
    if not bom_files:
        return lines
    is_first = col("line_id") == F.min("line_id").over(Window.partitionBy("file_name"))
    needs_bom = is_first & substring_index("file_name", "/", -1).isin(bom_files)
    bom_prefix = when(needs_bom, _BYTE_ORDER_MARK).otherwise("")
    return lines.withColumn("line", concat(bom_prefix, "line"))


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Read a folder as a stream with the same columns as ``read_lines``.

    Spark cannot generate row ids in a stream, so lines from text files have a null ``line_id``.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if is_line_table(folder):
        return reader.schema(LINE_SCHEMA).parquet(folder, recursiveFileLookup=True)
    return _select_line_columns(
        reader.text(folder, recursiveFileLookup=True), lit(None).cast("bigint")
    )


def is_line_table(path: str) -> bool:
    """Return whether a path refers to a Parquet table of ingested lines rather than text."""
    return path.rstrip("/").endswith(".parquet")


def _select_line_columns(text_df: DataFrame, line_id: Column) -> DataFrame:
    return text_df.select(
        line_id.alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
        col("value").alias("line"),
    )
