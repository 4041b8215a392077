"""Ingest text files into a landing table of lines, read by the named queries and the merges."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, lit, localtimestamp, struct

from faretally.operators.joins import join_lookup
from faretally.operators.ordering import (
    RANGE_ID_COLUMN,
    ROW_NUMBER_COLUMN,
    with_row_numbers,
)
from faretally.sources.folders import list_names
from faretally.sources.lines import Paths, is_line_table, read_lines
from faretally.sources.scratch import materialize
from faretally.sources.sinks import write_table

# Each run adds one partition, so its lines are committed atomically.
_PARTITION = "landing="


def run_landing(
    spark: SparkSession, text: Paths, table: str, fleet_id: int | None = None
) -> None:
    """Append text files to a line table, skipping files that were already ingested.

    New lines get sequential ids after the highest ``line_id``, ordered by path and position in the
    file, without shuffling the lines. Their ``arrived_at`` is the time of this run, in UTC.
    """
    if not is_line_table(table):
        raise ValueError(
            f"the path of a table of lines must end in .parquet, got {table}"
        )
    partitions = [
        name for name in list_names(spark, table) if not name.startswith((".", "_"))
    ]
    if not all(name.startswith(_PARTITION) for name in partitions):
        raise ValueError(f"{table} holds files that were not landed by this job")

    lines, last_id = read_lines(spark, text), 0
    if partitions:
        lines_by_file = read_lines(spark, table).groupBy("file_name")
        ingested_files = materialize(
            lines_by_file.agg(F.max("line_id").alias("last_id"))
        )
        last_id = ingested_files.agg(F.max("last_id")).first()[0]
        lines = join_lookup(lines, ingested_files, ["file_name"], "anti")
    ordering_columns = {
        RANGE_ID_COLUMN: struct("line_id.file", "line_id.block"),
        ROW_NUMBER_COLUMN: col("line_id.row"),
    }
    new_lines = materialize(
        lines.withColumns(ordering_columns).drop("line_id", "arrived_at")
    )
    if new_lines.isEmpty():
        return
    numbered_lines = with_row_numbers(new_lines).select(
        (col("pos") + last_id).alias("line_id"),
        "file_name",
        convert_timezone(None, lit("UTC"), localtimestamp()).alias("arrived_at"),
        "line",
        lit(fleet_id).cast("bigint").alias("fleet_id"),
    )
    write_table(numbered_lines, posixpath.join(table, f"{_PARTITION}{last_id + 1}"))
