"""Jobs that convert between text files and tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, struct, when

from faretally.functions.columns import with_columns_once
from faretally.functions.text import split_fields
from faretally.operators.ordering import with_row_numbers, sorted_ranges
from faretally.operators.rows import filter_complete
from faretally.sources.delimited import Layout, parse_lines
from faretally.sources.lines import Paths, read_lines
from faretally.sources.scratch import materialize
from faretally.sources.sinks import write_delimited, write_lines, write_table
from faretally.sources.tables import SCHEMAS
from faretally.trips.feed import MEASURES, trip_day


def run_typed_import(
    spark: SparkSession, lines: Paths, output: str, layout: Layout, strict: bool = False
) -> DataFrame:
    """Parse delimited lines into a typed table.

    A single pass writes both partitions of the table: ``quarantined=false`` with the valid lines,
    and ``quarantined=true`` with the file, reason and text of the malformed ones.
    """
    is_malformed = isnotnull("reason")
    parsed = parse_lines(read_lines(spark, lines), layout, strict).select(
        "line_id",
        *layout.names,
        when(is_malformed, struct("file_name", "reason", "line")).alias("malformed"),
        is_malformed.alias("quarantined"),
    )
    written = write_table(parsed, output, partition_by=["quarantined"])
    return written.filter(~col("quarantined")).select("line_id", *layout.names)


def run_trip_export(
    spark: SparkSession,
    trips: str,
    output: str,
    folder: str = "trips",
    separator: str = ",",
) -> DataFrame:
    """Export each trip's day, distance and earnings as delimited text, and return the lines.

    Rows missing any of the three values are dropped.
    """
    trips_df = spark.read.schema(SCHEMAS["trips"]).parquet(trips)
    export_df = filter_complete(trips_df, ["dropoff_at", *MEASURES]).select(
        trip_day(), *MEASURES
    )
    path = posixpath.join(output, folder)
    write_delimited(export_df, path, separator)
    return read_lines(spark, path).select("line")


def run_line_sort(
    spark: SparkSession,
    lines: Paths,
    output: str,
    position: int = 1,
    separator: str = ",",
) -> DataFrame:
    """Sort lines by one field in byte order, writing files whose names follow the sort order.

    Lines missing that field are dropped. Ties are broken by input order, which also lets a hot key
    span many files. Returns each line's ``pos``, ``line_id`` and ``key``.
    """
    sort_key = get(split_fields("line", separator, position + 1), position)
    keyed_lines = with_columns_once(
        read_lines(spark, lines).select("line_id", "line"), {"key": sort_key}
    )
    sorted_lines = sorted_ranges(
        keyed_lines.filter(isnotnull("key")), ["key", "line_id"]
    )
    write_lines(sorted_lines, output)
    return with_row_numbers(materialize(sorted_lines.drop("line")))
