"""Output sinks. Each fails if the target folder exists and publishes only complete output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from faretally.functions.numbers import format_double
from faretally.functions.text import has_line_break
from faretally.sources.folders import publishing

# None of these can occur in a formatted number or date.
SEPARATORS = (",", "\t", ";", "|")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, path: str, lines_per_file: int | None = None) -> None:
    """Write the ``line`` column as UTF-8 text. File name order preserves the input sort order."""
    writer = df.select("line").write
    if lines_per_file:
        writer = writer.option("maxRecordsPerFile", lines_per_file)
    with publishing(df.sparkSession, path) as staging_path:
        writer.text(staging_path)


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write one delimited line per row, without a header or quoting.

    The write fails on a null, or on a string containing the separator or a line break, because
    the line could not be parsed back into the same fields.
    """
    if separator not in SEPARATORS:
        raise ValueError(
            f"the separator must be one of {SEPARATORS}, got {separator!r}"
        )
    fields = [_serialize_field(field, separator) for field in df.schema]
    write_lines(df.select(concat_ws(separator, *fields).alias("line")), path)


def _serialize_field(field: StructField, separator: str) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        has_delimiter = value.contains(separator) | has_line_break(value)
        error_prefix = lit(
            f"cannot write {field.name}: it holds the separator or a line break: "
        )
        text = when(has_delimiter, raise_error(concat(error_prefix, value))).otherwise(
            value
        )
    elif isinstance(field.dataType, DoubleType):
        text = format_double(value)
    else:
        text = value.cast("string")
    return coalesce(text, raise_error(lit(f"cannot write {field.name}: it is null")))
