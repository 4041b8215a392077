"""Shared DataFrame helpers for corpus operators. None of them start Python workers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from faretally.session import configured
from faretally.sources.scratch import materialize
from faretally.sources.sinks import write_table
from faretally.sources.tables import table_path

_PRIVATE_SUFFIX = uuid.uuid4().hex[:8]

_SAVE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are never read again once the table is saved.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def private(name: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{name}_{_PRIVATE_SUFFIX}"


def save(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space or a new ``path``, and clean up its shuffle files."""
    with configured(df.sparkSession, _SAVE_SETTINGS):
        return write_table(df, path) if path else materialize(df)


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns of the same name."""
    name = private("record")
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for the terminator."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def uniform(*seeds: Column) -> Column:
    """Hash the seeds to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def literal_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal. ``createDataFrame`` would start Python workers."""
    rows = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def count_below(sorted_values: Sequence[int], target: Column) -> Column:
    """Count the sorted integers less than ``target`` using binary search; 0 if it is null."""
    values_array = from_json(lit(json.dumps(list(sorted_values))), "array<bigint>")
    steps = [1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(values_array, count + step - 1) < target, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)


def collect_in_batches(
    df: DataFrame, row_size: Column, max_size: int
) -> Iterator[tuple[list[Row], bool]]:
    """Collect the distinct rows of a lookup table in batches small enough to broadcast.

    Yields ``(batch, is_last)``. A batch's total ``row_size`` is at most ``max_size``, unless it
    holds a single oversized row. An empty table yields one empty batch.
    """
    size_col = private("size")
    sized_df = df.distinct().withColumn(size_col, row_size)
    total_size = sized_df.agg(F.sum(size_col)).first()[0] or 0
    batch, batch_size = [], 0
    for row in sized_df.repartition(total_size // max_size + 1).toLocalIterator():
        if batch and batch_size + row[size_col] > max_size:
            yield batch, False
            batch, batch_size = [], 0
        batch.append(row)
        batch_size += row[size_col]
    yield batch, True
