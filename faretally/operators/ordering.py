"""Global sorting and row numbering without moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from faretally.functions.columns import ColumnOrName
from faretally.sources.scratch import checkpoint

# A row's range partition ID, and a row number that is consecutive within that partition.
RANGE_ID_COLUMN = "_range"
ROW_NUMBER_COLUMN = "_row"

# Spark pads part file numbers to five digits, so more partitions would break file name ordering.
_MAX_RANGES = 100_000

# Sequences are processed in chunks of 2 ** CHUNK_BITS consecutive positions.
CHUNK_BITS = 16


def sort_by_key(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows globally using range partitioning. Strings sort in binary order.

    Equal keys share a partition, so add a unique column as the last key if the data may be skewed.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        > _MAX_RANGES
    ):
        return df.repartitionByRange(_MAX_RANGES, *keys).sortWithinPartitions(*keys)
    return df.orderBy(*keys)


def partition_for_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows so that ``deduplicate_rows`` and a sort by the keys share one shuffle.

    Rows with equal keys go to the same partition. If skew would make a partition more than twice
    the average size, ``df`` is returned unchanged so that duplicates are dropped before any
    shuffle. ``df`` is read up to three times, twice only for its keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_sizes = df.groupBy(pmod(xxhash64(*keys), lit(num_partitions))).count()
    is_balanced = partition_sizes.agg(
        F.max("count") <= 2 * F.sum("count") / num_partitions
    ).first()[0]
    return df.repartitionByRange(*keys) if is_balanced else df


def deduplicate_rows(df: DataFrame, sort_keys: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows. Pass the ``sort_keys`` of a downstream sort to reuse that sort.

    Duplicates are adjacent once sorted, so no additional hash table is needed.
    """
    if not sort_keys:
        return df.distinct()
    other_columns = [column for column in df.columns if column not in sort_keys]
    row_number = F.row_number().over(
        Window.partitionBy(*sort_keys, *other_columns).orderBy(*sort_keys)
    )
    return df.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")


def sorted_ranges(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and checkpoint the rows, adding ``RANGE_ID_COLUMN`` and ``ROW_NUMBER_COLUMN``.

    Spark chooses range boundaries by sampling. Checkpointing ensures that all downstream
    consumers see the same boundaries.
    """
    index_columns = {
        RANGE_ID_COLUMN: spark_partition_id(),
        ROW_NUMBER_COLUMN: monotonically_increasing_id(),
    }
    return checkpoint(sort_by_key(df, keys).withColumns(index_columns))


def with_row_numbers(ranges: DataFrame) -> DataFrame:
    """Prepend a 1-based ``pos`` column, ordered by ``RANGE_ID_COLUMN`` and ``ROW_NUMBER_COLUMN``.

    Row numbers in each range are offset by the sizes of the preceding ranges. Only those sizes,
    one row per range, are processed in a single task and broadcast.
    """
    sizes = ranges.groupBy(RANGE_ID_COLUMN).agg(
        count("*").alias("size"), F.max(ROW_NUMBER_COLUMN).alias("last_row")
    )
    last_position = F.sum("size").over(Window.orderBy(RANGE_ID_COLUMN))
    offsets = sizes.select(
        RANGE_ID_COLUMN, (last_position - col("last_row")).alias("_shift")
    )
    columns = [
        column
        for column in ranges.columns
        if column not in (RANGE_ID_COLUMN, ROW_NUMBER_COLUMN)
    ]
    position = (col(ROW_NUMBER_COLUMN) + col("_shift")).alias("pos")
    return ranges.join(broadcast(offsets), RANGE_ID_COLUMN).select(position, *columns)


def with_running_sums(ranges: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add inclusive running sums of non-null values to the output of ``sorted_ranges``.

    As in ``with_row_numbers``, only one row per range is processed in a single task and broadcast.
    """
    totals = ranges.groupBy(RANGE_ID_COLUMN).agg(
        *(F.sum(value).alias(n) for n, value in values.items())
    )
    preceding_window = Window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = struct(
        *(zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in values)
    )
    cumulative_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(ROW_NUMBER_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = ranges.join(
        broadcast(totals.select(RANGE_ID_COLUMN, offsets.alias("_carry"))),
        RANGE_ID_COLUMN,
    )
    return with_offsets.withColumns(
        {
            name: col("_carry")[name] + F.sum(value).over(cumulative_window)
            for name, value in values.items()
        }
    ).drop("_carry")


def with_position(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Prepend a ``pos`` column with the 1-based global row number, ordered by the keys."""
    return with_row_numbers(sorted_ranges(df, keys))


def get_chunk_id(position: ColumnOrName, chunk_bits: int = CHUNK_BITS) -> Column:
    """Return the ID of the chunk of consecutive positions that contains ``position``."""
    return shiftright(position, chunk_bits)


def with_previous_value(
    numbered_df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Add the value of ``column`` at the previous ``pos``, if that row has the same keys.

    This is a skew-tolerant ``lag``. The window is partitioned into chunks of positions, and the
    last row of each chunk is replicated into the next one.
    """
    chunk_id = get_chunk_id("pos", chunk_bits)
    next_row_chunk_id = get_chunk_id(col("pos") + 1, chunk_bits)
    chunked_df = numbered_df.withColumn(
        "_chunk", explode(sequence(chunk_id, next_row_chunk_id))
    )
    previous = lag(column).over(Window.partitionBy("_chunk", *keys).orderBy("pos"))
    return (
        chunked_df.withColumn(name, previous)
        .filter(col("_chunk") == chunk_id)
        .drop("_chunk")
    )
