"""Many-to-one joins that tolerate skewed join keys on the left side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    isnull,
    last,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from faretally.functions.columns import all_of
from faretally.operators.aggregates import last_by_key
from faretally.operators.rows import filter_complete, union_all

# Maximum size of a broadcast lookup table.
BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated size of one value in a broadcast table, including overhead but excluding string data.
_BYTES_PER_VALUE = 24


def join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Null keys match, as in ``groupBy``.

    Also use this when a skewed join is adjacent to an aggregation on the same keys. A regular
    join would share the aggregation's partitioning, which prevents Spark from splitting skewed
    partitions. A null-safe join on nullable keys gets its own shuffle.
    """
    key_aliases = {key: _get_unique_column_name(f"_right_{key}", left) for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan a materialized table to check whether its broadcast size is at most ``max_bytes``.

    Spark's own estimate uses the compressed size for files and is unreliable for checkpoints.
    """
    return table.agg(_estimate_broadcast_size(table)).first()[0] <= max_bytes


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if a materialized table's estimated size is at most ``max_bytes``."""
    return broadcast(table) if fits_broadcast(table, max_bytes) else table


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join to a materialized lookup table of any size with unique keys, using ``join_by_key``.

    The table is scanned and broadcast if its size is at most ``broadcast_bytes``. Otherwise both
    sides are shuffled, and adaptive query execution splits skewed partitions.
    """
    return join_by_key(df, broadcast_if_small(lookup, broadcast_bytes), keys, how)


def build_key_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the keys in a materialized table.

    In addition to the semi join, it applies a min/max filter on each key so that predicate
    pushdown can skip Parquet row groups. The key set is broadcast if it is small enough.
    """
    keys_df = keys_df.select(*keys).distinct()
    # Collect the bounds as strings, since Python cannot represent every Spark date.
    bound_exprs = (array(F.min(key), F.max(key)).cast("array<string>") for key in keys)
    size, *ranges = keys_df.agg(_estimate_broadcast_size(keys_df), *bound_exprs).first()
    in_range = all_of(
        isnull(key)
        | col(key).between(*(lit(bound).cast(data_type) for bound in bounds))
        for (key, data_type), bounds in zip(keys_df.dtypes, ranges)
    )
    lookup = broadcast(keys_df) if size <= BROADCAST_BYTES else keys_df
    return lambda df: join_by_key(df.filter(in_range), lookup, keys, "semi")


def join_latest(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Inner join to the latest right row per key, avoiding fan-out from duplicate keys."""
    return left.join(last_by_key(right, keys, order_by).drop(order_by), list(keys))


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_day: str,
    right_day: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys on or before its day.

    ``right`` must have one row per key and day. Nulls never match, and unmatched left rows are
    retained with nulls. ``left`` is read twice, so materialize it first if it is expensive.

    Matches are computed once per distinct key and day on the left side. Each window partition
    therefore has at most two rows per calendar day, regardless of key skew.
    """
    value_columns = [column for column in right.columns if column not in keys]
    left_keys = filter_complete(
        left.select(*keys, left_day), [*keys, left_day]
    ).distinct()
    right_records = filter_complete(right, [*keys, right_day]).select(
        *keys, col(right_day).alias(left_day), struct(*value_columns).alias("_offer")
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(left_day, isnull("_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        union_all([right_records, left_keys])
        .withColumn("_match", last("_offer", ignorenulls=True).over(cumulative_window))
        .filter(isnull("_offer"))
        .select(*keys, left_day, "_match.*")
    )
    return join_by_key(left, matches, [*keys, left_day], "left")


def _get_unique_column_name(name: str, df: DataFrame) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _estimate_broadcast_size(table: DataFrame) -> Column:
    size = lit(_BYTES_PER_VALUE * len(table.columns)).cast("bigint")
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            size += zeroifnull(octet_length(col(field.name).cast("string")))
    return zeroifnull(F.sum(size))
