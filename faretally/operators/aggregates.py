"""Per-key aggregations. All use map-side partial aggregation, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from faretally.functions.columns import ColumnOrName
from faretally.functions.numbers import exact_sum


def row_count(name: str) -> Column:
    """Return a row count aggregate aliased as ``name``."""
    return count("*").alias(name)


def sums(*measures: str) -> list[Column]:
    """Return a sum aggregate for each measure, preserving its column name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def last_values(columns: Sequence[str], order_by: ColumnOrName) -> list[Column]:
    """Return aggregates that select each column's last value by ``order_by``, including nulls."""
    return [max_by(column, order_by).alias(column) for column in columns]


def count_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], name: str = "freq"
) -> DataFrame:
    """Count rows per key."""
    return df.groupBy(*keys).agg(row_count(name))


def sum_by_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    measures: Sequence[str],
    count_as: str | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Sum the measures per key, optionally adding a row count column named ``count_as``.

    Floating-point sums vary slightly with row order. If ``scale`` is set, values are rounded to
    that many decimal places and summed exactly, making the totals deterministic.
    """
    if scale is None:
        totals = sums(*measures)
    else:
        totals = [exact_sum(measure, scale).alias(measure) for measure in measures]
    counts = [row_count(count_as)] if count_as else []
    return df.groupBy(*keys).agg(*counts, *totals)


def last_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key. ``order_by`` must be non-null and unique within a key."""
    value_columns = [column for column in df.columns if column not in keys]
    counts = [row_count(count_as)] if count_as else []
    return df.groupBy(*keys).agg(*last_values(value_columns, order_by), *counts)
