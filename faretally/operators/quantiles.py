"""Exact per-key quantiles that scale to skewed keys.

Spark's ``percentile`` holds all values of a key in one task's memory. This module first counts
each distinct value, then sorts the counts into balanced range partitions, so a hot key can span
multiple partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from faretally.operators.aggregates import count_by_key
from faretally.operators.joins import join_by_key
from faretally.operators.ordering import RANGE_ID_COLUMN, sorted_ranges


def compute_value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count each non-null value per key as ``freq``, checkpointed in sorted range partitions."""
    counts = count_by_key(df.filter(isnotnull(value)), [*keys, value])
    return sorted_ranges(counts, [*keys, value])


def compute_exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per key with a column for each named quantile.

    ``counts`` is the output of ``compute_value_counts``. For n values, quantile q is the value at
    rank ``ceil(q * n)`` (nearest-rank method, without interpolation).
    """
    key_window = Window.partitionBy(*keys)
    range_offsets = (
        counts.groupBy(*keys, RANGE_ID_COLUMN)
        .agg(F.sum("freq").alias("_size"))
        .select(
            *keys,
            RANGE_ID_COLUMN,
            (
                F.sum("_size").over(key_window.orderBy(RANGE_ID_COLUMN)) - col("_size")
            ).alias("_before"),
            F.sum("_size").over(key_window).alias("_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, RANGE_ID_COLUMN)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = join_by_key(counts, range_offsets, [*keys, RANGE_ID_COLUMN]).withColumn(
        "_rank", col("_before") + F.sum("freq").over(cumulative_window)
    )
    quantiles = []
    for name, probability in probabilities.items():
        meets_rank = (
            col("_rank") * probability.denominator
            >= col("_total") * probability.numerator
        )
        quantiles.append(F.min(when(meets_rank, col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*quantiles)
