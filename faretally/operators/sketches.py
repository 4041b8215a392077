"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from faretally.arguments import require_at_least
from faretally.functions.columns import ColumnOrName
from faretally.operators.rows import filter_complete

# 2 ** 14 HyperLogLog registers: 16 KB and a standard error of 0.8%.
_HLL_BITS = 14

# The error of a frequent-items sketch that tracks m items is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of intermediate merge groups, so that no single task merges every partition's sketch.
_MERGE_GROUPS = 256


def build_distinct_sketch(value: ColumnOrName) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of an integer or string column."""
    return hll_sketch_agg(value, _HLL_BITS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate from an unmerged sketch depends on row order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_rolling_distinct_counts(
    df: DataFrame, day: str, value: str, days: int
) -> DataFrame:
    """Estimate distinct counts per day (``on_day``) and over the last ``days`` (``trailing``).

    The input is read once. Only the daily sketches are replicated across the rolling windows.
    """
    require_at_least(1, days=days)
    daily_sketches = (
        filter_complete(df, [day, value])
        .groupBy(day)
        .agg(build_distinct_sketch(value).alias("seen"))
    )
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(day, "age").alias(day))
        .agg(
            F.max(when(col("age") == 0, estimate_distinct_count("seen"))).alias(
                "on_day"
            ),
            estimate_distinct_count(hll_union_agg("seen")).alias("trailing"),
        )
        .filter(isnotnull("on_day"))
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Find heavy hitters: values with a relative frequency of at least ``min_share``.

    In the result, ``total`` is the exact non-null count, and ``freq_estimate`` has an error of at
    most ``max_error * total``. Every value that meets the threshold is returned, and none that
    falls below it by more than ``2 * max_error``.
    """
    if not 0 < max_error < min_share / 2 <= 0.5:
        raise ValueError("need 0 < 2 * max_error < min_share <= 1")
    max_items_tracked = lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    threshold = min_share - max_error
    sketches = (
        df.filter(isnotnull(column))
        .withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Spark fails when combining zero sketches. Group by a constant so empty input yields no rows.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    max_candidates = lit(math.ceil(1 / (threshold - max_error)))
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), least(max_candidates, max_items_tracked)
    )
    return (
        merged.select(inline(top_items), "total")
        .filter(col("count") >= col("total") * threshold)
        .toDF(column, "freq_estimate", "total")
    )
