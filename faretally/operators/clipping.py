"""Sigma clipping: per-key summary statistics after iterative outlier removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, stddev_pop, when

from faretally.operators.aggregates import count_by_key, row_count
from faretally.operators.joins import join_lookup
from faretally.operators.rows import union_all
from faretally.sources.scratch import checkpoint, materialize

# Maximum number of values per key to process in a single window partition.
WINDOW_LIMIT = 50_000


@dataclass(frozen=True)
class ClipRule:
    """Clipping settings. Each pass drops values over ``sigmas * stddev + slack`` from the mean."""

    sigmas: float = 3.0
    slack: float = 1e-6
    max_passes: int = 10

    def keeps(self, value: Column, mean: Column, stddev: Column) -> Column:
        """Check whether a value is within bounds for the given mean and population stddev."""
        return F.abs(value - mean) <= stddev * self.sigmas + self.slack


THREE_SIGMAS = ClipRule()


def sigma_clip_by_key(
    df: DataFrame,
    key: str,
    value: str,
    rule: ClipRule = THREE_SIGMAS,
    max_window_rows: int = WINDOW_LIMIT,
) -> DataFrame:
    """Sigma-clip each key's non-null values until convergence or ``rule.max_passes`` is reached.

    The result contains ``value_count``, ``kept_count``, the number of ``passes`` that removed
    outliers, and the ``mean``, ``min`` and ``max`` of the retained values.

    Keys with up to ``max_window_rows`` values need one shuffle for all passes. Larger keys use one
    aggregation per pass, so their values are never shuffled into a single partition.
    """
    values = materialize(
        df.filter(isnotnull(value)).select(key, col(value).alias("value"))
    )
    key_counts = count_by_key(values, [key], "value_count")
    hot_keys = checkpoint(key_counts.filter(col("value_count") > max_window_rows))
    if hot_keys.isEmpty():
        return _clip_with_windows(values, key, rule)
    return _clip_with_windows(
        join_lookup(values, hot_keys, [key], "anti"), key, rule
    ).unionByName(
        _clip_with_aggregation(
            materialize(join_lookup(values, hot_keys, [key])), key, rule
        )
    )


def _build_summary_aggregates(retained_value: Column, passes: Column) -> list[Column]:
    return [
        count(retained_value).alias("kept_count"),
        passes.alias("passes"),
        avg(retained_value).alias("mean"),
        F.min(retained_value).alias("min"),
        F.max(retained_value).alias("max"),
    ]


def _clip_with_windows(values: DataFrame, key: str, rule: ClipRule) -> DataFrame:
    """Clip by setting outliers to null. All windows share one partitioning and one sort."""
    value = col("value")
    key_window = Window.partitionBy(key)
    is_inlier = rule.keeps(
        value, avg(value).over(key_window), stddev_pop(value).over(key_window)
    )
    retained_value = when(col("keeps"), value).alias("value")
    # Count the passes that evaluated each value, including the one that removed it.
    pass_count = (col("entered") + value.isNotNull().cast("int")).alias("entered")

    values = values.withColumn("entered", lit(0))
    for _ in range(rule.max_passes):
        values = values.withColumn("keeps", is_inlier).select(
            key, retained_value, pass_count
        )
    passes = F.max(when(value.isNull(), col("entered")).otherwise(0))
    return values.groupBy(key).agg(
        row_count("value_count"), *_build_summary_aggregates(value, passes)
    )


def _clip_with_aggregation(values: DataFrame, key: str, rule: ClipRule) -> DataFrame:
    """Clip by aggregation. Retained values form an interval, so the state is one row per key."""
    value, low, high, mean, stddev = map(
        col, ("value", "min", "max", "mean", "deviation")
    )
    has_converged = rule.keeps(low, mean, stddev) & rule.keeps(high, mean, stddev)
    is_inlier = value.between(low, high) & rule.keeps(value, mean, stddev)

    results, remaining = [], values
    for passes in range(rule.max_passes + 1):
        summary = checkpoint(
            remaining.groupBy(key, "value_count").agg(
                *_build_summary_aggregates(value, lit(passes)),
                stddev_pop(value).alias("deviation"),
            )
        )
        unconverged = summary.filter(~has_converged).select(
            key, low, high, mean, stddev
        )
        if passes == rule.max_passes or unconverged.isEmpty():
            results.append(summary)
            break
        results.append(summary.filter(has_converged))
        remaining = join_lookup(values, unconverged, [key]).filter(is_inlier)
    return union_all(results).drop("deviation")
