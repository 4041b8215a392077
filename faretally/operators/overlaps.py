"""Overlap metrics for time intervals, computed without a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, stack, when, zeroifnull

from faretally.functions.dates import MICROS_PER_SECOND, epoch_micros
from faretally.operators.aggregates import count_by_key
from faretally.operators.joins import broadcast_if_small, join_by_key
from faretally.operators.ordering import sorted_ranges, with_running_sums
from faretally.sources.scratch import checkpoint

# Maximum number of intervals per key to process in one window partition, and thus one task.
MAX_WINDOW_ROWS = 100_000


def filter_overlap_candidates(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Drop intervals with no overlap within their key, since they do not affect others' metrics.

    Keys with more rows than ``max_window_rows`` or the average partition size are passed through
    without filtering or shuffling. Each interval must end after it starts. ``intervals`` is read
    up to three times, so materialize it first if it is expensive.
    """
    key_counts = checkpoint(count_by_key(intervals, [key]))
    num_partitions = int(
        intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    avg_partition_size = (
        key_counts.agg(zeroifnull(F.sum("freq"))).first()[0] // num_partitions
    )
    hot_keys = broadcast_if_small(
        key_counts.filter(
            col("freq") > min(max_window_rows, avg_partition_size)
        ).select(key)
    )

    start_window = Window.partitionBy(key).orderBy(start)
    latest_end = F.max(end).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead(start).over(start_window)
    overlapping = (
        join_by_key(intervals, hot_keys, [key], "anti")
        .withColumn("_overlaps", (latest_end > col(start)) | (next_start < col(end)))
        .filter("_overlaps")
        .drop("_overlaps")
    )
    return overlapping.unionByName(join_by_key(intervals, hot_keys, [key], "semi"))


def measure_overlaps(
    intervals: DataFrame, key: str, interval_id: str, start: str, end: str
) -> DataFrame:
    """Replace each interval's start and end with its ``overlap_count`` and ``shared_seconds``.

    These are the number of other intervals it overlaps within its key, and the time covered by at
    least one of them. Intervals that only share an endpoint do not overlap. Each interval must end
    after it starts, and ``interval_id`` must be unique.

    Uses a sweep line over globally sorted start and end events, so a hot key can span partitions.
    Both metrics are differences of running sums between an interval's two events, so the cost
    does not grow with the number of overlaps.
    """
    columns = [column for column in intervals.columns if column not in (start, end)]
    endpoints = stack(lit(2), epoch_micros(start), lit(1), epoch_micros(end), lit(0))
    events = intervals.select(*columns, endpoints.alias("_at", "_opens"))
    is_start = col("_opens")
    event_time = col("_at").cast("decimal(19, 0)")
    sorted_events = sorted_ranges(events, [key, "_at", "_opens", interval_id])
    with_counts = with_running_sums(
        sorted_events, {"_started": is_start, "_ended": 1 - is_start}
    )

    # An overlap starts when a second interval becomes active and ends when only one remains.
    active_count = col("_started") - col("_ended")
    signed_boundary = when((is_start == 1) & (active_count == 2), -event_time).when(
        (is_start == 0) & (active_count == 1), event_time
    )
    with_boundary_sums = with_running_sums(
        with_counts, {"_borders": signed_boundary.otherwise(0)}
    )
    cumulative_overlap = col("_borders") + when(
        active_count >= 2, event_time
    ).otherwise(0)

    count_including_self = F.sum(
        when(is_start == 1, -col("_ended")).otherwise(col("_started"))
    )
    overlap_micros = F.sum(
        when(is_start == 1, -cumulative_overlap).otherwise(cumulative_overlap)
    )
    return with_boundary_sums.groupBy(*columns).agg(
        (count_including_self - 1).alias("overlap_count"),
        (overlap_micros.cast("double") / MICROS_PER_SECOND).alias("shared_seconds"),
    )
