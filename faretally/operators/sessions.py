"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from faretally.arguments import require_at_least
from faretally.functions.dates import (
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    whole_periods,
)
from faretally.operators.aggregates import row_count, sums


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    measures: Sequence[str],
    count_as: str,
) -> DataFrame:
    """Merge each key's intervals into sessions with a start, end, row count and measure totals.

    An interval begins a new session if it starts more than ``gap_seconds`` after the latest end
    of all earlier intervals. No interval may end before it starts.

    Intervals starting in the same ``gap_seconds`` time bucket always share a session, so they are
    pre-aggregated before the shuffle. The window then processes one row per key and bucket, so
    its size is bounded by the time range regardless of key skew.
    """
    require_at_least(1, gap_seconds=gap_seconds)
    time_bounds = [F.min(start).alias(start), F.max(end).alias(end)]
    bucket = whole_periods(epoch_micros(start), gap_seconds).alias("_period")
    buckets = intervals.groupBy(*keys, bucket).agg(
        *time_bounds, row_count(count_as), *sums(*measures)
    )

    key_window = Window.partitionBy(*keys).orderBy("_period")
    latest_end = F.max(end).over(key_window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = micros_between(latest_end, start) > gap_seconds * MICROS_PER_SECOND
    session_id = count_if("_opens").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("_opens", is_new_session)
        .withColumn("_session", session_id)
        .groupBy(*keys, "_session")
        .agg(*time_bounds, *sums(count_as, *measures))
        .drop("_session")
    )
