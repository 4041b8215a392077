"""Split a table's unprocessed input into batches.

Progress is tracked by the input's unique id, which increases in read order. Each batch label
encodes a watermark, so a table's labels, newest first, determine where to resume, even if the input
has grown or is now batched differently.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile

from faretally.arguments import require_at_least
from faretally.functions.dates import day_of, epoch_micros, timestamp_from_micros

DEFAULT_BATCHES = 3

# A watermark marks rows as merged up to an id, optionally limited by an arrival time cutoff.
_WATERMARK_PATTERN = re.compile(r"through_(-?\d+)(?:_arrived_by_(-?\d+))?")


def batches_by_arrival(
    lines: DataFrame, applied_labels: Iterable[str], batches: int
) -> dict[str, DataFrame]:
    """Split unprocessed lines into batches of whole arrival days, keyed by label.

    New lines form up to ``batches`` batches, regardless of when they arrived. Lines left by an
    interrupted run form up to ``batches`` more, which come first. The id filters let Parquet skip
    the row groups of merged lines and of other batches.
    """
    require_at_least(1, batches=batches)
    line_id = col("line_id")
    last_merged_id, partial_watermark = _parse_watermarks(applied_labels)
    if last_merged_id is not None:
        lines = lines.filter(line_id > last_merged_id)
    if partial_watermark is None:
        return _split_by_arrival(lines, batches)
    partial_id, arrival_cutoff = partial_watermark
    remaining_lines = lines.filter(
        (line_id <= partial_id)
        & (col("arrived_at") > timestamp_from_micros(arrival_cutoff))
    )
    new_lines = lines.filter(line_id > partial_id)
    return _split_by_arrival(remaining_lines, batches, partial_id) | _split_by_arrival(
        new_lines, batches
    )


def batches_by_id(
    df: DataFrame, id_column: str, applied_labels: Iterable[str], batches: int
) -> dict[str, DataFrame]:
    """Split new rows into up to ``batches`` equal-width ranges of an integer id, keyed by label."""
    require_at_least(1, batches=batches)
    row_id = col(id_column)
    last_merged_id, _ = _parse_watermarks(applied_labels)
    if last_merged_id is not None:
        df = df.filter(row_id > last_merged_id)
    min_id, max_id = df.agg(F.min(row_id), F.max(row_id)).first()
    if min_id is None:
        return {}
    width = (max_id - min_id) // batches + 1
    bounds = [
        (start, min(start + width - 1, max_id))
        for start in range(min_id, max_id + 1, width)
    ]
    return {
        f"through_{end}": df.filter(row_id.between(start, end)) for start, end in bounds
    }


def _split_by_arrival(
    lines: DataFrame, batches: int, last_id: int | None = None
) -> dict[str, DataFrame]:
    """Batch lines by arrival day, choosing bounds from daily aggregates without reading text."""
    arrived_at = col("arrived_at")
    line_id = col("line_id")
    daily_bounds = lines.groupBy(day_of(arrived_at)).agg(
        F.min(arrived_at).alias("first"),
        F.max(arrived_at).alias("last"),
        F.min(line_id).alias("low"),
        F.max(line_id).alias("high"),
    )
    bounds = sorted(
        daily_bounds.withColumn("batch", ntile(batches).over(Window.orderBy("first")))
        .groupBy("batch")
        .agg(
            epoch_micros(F.min("first")),
            epoch_micros(F.max("last")),
            F.min("low"),
            F.max("high"),
        )
        .collect()
    )
    if last_id is None:
        last_id = max((max_id for *_, max_id in bounds), default=None)
    batches_by_label = {}
    for batch_number, start, end, min_id, max_id in bounds:
        label = f"through_{last_id}" + (
            f"_arrived_by_{end}" if batch_number < len(bounds) else ""
        )
        in_time_range = arrived_at.between(
            timestamp_from_micros(start), timestamp_from_micros(end)
        )
        batches_by_label[label] = lines.filter(
            line_id.between(min_id, max_id) & in_time_range
        )
    return batches_by_label


def _parse_watermarks(
    labels: Iterable[str],
) -> tuple[int | None, tuple[int, int] | None]:
    """Return the last fully merged id and the (id, arrival time) reached by an interrupted run.

    ``labels`` must be ordered newest first.
    """
    partial_watermark = None
    for match in filter(None, map(_WATERMARK_PATTERN.fullmatch, labels)):
        if match[2] is None:
            return int(match[1]), partial_watermark
        partial_watermark = partial_watermark or (int(match[1]), int(match[2]))
    return None, partial_watermark
