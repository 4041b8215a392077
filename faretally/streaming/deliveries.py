"""Exactly-once ingestion that deduplicates redelivered rows, however late they arrive.

Stateful deduplication would have to retain every ID indefinitely, or drop late first deliveries at
a watermark. Instead, each batch is deduplicated against the rows already in storage.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, unix_date

from faretally.arguments import require_at_least
from faretally.functions.dates import MICROS_PER_SECOND, day_of, micros_between
from faretally.sources.folders import create_marker, exists
from faretally.sources.stored import AppendTable, Batch

ALLOWED_LATENESS_SECONDS = 24 * 3600

# Stored labels end with the batch's min and max sent_day.
_SENT_DAY_RANGE_PATTERN = re.compile(r".*_sent_(-?\d+)_(-?\d+)")


def is_late_event(event_time_col: str) -> Column:
    """Return whether ``sent_at`` lags event time beyond the allowed lateness for live metrics."""
    return (
        micros_between(event_time_col, "sent_at")
        > ALLOWED_LATENESS_SECONDS * MICROS_PER_SECOND
    )


class DeliveryLog:
    """A table storing the first delivery of each ID. Rows with the same ID must be identical.

    Duplicates retain the original ``sent_at``, so a batch is only checked against its own sent
    days. Every ``file_every`` batches, IDs are indexed under ``ids/sent_day=N``. A lookup thus
    reads the matching partitions and at most ``file_every`` batches, regardless of table age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        id_column: str,
        file_every: int = 60,
    ) -> None:
        require_at_least(1, file_every=file_every)
        self._spark = spark
        self._table = AppendTable(
            spark, path, f"{schema}, sent_at timestamp_ntz, sent_day int"
        )
        self._ids = posixpath.join(path, "ids")
        self._id_column = id_column
        self._file_every = file_every

    def land(self, label: str, batch_df: DataFrame) -> DataFrame:
        """Append and return the batch's new rows. Replaying a batch returns the same rows.

        ``batch_df`` is evaluated twice, so callers should cache it.
        """
        df = batch_df.withColumn("sent_day", unix_date(day_of("sent_at")))
        # Safe to collect: bounded by the number of distinct days, regardless of batch size.
        days = df.agg(collect_set("sent_day")).first()[0]
        label = f"{label}_sent_{min(days, default=0)}_{max(days, default=0)}"
        keys = [self._id_column]
        new_rows = df.dropDuplicates(keys).join(self.ids_sent_on(days), keys, "anti")
        self._table.append(label, new_rows.sortWithinPartitions("sent_day"))
        self._file_ids()
        return self._table.read_batch(label).drop("sent_day")

    def read(self) -> DataFrame:
        """Read all ingested rows, one per ID."""
        return self._table.read().drop("sent_day")

    def ids_sent_on(self, days: Sequence[int]) -> DataFrame:
        """Return the ingested IDs first sent on ``days``, given as days since the Unix epoch."""

        def overlaps_days(batch: Batch) -> bool:
            min_day, max_day = map(
                int, _SENT_DAY_RANGE_PATTERN.fullmatch(batch.label).groups()
            )
            return any(min_day <= day <= max_day for day in days)

        days_sql = ", ".join(f"{day:d}" for day in days) or "NULL"
        unindexed = self._table.read(filter(overlaps_days, self._unfiled()))
        ids = unindexed.filter(f"sent_day IN ({days_sql})").select(self._id_column)
        if exists(self._spark, self._ids):
            partition_paths = (
                posixpath.join(self._ids, f"sent_day={day}") for day in days
            )
            if existing_paths := [
                path for path in partition_paths if exists(self._spark, path)
            ]:
                ids = ids.union(
                    self._spark.read.schema(ids.schema).parquet(*existing_paths)
                )
        return ids

    def _file_ids(self) -> None:
        """Index IDs once enough batches accumulate. Safe to retry: duplicate IDs are harmless."""
        batches = self._unfiled()
        if len(batches) >= self._file_every:
            ids = self._table.read(batches).select(self._id_column, "sent_day")
            ids.hint("rebalance", "sent_day").write.parquet(
                self._ids, "append", "sent_day"
            )
            create_marker(self._spark, self._filed_through(batches[0]))

    def _unfiled(self) -> list[Batch]:
        def is_unindexed(batch: Batch) -> bool:
            return not exists(self._spark, self._filed_through(batch))

        return list(takewhile(is_unindexed, self._table.newest_first()))

    def _filed_through(self, batch: Batch) -> str:
        return posixpath.join(self._ids, "_filed", str(batch.sequence))
