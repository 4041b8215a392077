"""A persisted trip ledger with a monthly close."""

from __future__ import annotations

import posixpath
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lit, unix_date

from faretally.functions.dates import month_start
from faretally.sources.stored import AppendTable
from faretally.trips.ledger import build_ledger_entries, compute_monthly_totals


class Ledger:
    """Monthly ledger entries and their totals, stored in ``entries/`` and ``totals/``.

    The latest month in a run stays open and is recomputed by the next run. All earlier months are
    closed permanently: a late-arriving row dated in a closed month is posted to the open month.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        common_fields = "distance double, earnings double, is_open boolean"
        entry_fields = "trip_id bigint, posting_month date, entry string, cab_id bigint, trip_day date"
        self._entries = AppendTable(
            spark, posixpath.join(path, "entries"), f"{entry_fields}, {common_fields}"
        )
        self._totals = AppendTable(
            spark,
            posixpath.join(path, "totals"),
            f"posting_month date, {common_fields}",
        )

    def close(self, trips: DataFrame, corrections: DataFrame) -> None:
        """Post entries through the latest input month. Skipped if the inputs have not grown."""
        open_month = lit(None).cast("date")
        # An interrupted run may have stored entries without their totals.
        for batch in islice(self._entries.newest_first(), 1):
            self._write_totals(batch.label)
            open_month = _last_month(batch.label)

        timestamps = trips.select("sent_at").union(corrections.select("issued_at"))
        n_rows, last_month = timestamps.agg(
            count("*"), unix_date(month_start(F.max("sent_at")))
        ).first()
        if n_rows:
            label = f"{n_rows}_rows_through_{last_month}"
            closed_entries = self._entries.read().filter(~col("is_open"))
            _append_batch(
                self._entries,
                label,
                build_ledger_entries(trips, corrections, closed_entries, open_month),
            )
            self._write_totals(label)

    def read(self) -> DataFrame:
        """Return the entries of all months, including the open month."""
        return _read_current(self._entries)

    def read_totals(self) -> DataFrame:
        """Return distance and earnings per posting month, net of reversals."""
        return _read_current(self._totals)

    def _write_totals(self, label: str) -> None:
        _append_batch(
            self._totals, label, compute_monthly_totals(self._entries.read_batch(label))
        )


def _last_month(label: str) -> Column:
    """Parse the start date of a run's last month from its label suffix, given in epoch days."""
    return date_from_unix_date(lit(int(label.rpartition("_")[2])))


def _append_batch(table: AppendTable, label: str, df: DataFrame) -> None:
    table.append(
        label, df.withColumn("is_open", col("posting_month") >= _last_month(label))
    )


def _read_current(table: AppendTable) -> DataFrame:
    open_rows = table.read(islice(table.newest_first(), 1)).filter("is_open")
    return table.read().filter(~col("is_open")).union(open_rows).drop("is_open")
