"""Streaming aggregations over raw text lines.

Each batch is read once, aggregated by token or day, and upserted into the stored totals. The
queries are stateless, so a line can arrive months late and still update its day. Malformed lines
are written to ``quarantine/`` instead of failing the query.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from faretally.functions.fuel import DISTANCE_PER_UNIT, check_distance_per_unit
from faretally.functions.text import tokens
from faretally.operators.aggregates import last_values, row_count, sums
from faretally.operators.rows import filter_complete, union_tagged
from faretally.sources import layouts
from faretally.sources.delimited import (
    MALFORMED_COLUMNS,
    REJECTED_COLUMN,
    Layout,
    parse_lines,
    build_rejected_key,
)
from faretally.sources.scratch import materialized
from faretally.sources.stored import AppendTable, TotalsTable
from faretally.streaming.base import StreamJob
from faretally.trips.daily import with_net_earnings
from faretally.trips.feed import MEASURES

_QUARANTINE_SCHEMA = (
    "source string, line_id bigint, file_name string, reason string, line string"
)


class LineStream(StreamJob):
    """Base class for aggregations over raw lines, with one input stream per ``sources`` entry."""

    sources: dict[str, Layout]
    key: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._quarantine = AppendTable(
            spark, self._path("quarantine"), _QUARANTINE_SCHEMA
        )
        self._table = TotalsTable(
            spark, self._path("table"), self.schema, [self.key], self._aggregates()
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_quarantine(self) -> DataFrame:
        """The malformed lines so far, with their source and reason."""
        return self._quarantine.read()

    @abstractmethod
    def _contributions(self, parsed: DataFrame) -> DataFrame:
        """Map parsed lines to per-row partial aggregates with the target table's columns."""

    @abstractmethod
    def _aggregates(self) -> list[Column]:
        """Return the expressions that merge partial aggregates within and across batches."""

    def _select(self, *inputs: DataFrame) -> DataFrame:
        pairs = zip(self.sources.items(), inputs, strict=True)
        parsed = union_tagged(
            {name: parse_lines(lines, layout) for (name, layout), lines in pairs}
        )
        rejected_key = build_rejected_key(["source", *MALFORMED_COLUMNS])
        return parsed.select("*", rejected_key).drop("file_name", "line", "fleet_id")

    def _add(self, label: str, batch_df: DataFrame) -> None:
        # Lines from text files have no ID, so duplicates collapse into one group. Keep their count.
        aggregated = (
            self._contributions(batch_df)
            .groupBy(self.key, REJECTED_COLUMN)
            .agg(*self._aggregates(), row_count("_lines"))
        )
        rejected_lines = inline(
            array_repeat(REJECTED_COLUMN, col("_lines").cast("int"))
        )
        with materialized(aggregated) as df:
            self._quarantine.append(
                label, df.filter(isnotnull(REJECTED_COLUMN)).select(rejected_lines)
            )
            self._table.upsert(
                label, df.filter(isnull(REJECTED_COLUMN) & isnotnull(self.key))
            )


def _max_arrival_time() -> Column:
    return F.max("last_arrived_at").alias("last_arrived_at")


class TokenCountStream(LineStream):
    """Count token frequencies from a stream of draw lines."""

    sources = {"draw": layouts.DRAWS}
    key = "token"
    schema = "token string, freq bigint, last_arrived_at timestamp_ntz"

    def _contributions(self, parsed: DataFrame) -> DataFrame:
        exploded = parsed.withColumn("token", explode_outer(tokens("numbers")))
        return exploded.withColumns(
            {"freq": lit(1), "last_arrived_at": col("arrived_at")}
        )

    def _aggregates(self) -> list[Column]:
        return [*sums("freq"), _max_arrival_time()]


class DailyTotalStream(LineStream):
    """Aggregate daily distance and earnings from a stream of trip lines."""

    sources = {"taxi": layouts.TRIPS}
    key = "day_key"
    schema = (
        "day_key string, trip_count bigint, distance double, earnings double,"
        " last_arrived_at timestamp_ntz"
    )

    def _contributions(self, parsed: DataFrame) -> DataFrame:
        return parsed.withColumns(
            {"trip_count": lit(1), "last_arrived_at": col("arrived_at")}
        )

    def _aggregates(self) -> list[Column]:
        return [*sums("trip_count", *MEASURES), _max_arrival_time()]


class DailyNetStream(LineStream):
    """Compute daily net earnings from streams of trip lines and fuel lines.

    The streams are unioned and aggregated rather than joined, so either side can update a day. A
    day appears once it has both trips and a price. Fuel lines need a ``line_id`` for ordering.
    """

    sources = {"taxi": layouts.TRIPS, "fuel": layouts.FUEL}
    key = "day_key"
    schema = "day_key string, distance double, earnings double, price double, price_line bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance_per_unit: float = DISTANCE_PER_UNIT,
    ) -> None:
        check_distance_per_unit(distance_per_unit)
        super().__init__(spark, folder)
        self._distance_per_unit = distance_per_unit

    def read(self) -> DataFrame:
        complete_days = filter_complete(
            super().read().drop("price_line"), [*MEASURES, "price"]
        )
        return with_net_earnings(complete_days, self._distance_per_unit)

    def _contributions(self, parsed: DataFrame) -> DataFrame:
        line_id = coalesce("line_id", raise_error("fuel lines need a line_id"))
        return parsed.withColumn("price_line", when(isnotnull("price"), line_id))

    def _aggregates(self) -> list[Column]:
        return [*sums(*MEASURES), *last_values(["price", "price_line"], "price_line")]
