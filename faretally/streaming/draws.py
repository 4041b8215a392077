"""Streaming jobs for the live draw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.arguments import require_at_least
from faretally.draws.tokens import parse_integer_tokens
from faretally.functions.dates import week_start
from faretally.operators.aggregates import count_by_key
from faretally.operators.ranking import build_frequency_order, top_k_per_key
from faretally.operators.rows import explode_tokens, filter_complete
from faretally.sources.scratch import cached
from faretally.sources.stored import AppendTable, KeyedTable, TotalsTable
from faretally.streaming.base import StreamJob
from faretally.streaming.deliveries import DeliveryLog, is_late_event

_DRAW_SCHEMA = "draw_id bigint, game_id bigint, drawn_at timestamp_ntz, numbers string"
_GAME_WEEK_KEYS = ["game_id", "week_start"]


class WeeklyTopStream(StreamJob):
    """Maintain the ``k`` most frequently drawn numbers per game and week.

    Counts for all numbers are stored alongside the ranking, and only the weeks affected by a batch
    are re-ranked. Draws exceeding the allowed lateness are routed to ``overdue``.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 5) -> None:
        require_at_least(1, k=k)
        super().__init__(spark, folder)
        self.overdue = AppendTable(
            spark, self._path("overdue"), f"{_DRAW_SCHEMA}, sent_at timestamp_ntz"
        )
        self._k = k
        self._deliveries = DeliveryLog(
            spark, self._path("deliveries"), _DRAW_SCHEMA, "draw_id"
        )
        self._counts = TotalsTable(
            spark,
            self._path("counts"),
            "game_id bigint, week_start date, number int, freq bigint",
            [*_GAME_WEEK_KEYS, "number"],
        )
        self._table = KeyedTable(
            spark,
            self._path("table"),
            "game_id bigint, week_start date, pos int, number int, freq bigint",
            [*_GAME_WEEK_KEYS, "pos"],
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _select(self, draws: DataFrame) -> DataFrame:
        return filter_complete(draws, ["game_id", "drawn_at"]).drop("multiplier")

    def _add(self, label: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            new_draws = self._deliveries.land(label, batch_df)
        self.overdue.append(label, new_draws.filter(is_late_event("drawn_at")))
        on_time_draws = new_draws.filter(~is_late_event("drawn_at")).select(
            "game_id", week_start("drawn_at").alias("week_start"), "numbers"
        )
        numbers = parse_integer_tokens(explode_tokens(on_time_draws, "numbers"))
        self._counts.upsert(label, count_by_key(numbers, [*_GAME_WEEK_KEYS, "number"]))

        counts = self._counts.read(
            only=self._counts.read_batch(label).select(*_GAME_WEEK_KEYS)
        )
        self._table.upsert(
            label,
            top_k_per_key(counts, _GAME_WEEK_KEYS, build_frequency_order(), self._k),
        )
