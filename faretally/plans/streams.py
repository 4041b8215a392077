"""Streaming jobs that run over a replay of the stored tables until all rows are consumed.

Pass the ``folder`` of an earlier call to resume from where that query stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.plans import sql
from faretally.sources.scratch import new_scratch_path
from faretally.sources.tables import read_table
from faretally.streaming.draws import WeeklyTopStream
from faretally.streaming.lines import DailyNetStream, DailyTotalStream, TokenCountStream
from faretally.streaming.prices import LatestPriceStream
from faretally.streaming.replay import replay_table
from faretally.streaming.trips import SlidingTotalStream, TripIngestionStream


def stream_draw_frequencies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update token frequencies as draw lines arrive."""
    job = TokenCountStream(spark, folder or new_scratch_path(spark, "token-stream"))
    return job.run(replay_table(spark, data_dir, "draw_lines", job.folder))


STREAM_DRAW_FREQUENCIES_SQL = f"""
SELECT token, count(*) AS freq, max(arrived_at) AS last_arrived_at
FROM {sql.TOKEN_ROWS} GROUP BY token
"""


def stream_daily_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update daily totals as trip lines arrive, with no cutoff for late data."""
    job = DailyTotalStream(spark, folder or new_scratch_path(spark, "total-stream"))
    return job.run(replay_table(spark, data_dir, "trip_lines", job.folder))


STREAM_DAILY_TOTALS_SQL = f"""
SELECT day_key, count(*) AS trip_count, {sql.TOTALS_EXPR}, max(arrived_at) AS last_arrived_at
FROM {sql.TRIP_ROWS} GROUP BY day_key
"""


def stream_daily_net(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update daily net earnings whenever trips or a fuel price arrive for a day."""
    job = DailyNetStream(spark, folder or new_scratch_path(spark, "net-stream"))
    tables = ("trip_lines", "fuel_lines")
    return job.run(
        *(replay_table(spark, data_dir, name, job.folder) for name in tables)
    )


STREAM_DAILY_NET_SQL = f"""
SELECT day_key, distance, earnings, price, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM {sql.DAILY_TOTALS} JOIN {sql.DAILY_PRICES} USING (day_key)
"""


def stream_weekly_top_numbers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank each game's weekly top five numbers in the stream, dropping duplicate and late draws."""
    job = WeeklyTopStream(spark, folder or new_scratch_path(spark, "weekly-stream"))
    return job.run(replay_table(spark, data_dir, "draws", job.folder))


STREAM_WEEKLY_TOP_NUMBERS_SQL = f"""
WITH drawn AS (
    SELECT game_id, date_trunc('week', drawn_at)::DATE AS week_start,
           unnest([{sql.to_integer("t")} FOR t IN {sql.tokenize("numbers")}]) AS number
    FROM (SELECT DISTINCT * FROM draws)
    WHERE game_id IS NOT NULL AND sent_at <= drawn_at + INTERVAL 24 HOUR)
SELECT game_id, week_start,
       row_number() OVER (PARTITION BY game_id, week_start
                          ORDER BY count(*) DESC, number)::INT AS pos,
       number, count(*) AS freq
FROM drawn WHERE number IS NOT NULL GROUP BY game_id, week_start, number QUALIFY pos <= 5
"""


def stream_trip_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the trip stream and ingest each valid trip exactly once."""
    job = TripIngestionStream(
        spark, folder or new_scratch_path(spark, "landing-stream")
    )
    return job.run(replay_table(spark, data_dir, "trips", job.folder))


STREAM_TRIP_DEDUP_SQL = f"""
SELECT trip_id, cab_id, dropoff_at, trip_day, distance, earnings FROM {sql.VALID_TRIPS}
"""


def stream_sliding_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate the trip stream by fleet over one-hour windows that slide every 15 minutes."""
    job = SlidingTotalStream(spark, folder or new_scratch_path(spark, "sliding-stream"))
    cabs = read_table(spark, data_dir, "cabs")
    return job.run(replay_table(spark, data_dir, "trips", job.folder), cabs)


STREAM_SLIDING_TOTALS_SQL = f"""
SELECT fleet_id, time_bucket(INTERVAL 15 MINUTE, dropoff_at) - to_minutes(back) AS window_start,
       count(*) AS trip_count, {sql.TOTALS_EXPR}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.VALID_TRIPS})
LEFT JOIN cabs USING (cab_id)
WHERE sent_at <= dropoff_at + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_latest_prices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each station's current and previous price, handling late and corrected quotes."""
    job = LatestPriceStream(spark, folder or new_scratch_path(spark, "price-stream"))
    return job.run(replay_table(spark, data_dir, "fuel_quotes", job.folder))


STREAM_LATEST_PRICES_SQL = f"""
SELECT *, lag(business_day) OVER days AS previous_day, lag(price) OVER days AS previous_price
FROM {sql.STATION_PRICES}
WINDOW days AS (PARTITION BY station_id ORDER BY business_day)
QUALIFY lead(business_day) OVER days IS NULL
"""
