"""Queries that initialize persisted tables and update them incrementally, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.incremental.corrections import CabDayTotals, CorrectedTrips
from faretally.incremental.ledger import Ledger
from faretally.incremental.prices import PriceHistory
from faretally.incremental.tallies import IncrementalDailyTotals, IncrementalTokenCounts
from faretally.plans import sql
from faretally.sources.scratch import new_scratch_path
from faretally.sources.tables import read_table, read_tables


def merge_token_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge draw files into the archived token counts in arrival order and return the result."""
    counts = IncrementalTokenCounts(
        spark, folder or new_scratch_path(spark, "token-tally")
    )
    counts.create(read_table(spark, data_dir, "archive_count_lines"))
    counts.catch_up(read_table(spark, data_dir, "draw_lines"))
    return counts.read()


MERGE_TOKEN_COUNTS_SQL = f"""
WITH saved AS (
    SELECT {sql.extract_field(0, sql.TAB)} AS token,
           sum({sql.to_integer(sql.extract_field(1, sql.TAB), "BIGINT")})::BIGINT AS total
    FROM archive_count_lines GROUP BY ALL HAVING total IS NOT NULL)
SELECT token, coalesce(total, 0) AS saved_freq, coalesce(drawn.freq, 0) AS new_freq,
       saved_freq + new_freq AS freq
FROM saved FULL JOIN {sql.TOKEN_COUNTS} AS drawn USING (token)
"""


def merge_daily_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge trip files into the archived daily totals in arrival order and return the result."""
    totals = IncrementalDailyTotals(
        spark, folder or new_scratch_path(spark, "daily-tally")
    )
    totals.create(read_table(spark, data_dir, "archive_total_lines"))
    totals.catch_up(read_table(spark, data_dir, "trip_lines"))
    return totals.read()


MERGE_DAILY_TOTALS_SQL = f"""
SELECT day_key, sum(is_new)::BIGINT AS new_trips, {sql.TOTALS_EXPR}
FROM (SELECT day_key, 0 AS is_new, distance, earnings FROM {sql.LATEST_SAVED_TOTALS}
      UNION ALL SELECT day_key, 1, distance, earnings FROM {sql.TRIP_ROWS})
GROUP BY day_key
"""


def trip_corrections_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the trips table after applying all corrections (updates, inserts and deletes)."""
    trips_table = CorrectedTrips(
        spark, folder or new_scratch_path(spark, "corrected-trips")
    )
    trips_table.create(read_table(spark, data_dir, "trips"))
    trips_table.catch_up(read_table(spark, data_dir, "trip_corrections"))
    return trips_table.read()


TRIP_CORRECTIONS_UPSERT_SQL = f"""
WITH latest AS {sql.LATEST_CORRECTIONS}
SELECT trip_id, cab_id, dropoff_at, distance, earnings, false AS corrected
FROM {sql.DISTINCT_TRIPS} ANTI JOIN latest USING (trip_id)
UNION ALL
SELECT trip_id, cab_id, dropoff_at, distance, earnings, true FROM latest WHERE change_kind = 'put'
"""


def cab_day_totals_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the refreshed totals for each cab and day affected by corrections."""
    trips, corrections = read_tables(spark, data_dir, "trips", "trip_corrections")
    totals = CabDayTotals(spark, folder or new_scratch_path(spark, "cab-day-totals"))
    totals.create(trips)
    return totals.refresh(trips, corrections)


CAB_DAY_TOTALS_REFRESH_SQL = f"""
WITH latest AS {sql.LATEST_CORRECTIONS},
touched AS (
    SELECT cab_id, trip_day FROM {sql.DISTINCT_TRIPS} SEMI JOIN latest USING (trip_id)
    UNION SELECT cab_id, trip_day FROM latest WHERE change_kind = 'put'),
corrected AS (SELECT *, dropoff_at::DATE AS trip_day FROM ({TRIP_CORRECTIONS_UPSERT_SQL}))
SELECT cab_id, trip_day, count(trip_id) AS trip_count,
       coalesce(sum(distance) FILTER (isfinite(distance)), 0) AS distance,
       coalesce(sum(earnings) FILTER (isfinite(earnings)), 0) AS earnings
FROM touched LEFT JOIN corrected USING (cab_id, trip_day)
WHERE cab_id IS NOT NULL AND trip_day IS NOT NULL GROUP BY ALL
"""


def monthly_ledger_close(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the ledger, posting trips by month and corrections as reversals and new entries."""
    ledger = Ledger(spark, folder or new_scratch_path(spark, "ledger"))
    ledger.close(*read_tables(spark, data_dir, "trips", "trip_corrections"))
    return ledger.read()


MONTHLY_LEDGER_CLOSE_SQL = f"""
WITH known AS (
    SELECT *, {sql.trunc_to_month("sent_at")} AS since, 'put' AS change_kind FROM {sql.DISTINCT_TRIPS}
    UNION ALL BY NAME
    SELECT *, dropoff_at::DATE AS trip_day, {sql.trunc_to_month("issued_at")} AS since FROM trip_corrections
    WHERE trip_id IS NOT NULL AND change_kind IN ('put', 'void')),
months AS (
    SELECT since AS this_month, lead(since) OVER (ORDER BY since) AS next_month
    FROM known GROUP BY since),
states AS (
    FROM (FROM months JOIN known ON since <= this_month
          QUALIFY row_number() OVER (PARTITION BY this_month, trip_id
                                     ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1)
    WHERE change_kind = 'put' AND trip_day IS NOT NULL
      AND isfinite(distance) AND isfinite(earnings)),
closing AS (SELECT trip_id, this_month, cab_id, trip_day, distance, earnings FROM states),
opening AS (
    SELECT trip_id, next_month, cab_id, trip_day, distance, earnings FROM states
    WHERE next_month IS NOT NULL)
SELECT trip_id, this_month AS posting_month, entry, cab_id, trip_day, distance, earnings
FROM (SELECT 'post' AS entry, * FROM (FROM closing EXCEPT FROM opening)
      UNION ALL SELECT 'reverse', * FROM (FROM opening EXCEPT FROM closing))
"""


def fuel_price_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge all quotes into the price history and return each station's validity periods."""
    history = PriceHistory(spark, folder or new_scratch_path(spark, "price-history"))
    history.catch_up(read_table(spark, data_dir, "fuel_quotes"))
    return history.read()


FUEL_PRICE_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY station_id ORDER BY business_day) AS opens
    FROM {sql.STATION_PRICES}),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY business_day) AS period
    FROM marked)
SELECT station_id, min(business_day) AS valid_from,
       lead(min(business_day)) OVER (PARTITION BY station_id ORDER BY period) AS valid_to,
       min(price) AS price, count(*) AS quoted_days
FROM numbered GROUP BY station_id, period
"""
