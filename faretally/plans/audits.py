"""Data quality audits for missing, duplicate and conflicting inputs to the daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.plans import sql
from faretally.sources.profile import profile_fields
from faretally.sources.tables import read_table, read_tables
from faretally.trips import audits, corrections, monitoring


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip files that were redelivered under a different name."""
    return audits.find_duplicate_files(read_table(spark, data_dir, "trip_lines"))


RESENT_FILES_SQL = """
SELECT file_name, arg_min(file_name, first_line) OVER (PARTITION BY content) AS original_file,
       len(content) AS line_count
FROM (SELECT file_name, list(line ORDER BY line) AS content, min(line_id) AS first_line
      FROM trip_lines GROUP BY file_name)
QUALIFY file_name <> original_file
"""


def repeated_trip_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate trip lines inflate the daily totals."""
    return audits.compute_duplicate_line_overcount(
        read_table(spark, data_dir, "trip_lines")
    )


REPEATED_TRIP_OVERCOUNT_SQL = f"""
SELECT day_key, count(*) AS line_count, count(*) FILTER (is_extra) AS extra_lines,
       sum(distance) FILTER (is_extra) AS extra_distance,
       sum(earnings) FILTER (is_extra) AS extra_earnings
FROM (SELECT *, row_number() OVER (PARTITION BY line) > 1 AS is_extra FROM {sql.TRIP_ROWS})
GROUP BY day_key HAVING extra_lines > 0
"""


def trip_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival latency of trip records per day."""
    return monitoring.compute_arrival_delays(read_table(spark, data_dir, "trips"))


TRIP_ARRIVAL_DELAYS_SQL = f"""
SELECT trip_day, count(*) AS trip_count, count(*) FILTER (delay <= 3600) AS within_hour,
       count(*) FILTER (delay <= 86400) AS within_day,
       count(*) FILTER (delay <= 604800) AS within_week, max(delay) AS max_delay_seconds
FROM (SELECT trip_day, floor((epoch_us(sent_at) - epoch_us(dropoff_at)) / 1e6)::BIGINT AS delay
      FROM {sql.DISTINCT_TRIPS} WHERE dropoff_at IS NOT NULL)
GROUP BY trip_day
"""


def unmatched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days excluded from net earnings because they have no fuel price or no trips."""
    return audits.find_unmatched_days(
        *read_tables(spark, data_dir, "trip_lines", "fuel_lines")
    )


UNMATCHED_DAYS_SQL = f"""
WITH totals AS {sql.DAILY_TOTALS}, prices AS {sql.DAILY_PRICES}
SELECT day_key, 'price' AS missing, trip_count, earnings, NULL::DOUBLE AS price
FROM totals ANTI JOIN prices USING (day_key)
UNION ALL SELECT day_key, 'trips', 0, NULL, price FROM prices ANTI JOIN totals USING (day_key)
"""


def fuel_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with conflicting fuel prices and the resulting spread in net earnings."""
    return audits.price_conflicts(
        *read_tables(spark, data_dir, "trip_lines", "fuel_lines")
    )


FUEL_PRICE_CONFLICTS_SQL = f"""
SELECT conflicts.*, (max_price - min_price) * (distance / 21.3) AS net_spread
FROM (SELECT day_key, count(DISTINCT price) AS price_count, min(price) AS min_price,
             max(price) AS max_price, arg_max(price, line_id) AS last_price
      FROM {sql.FUEL_ROWS} WHERE isfinite(price) GROUP BY ALL HAVING price_count > 1) AS conflicts
LEFT JOIN {sql.DAILY_TOTALS} USING (day_key)
"""


def missing_fleet_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months missing from each fleet's trip files."""
    return audits.find_missing_fleet_months(read_table(spark, data_dir, "trip_lines"))


MISSING_FLEET_MONTHS_SQL = f"""
WITH months AS (SELECT DISTINCT fleet_id, {sql.trunc_to_month(sql.CALENDAR_DATE_EXPR)} AS m FROM {sql.TRIP_ROWS})
SELECT a.fleet_id, (a.m + INTERVAL 1 MONTH)::DATE AS first_missing,
       (min(b.m) - INTERVAL 1 MONTH)::DATE AS last_missing
FROM months a JOIN months b ON a.fleet_id = b.fleet_id AND b.m > a.m
GROUP BY a.fleet_id, a.m HAVING first_missing <= last_missing
"""


def trip_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries and trips with data quality issues per fleet and month."""
    return monitoring.compute_feed_quality(
        *read_tables(spark, data_dir, "trips", "cabs")
    )


TRIP_FEED_QUALITY_SQL = f"""
SELECT fleet_id, {sql.trunc_to_month("sent_at")} AS sent_month, count(DISTINCT trip_id) AS trip_count,
       count(*) - trip_count AS redeliveries,
       trip_count - count(DISTINCT trip_id) FILTER (
           dropoff_at IS NOT NULL AND isfinite(distance) AND isfinite(earnings)) AS unusable,
       count(DISTINCT trip_id) FILTER (distance <= 0 OR earnings <= 0) AS not_positive,
       count(DISTINCT trip_id) FILTER (dropoff_at < pickup_at) AS ends_before_start,
       count(DISTINCT trip_id) FILTER (pickup_zone IS NULL OR dropoff_zone IS NULL) AS without_route
FROM trips LEFT JOIN cabs USING (cab_id) GROUP BY fleet_id, sent_month
"""


def station_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station prices that deviate from the daily median by more than 10%."""
    return monitoring.find_price_outliers(read_table(spark, data_dir, "fuel_quotes"))


STATION_PRICE_OUTLIERS_SQL = f"""
SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY business_day) AS median_price
FROM {sql.STATION_PRICES} QUALIFY abs(price - median_price) > 0.1 * abs(median_price)
"""


def daily_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trips and earnings removed and added by corrections per day."""
    return corrections.compute_daily_impact(
        *read_tables(spark, data_dir, "trips", "trip_corrections")
    )


DAILY_CORRECTION_IMPACT_SQL = f"""
WITH latest AS {sql.LATEST_CORRECTIONS},
removed AS (
    SELECT trip_day, count(*) AS n, sum(earnings) AS e
    FROM {sql.VALID_TRIPS} SEMI JOIN latest USING (trip_id) GROUP BY ALL),
added AS (
    SELECT trip_day, count(*) AS n, sum(earnings) AS e FROM latest
    WHERE change_kind = 'put' AND trip_day IS NOT NULL AND isfinite(distance) AND isfinite(earnings)
    GROUP BY ALL)
SELECT trip_day, coalesce(removed.n, 0) AS trips_removed,
       coalesce(removed.e, 0) AS earnings_removed, coalesce(added.n, 0) AS trips_added,
       coalesce(added.e, 0) AS earnings_added
FROM removed FULL JOIN added USING (trip_day)
"""


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct trips by the same cab whose time intervals overlap."""
    return monitoring.find_overlapping_trips(read_table(spark, data_dir, "trips"))


OVERLAPPING_TRIPS_SQL = f"""
WITH timed AS (FROM {sql.DISTINCT_TRIPS} WHERE pickup_at < dropoff_at),
shared AS (
    SELECT a.trip_id, cab_id, a.earnings, epoch_us(greatest(a.pickup_at, b.pickup_at)) AS since,
           epoch_us(least(a.dropoff_at, b.dropoff_at)) AS till,
           max(till) OVER (PARTITION BY a.trip_id ORDER BY since, b.trip_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_till
    FROM timed a JOIN timed b USING (cab_id)
    WHERE a.trip_id <> b.trip_id AND a.pickup_at < b.dropoff_at AND b.pickup_at < a.dropoff_at)
SELECT trip_id, cab_id, count(*) AS overlap_count,
       sum(greatest(till - greatest(since, covered_till), 0)) / 1e6 AS shared_seconds, earnings
FROM shared GROUP BY ALL
"""


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field position in the raw trip, fuel and draw lines, including unused ones."""
    tables = read_tables(spark, data_dir, "trip_lines", "fuel_lines", "draw_lines")
    return profile_fields(dict(zip(("taxi", "fuel", "draw"), tables)))


RAW_FIELD_PROFILE_SQL = f"""
WITH lines AS (
    SELECT 'taxi' AS source, line FROM trip_lines
    UNION ALL SELECT 'fuel', line FROM fuel_lines UNION ALL SELECT 'draw', line FROM draw_lines),
fields AS (
    SELECT source, unnest(range(len(string_split(line, ','))))::INT AS field_no,
           unnest(string_split(line, ',')) AS field
    FROM lines),
counts AS (SELECT *, {sql.to_double("field")} AS number, count(*) AS freq FROM fields GROUP BY ALL)
SELECT source, field_no, sum(freq)::BIGINT AS line_count,
       coalesce(sum(freq) FILTER (field = ''), 0)::BIGINT AS empty_count,
       count(*) AS distinct_count, first(field ORDER BY freq DESC, field) AS top_value,
       max(freq) AS top_count,
       coalesce(sum(freq) FILTER (isfinite(number)), 0)::BIGINT AS number_count,
       min(number) FILTER (isfinite(number)) AS min_number,
       max(number) FILTER (isfinite(number)) AS max_number
FROM counts GROUP BY ALL
"""
