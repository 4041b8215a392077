"""Queries that run the end-to-end jobs on the raw line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.jobs import draws, trips
from faretally.jobs.validation import run_validation
from faretally.plans import sql
from faretally.sources.scratch import new_scratch_path
from faretally.sources.tables import table_paths


def draw_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each drawn token, as written to ``counter/``."""
    input_paths = table_paths(data_dir, "draw_lines")
    return draws.run_draw_frequencies(
        spark, *input_paths, new_scratch_path(spark, "frequencies")
    )


DRAW_FREQUENCIES_SQL = f"SELECT token, freq FROM {sql.TOKEN_COUNTS}"


def draw_top_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently drawn numbers, as written to ``top5/``."""
    input_paths = table_paths(data_dir, "draw_lines")
    return draws.run_top_numbers(
        spark, *input_paths, new_scratch_path(spark, "top-numbers")
    )


DRAW_TOP_NUMBERS_SQL = f"""
SELECT number, freq FROM {sql.NUMBER_COUNTS} ORDER BY freq DESC, number LIMIT 5
"""


def trip_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total distance and earnings per drop-off day, as written to ``aggregate/``."""
    input_paths = table_paths(data_dir, "trip_lines")
    return trips.run_daily_totals(
        spark, *input_paths, new_scratch_path(spark, "daily-totals")
    )


TRIP_DAILY_TOTALS_SQL = f"SELECT day_key, distance, earnings FROM {sql.DAILY_TOTALS}"


def trip_daily_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily earnings net of fuel cost, as written to ``join/``."""
    input_paths = table_paths(data_dir, "trip_lines", "fuel_lines")
    return trips.run_daily_net(
        spark, *input_paths, new_scratch_path(spark, "daily-net")
    )


TRIP_DAILY_NET_SQL = f"""
SELECT day_key, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM {sql.DAILY_TOTALS} JOIN {sql.DAILY_PRICES} USING (day_key)
"""


def top_numbers_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five numbers for each archived run from its saved counts."""
    input_paths = table_paths(data_dir, "archive_count_lines")
    return draws.run_top_numbers_from_counts(
        spark, *input_paths, new_scratch_path(spark, "saved-top")
    )


TOP_NUMBERS_FROM_SAVED_COUNTS_SQL = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY freq DESC, number)::INT AS pos,
       number, freq
FROM {sql.SAVED_COUNT_ROWS} QUALIFY pos <= 5
"""


def daily_net_from_saved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net earnings for each archived run from its saved totals."""
    input_paths = table_paths(data_dir, "archive_total_lines", "fuel_lines")
    return trips.run_daily_net_from_totals(
        spark, *input_paths, new_scratch_path(spark, "saved-net")
    )


DAILY_NET_FROM_SAVED_TOTALS_SQL = f"""
SELECT file_name, day_key, distance, earnings, price, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM {sql.LATEST_SAVED_TOTALS} JOIN {sql.DAILY_PRICES} USING (day_key)
"""


def trip_totals_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals over only those files that have no malformed line."""
    input_paths = table_paths(data_dir, "trip_lines")
    return trips.run_whole_file_totals(
        spark, *input_paths, new_scratch_path(spark, "whole-files")
    )


TRIP_TOTALS_WHOLE_FILES_SQL = f"""
WITH good AS {sql.TRIP_ROWS}
SELECT day_key, count(*) AS trip_count, count(DISTINCT file_name) AS file_count, {sql.TOTALS_EXPR}
FROM good
WHERE file_name NOT IN (SELECT file_name FROM trip_lines ANTI JOIN good USING (line_id))
GROUP BY day_key
"""


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip, fuel and draw line that would fail a strict-mode job, with the reason."""
    input_paths = table_paths(data_dir, "trip_lines", "fuel_lines", "draw_lines")
    return run_validation(spark, *input_paths, new_scratch_path(spark, "validation"))


MALFORMED_LINE_QUARANTINE_SQL = f"""
WITH checked AS (
    SELECT 'taxi' AS source, line_id, file_name, line, 8 AS needed,
           line_id IN (SELECT line_id FROM {sql.TRIP_ROWS}) AS readable FROM trip_lines
    UNION ALL
    SELECT 'fuel', line_id, file_name, line, 5,
           line_id IN (SELECT line_id FROM {sql.FUEL_ROWS}) FROM fuel_lines
    UNION ALL
    SELECT 'draw', line_id, file_name, line, 2,
           len([t FOR t IN {sql.tokenize(sql.extract_field(1))} IF {sql.to_integer("t")} IS NULL]) = 0
    FROM draw_lines)
SELECT source, line_id, file_name,
       CASE WHEN len(string_split(rtrim(line, ','), ',')) < needed THEN 'too_few_fields'
            WHEN NOT readable THEN 'bad_number' END AS reason,
       line
FROM checked WHERE reason IS NOT NULL
"""
