"""Individual steps of the end-to-end jobs, exposed as standalone queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from faretally.draws.tokens import count_numbers, count_tokens, get_top_numbers
from faretally.jobs.conversions import run_line_sort, run_trip_export, run_typed_import
from faretally.operators import aggregates, ranking, rows
from faretally.plans import sql
from faretally.sources import layouts
from faretally.sources.delimited import Layout, read_delimited
from faretally.sources.lines import read_written_lines
from faretally.sources.scratch import new_scratch_path
from faretally.sources.sinks import write_delimited, write_lines
from faretally.sources.tables import read_table, read_tables, table_path
from faretally.trips.daily import (
    outer_join_daily_prices,
    inner_join_daily_prices,
    with_net_earnings,
)
from faretally.trips.feed import MEASURES, trip_day


def _read_parsed_table(
    spark: SparkSession, data_dir: str, name: str, layout: Layout
) -> DataFrame:
    return read_delimited(spark, table_path(data_dir, name), layout, strict=False)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the draw lines to multiple text files and read them back without skipping any."""
    lines_df = read_table(spark, data_dir, "draw_lines")
    output_dir = new_scratch_path(spark, "lines")
    write_lines(lines_df, output_dir, lines_per_file=math.ceil(lines_df.count() / 4))
    return read_written_lines(spark, output_dir).select("line")


SCAN_LINES_SQL = "SELECT line FROM draw_lines"


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid trip lines into a typed table."""
    input_path = table_path(data_dir, "trip_lines")
    return run_typed_import(
        spark, input_path, new_scratch_path(spark, "typed"), layouts.TRIPS
    )


SCAN_DELIMITED_SQL = f"SELECT line_id, day_key, distance, earnings FROM {sql.TRIP_ROWS}"


def project_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numbers field from each valid draw line."""
    return _read_parsed_table(spark, data_dir, "draw_lines", layouts.DRAWS)


PROJECT_DRAWS_SQL = f"""
SELECT {sql.extract_field(1)} AS numbers FROM draw_lines WHERE contains(rtrim(line, ','), ',')
"""


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the day key, distance and earnings from each valid trip line."""
    return _read_parsed_table(spark, data_dir, "trip_lines", layouts.TRIPS)


PROJECT_TRIPS_SQL = f"SELECT day_key, distance, earnings FROM {sql.TRIP_ROWS}"


def reload_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived counts, parsing both fields as integers so that ``05`` becomes 5."""
    return _read_parsed_table(
        spark, data_dir, "archive_count_lines", layouts.SAVED_NUMBER_COUNTS
    )


RELOAD_TOKEN_COUNTS_SQL = f"SELECT number, freq FROM {sql.SAVED_COUNT_ROWS}"


def reload_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived daily totals from lines with either three or four fields."""
    return _read_parsed_table(
        spark, data_dir, "archive_total_lines", layouts.SAVED_TOTALS
    )


RELOAD_DAILY_TOTALS_SQL = (
    f"SELECT day_key, distance, earnings FROM {sql.SAVED_TOTAL_ROWS}"
)


def sink_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the token counts as tab-separated lines and read them back."""
    output_dir = new_scratch_path(spark, "counts")
    write_delimited(
        count_tokens(read_table(spark, data_dir, "draw_lines")), output_dir, layouts.TAB
    )
    return read_written_lines(spark, output_dir).select("line")


SINK_TAB_SQL = f"SELECT token || {sql.TAB} || freq AS line FROM {sql.TOKEN_COUNTS}"


def sink_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trip days and measures as comma-separated lines and read them back."""
    return run_trip_export(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "export")
    )


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw draw record into one row per token."""
    draws_df = read_table(spark, data_dir, "draws").select(
        "draw_id", "game_id", "numbers"
    )
    return rows.explode_tokens(draws_df, "numbers")


EXPLODE_TOKENS_SQL = (
    f"SELECT draw_id, game_id, unnest({sql.tokenize('numbers')}) AS token FROM draws"
)


def swap_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived counts with the frequency column first, as in ``sorted/`` output."""
    return rows.swap_columns(reload_token_counts(spark, data_dir), "number", "freq")


SWAP_COLUMNS_SQL = f"SELECT freq, number FROM {sql.SAVED_COUNT_ROWS}"


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived totals and fuel prices, tagging each row with its source."""
    return rows.union_tagged(
        {
            "taxi": reload_daily_totals(spark, data_dir),
            "fuel": _read_parsed_table(spark, data_dir, "fuel_lines", layouts.FUEL),
        }
    )


UNION_TAGGED_SQL = f"""
SELECT 'taxi' AS source, day_key, distance, earnings FROM {sql.SAVED_TOTAL_ROWS}
UNION ALL BY NAME SELECT 'fuel' AS source, day_key, price FROM {sql.FUEL_ROWS}
"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token per game in the raw draw records, without normalizing tokens."""
    return aggregates.count_by_key(
        explode_tokens(spark, data_dir), ["game_id", "token"]
    )


COUNT_BY_KEY_SQL = f"""
SELECT game_id, token, count(*) AS freq FROM ({EXPLODE_TOKENS_SQL}) GROUP BY ALL
"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum raw trip measures per cab and day; totals are deterministic and exact to the cent."""
    trips_df = read_table(spark, data_dir, "trips")
    return aggregates.sum_by_key(
        trips_df, ["cab_id", trip_day()], MEASURES, "row_count", scale=2
    )


SUM_BY_KEY_SQL = f"""
SELECT cab_id, dropoff_at::DATE AS trip_day, count(*) AS row_count,
       {sql.sum_in_cents("distance")} AS distance, {sql.sum_in_cents("earnings")} AS earnings
FROM trips GROUP BY ALL
"""


def last_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote and quote count per station and day, without validating prices."""
    quotes_df = read_table(spark, data_dir, "fuel_quotes").drop("sent_at")
    return aggregates.last_by_key(
        quotes_df, ["station_id", "business_day"], "quote_id", "quote_count"
    )


LAST_BY_KEY_SQL = """
SELECT station_id, business_day, quote_id, price, count(*) OVER pair AS quote_count
FROM fuel_quotes WINDOW pair AS (PARTITION BY station_id, business_day)
QUALIFY quote_id = max(quote_id) OVER pair
"""


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drawn numbers by descending frequency."""
    return ranking.sort_by_frequency(
        count_numbers(read_table(spark, data_dir, "draw_lines"))
    )


SORT_BY_FREQUENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY freq DESC, number) AS pos, number, freq FROM {sql.NUMBER_COUNTS}
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently drawn numbers in a single plan, without writing files."""
    return get_top_numbers(count_numbers(read_table(spark, data_dir, "draw_lines")))


TOP_K_SQL = f"SELECT number, freq FROM ({SORT_BY_FREQUENCY_SQL}) WHERE pos <= 5"


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip lines to text files sorted bytewise by day key and return their positions."""
    positions_df = run_line_sort(
        spark, table_path(data_dir, "trip_lines"), new_scratch_path(spark, "sort")
    )
    return positions_df.withColumnRenamed("key", "day_key")


SORT_BY_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(day_key), line_id) AS pos, line_id, day_key
FROM (SELECT line_id, {sql.extract_field(1)} AS day_key FROM trip_lines) WHERE day_key IS NOT NULL
"""


def join_daily_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the daily totals with each day's latest fuel price."""
    return inner_join_daily_prices(
        *read_tables(spark, data_dir, "trip_lines", "fuel_lines")
    )


JOIN_DAILY_FUEL_SQL = f"""
SELECT day_key, distance, earnings, price
FROM {sql.DAILY_TOTALS} JOIN {sql.DAILY_PRICES} USING (day_key)
"""


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join daily totals and prices, then drop rows with null distance, earnings or price."""
    daily_df = outer_join_daily_prices(
        *read_tables(spark, data_dir, "trip_lines", "fuel_lines")
    )
    return rows.filter_complete(daily_df, [*MEASURES, "price"])


FILTER_COMPLETE_SQL = f"""
SELECT * FROM {sql.DAILY_TOTALS} FULL JOIN {sql.DAILY_PRICES} USING (day_key)
WHERE distance IS NOT NULL AND earnings IS NOT NULL AND price IS NOT NULL
"""


def net_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add net earnings to the joined daily totals and fuel prices, without writing files."""
    return with_net_earnings(join_daily_fuel(spark, data_dir))


NET_EARNINGS_SQL = (
    f"SELECT *, {sql.NET_EARNINGS_EXPR} AS net_earnings FROM ({JOIN_DAILY_FUEL_SQL})"
)
