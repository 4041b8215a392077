"""Daily earnings forecasts per fleet.

The forecast is the fleet's typical weekly total multiplied by weekday shares pooled across all
fleets. Both are medians over all previous weeks, with weights that decay exponentially with age.
They adapt to sustained changes but are robust to a single outlier day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from faretally.arguments import require_at_least
from faretally.functions.columns import with_columns_once
from faretally.functions.dates import DAYS_PER_WEEK, iso_date
from faretally.functions.numbers import finite_or_null, is_finite, is_positive
from faretally.operators.aggregates import sum_by_key
from faretally.sources.delimited import parse_valid_lines
from faretally.sources.layouts import TRIPS
from faretally.sources.scratch import checkpoint

FORECAST_FROM = date(2024, 12, 4)

BASELINE_WEEKS = 4

# Half-lives, in weeks, of the weights for a fleet's weekly level and for the weekday shares.
LEVEL_HALF_LIFE = 4
PROFILE_HALF_LIFE = 26


def forecast_earnings(
    trip_lines: DataFrame, start: date = FORECAST_FROM, days: int = 28
) -> DataFrame:
    """Forecast earnings for ``days`` days from ``start``, for each fleet with earlier trips.

    ``baseline_earnings`` is the unweighted daily mean of the last four weeks, for comparison.
    Trips on or after ``start`` are ignored.
    """
    require_at_least(1, days=days)
    start_date = lit(start.isoformat()).cast("date")
    history = checkpoint(_history(trip_lines, start_date))
    shares = lit(_weekday_shares(history))
    recent_earnings = when(
        col("weeks_back") < BASELINE_WEEKS, col("earnings")
    ).otherwise(0.0)
    baseline = (F.sum(recent_earnings) / (BASELINE_WEEKS * DAYS_PER_WEEK)).alias(
        "baseline_earnings"
    )
    fleets = (
        history.groupBy("fleet_id")
        .agg(baseline)
        .join(_weekly_levels(history), "fleet_id")
    )
    forecast = col("median") * get(shares, col("ahead") % DAYS_PER_WEEK)
    return fleets.withColumn("ahead", explode(sequence(lit(0), lit(days - 1)))).select(
        "fleet_id",
        date_add(start_date, "ahead").alias("forecast_day"),
        "baseline_earnings",
        greatest(finite_or_null(forecast), lit(0.0)).alias("forecast_earnings"),
    )


def _history(trip_lines: DataFrame, start_date: Column) -> DataFrame:
    """Sum earnings per fleet and day before ``start_date``, indexing weeks and weekdays from it."""
    trips = parse_valid_lines(trip_lines.filter(isnotnull("fleet_id")), TRIPS)
    valid_trips = trips.filter(is_finite("distance") & is_finite("earnings"))
    daily_totals = sum_by_key(valid_trips, ["fleet_id", "day_key"], ["earnings"])
    age_days = col("age")
    return (
        with_columns_once(
            daily_totals, {"age": datediff(start_date, iso_date("day_key"))}
        )
        .filter(age_days > 0)
        .select(
            "fleet_id",
            floor((age_days - 1) / DAYS_PER_WEEK).cast("int").alias("weeks_back"),
            pmod(-age_days, DAYS_PER_WEEK).alias("weekday"),
            "earnings",
        )
    )


def _weekly_levels(history: DataFrame) -> DataFrame:
    """Return the weighted median of each fleet's weekly earnings since its first trip."""
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    weeks = sum_by_key(history, ["fleet_id", "weeks_back"], ["earnings"])
    weeks = weeks.withColumn("weight", F.pow(decay, "weeks_back"))
    # Represent all weeks without trips as one zero-earnings row with their combined weight.
    total_weight = (1 - F.pow(decay, F.max("weeks_back") + 1)) / (1 - decay)
    empty_weeks = weeks.groupBy("fleet_id").agg(
        lit(0.0).alias("earnings"), (total_weight - F.sum("weight")).alias("weight")
    )
    return _weighted_medians(
        weeks.drop("weeks_back").unionByName(empty_weeks), "fleet_id", "earnings"
    )


def _weekday_shares(history: DataFrame) -> list[float]:
    """Return each weekday's typical share of weekly earnings, falling back to equal shares."""
    by_weekday = [
        when(col("weekday") == day, col("earnings")) for day in range(DAYS_PER_WEEK)
    ]
    daily_shares = (
        history.groupBy("weeks_back")
        .agg(
            F.sum("earnings").alias("total"),
            array(*(zeroifnull(F.sum(earnings)) for earnings in by_weekday)).alias(
                "days"
            ),
        )
        .filter(is_positive("total"))
        .select("*", posexplode("days").alias("weekday", "earnings"))
        .withColumn("share", col("earnings") / col("total"))
        .withColumn("weight", F.pow(0.5, col("weeks_back") / PROFILE_HALF_LIFE))
    )
    medians = dict(_weighted_medians(daily_shares, "weekday", "share").collect())
    shares = [max(medians.get(day, 0.0), 0.0) for day in range(DAYS_PER_WEEK)]
    return [
        share / sum(shares) if sum(shares) else 1 / DAYS_PER_WEEK for share in shares
    ]


def _weighted_medians(weeks: DataFrame, key: str, value: str) -> DataFrame:
    """Return the lower median of ``value`` per key, weighted by ``weight``. Each row is a week."""
    window = Window.partitionBy(key)
    is_upper_half = 2 * F.sum("weight").over(window.orderBy(value)) >= F.sum(
        "weight"
    ).over(window)
    upper_half = weeks.select(key, when(is_upper_half, col(value)).alias(value))
    return upper_half.groupBy(key).agg(F.min(value).alias("median"))
