"""Anomaly scoring to detect meter faults and overcharging before trips are aggregated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    median,
    when,
)

from faretally.functions.dates import day_of
from faretally.functions.numbers import clamp, is_finite, is_positive
from faretally.models.fares import FareModel, with_basis
from faretally.sources.scratch import materialize
from faretally.trips.feed import MEASURES, deduplicate_trips, with_fleet_id

# Upper bound on the score, also assigned to trips with invalid readings.
MAX_SCORE = 100.0

# Converts the median absolute deviation to a standard deviation, assuming normal errors.
_MAD_TO_SIGMA = 1.4826

_ERROR_STEPS = 1000

# Lower bound on the standard deviation, so that rounding alone does not flag a trip.
_MIN_SPREAD = 0.01

# Lower bound on the expected fare, so that its logarithm is defined.
_MIN_FARE = 0.01

# A drop-off more than this many days from ``sent_at`` indicates a clock reset.
_MAX_DAYS_OFF = 365


def score_trips(trips: DataFrame, cabs: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return one row per trip with ``expected_earnings``, a ``score`` and a nullable ``reason``.

    The score is the absolute log residual of the earnings against the fleet's fitted tariff, in
    robust standard deviations. Invalid readings score ``MAX_SCORE``, and trips missing the
    required readings score 0. ``is_suspicious`` is true for scores at or above ``threshold``.
    """
    readings = materialize(
        with_basis(with_fleet_id(deduplicate_trips(trips), cabs))
        .withColumn("fault", _invalid_reading_reason())
        .select("trip_id", "cab_id", "fleet_id", *MEASURES, "minutes", "basis", "fault")
    )
    model = FareModel.fit(readings.filter(isnull("fault") & is_positive("earnings")))
    expected = col("expected_earnings")
    log_residual = log("earnings") - log(greatest(expected, lit(_MIN_FARE)))
    residuals = model.predict(readings, "expected_earnings").withColumn(
        "excess", when(is_positive("earnings") & expected.isNotNull(), log_residual)
    )
    # Estimate per basis, because fares predicted from a single reading have larger residuals.
    stddevs = (
        residuals.filter(isnotnull("excess"))
        .groupBy("basis")
        .agg(_robust_stddev("excess"))
    )

    z_score = F.abs("excess") / greatest("spread", lit(_MIN_SPREAD))
    score = when(isnull("fault"), clamp(z_score, 0.0, MAX_SCORE)).otherwise(MAX_SCORE)
    is_suspicious = col("score") >= threshold
    direction = when(col("excess") > 0, "overcharged").otherwise("undercharged")
    return (
        residuals.join(broadcast(stddevs), "basis", "left")
        .withColumn("score", score)
        .select(
            "trip_id",
            "cab_id",
            "fleet_id",
            *MEASURES,
            "expected_earnings",
            "score",
            is_suspicious.alias("is_suspicious"),
            when(is_suspicious, coalesce("fault", direction)).alias("reason"),
        )
    )


def _robust_stddev(residual_col: str) -> Column:
    """Return a deterministic, robust estimate of the standard deviation.

    An exact median needs one counter per distinct value, so the residuals are binned first.
    """
    residual_bin = ceil(least(F.abs(residual_col), lit(1.0)) * _ERROR_STEPS)
    return (median(residual_bin) / _ERROR_STEPS * _MAD_TO_SIGMA).alias("spread")


def _invalid_reading_reason() -> Column:
    """Return the reason a trip's readings are invalid, or null. Missing readings are not faults."""

    def is_invalid(measure: str) -> Column:
        return isnotnull(measure) & ~is_positive(measure)

    has_timestamps = isnotnull("pickup_at") & isnotnull("dropoff_at")
    offset_days = F.abs(datediff(day_of("sent_at"), day_of("dropoff_at")))
    return (
        when(is_invalid("distance"), "impossible_distance")
        .when(is_invalid("earnings"), "impossible_earnings")
        .when(offset_days > _MAX_DAYS_OFF, "impossible_date")
        .when(has_timestamps & isnull("minutes"), "impossible_duration")
        .when(is_finite("distance") & (col("basis") == "minutes"), "impossible_speed")
    )
