"""Tests for report parameters that the named queries leave at their defaults."""

import pytest

from faretally.draws import numbers
from faretally.plans import audits, draws, earnings
from faretally.sources.tables import read_tables
from faretally.trips import cabs, daily, fleets, series
from faretally.trips.audits import price_conflicts
from tests.support import assert_matches_sql

LINE_INPUTS = ("trip_lines", "fuel_lines")
FEED_INPUTS = ("trips", "fuel_lines")


@pytest.mark.parametrize(
    ("report", "tables", "statement"),
    [
        (series.net_per_trip, FEED_INPUTS, earnings.TRIP_NET_EARNINGS_SQL),
        (
            series.net_with_carried_price,
            FEED_INPUTS,
            earnings.DAILY_NET_CARRIED_PRICE_SQL,
        ),
        (
            daily.net_by_calendar_date,
            LINE_INPUTS,
            earnings.DAILY_NET_CALENDAR_DATES_SQL,
        ),
        (daily.net_by_price_area, LINE_INPUTS, earnings.DAILY_NET_BY_PRICE_AREA_SQL),
        (daily.restatements, LINE_INPUTS, earnings.DAILY_NET_RESTATEMENTS_SQL),
        (price_conflicts, LINE_INPUTS, audits.FUEL_PRICE_CONFLICTS_SQL),
        (fleets.best_and_worst_days, LINE_INPUTS, earnings.BEST_AND_WORST_DAYS_SQL),
        (
            fleets.net_rollup,
            ("trips", "cabs", "fuel_lines"),
            earnings.FLEET_NET_ROLLUP_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_fuel_economy_is_configurable_and_validated(
    spark, awkward_dir, report, tables, statement
):
    inputs = read_tables(spark, awkward_dir, *tables)
    result = report(*inputs, distance_per_unit=7.5)
    assert_matches_sql(result, awkward_dir, statement.replace("21.3", "7.5"))
    with pytest.raises(ValueError, match="positive"):
        report(*inputs, distance_per_unit=0)


@pytest.mark.parametrize(
    ("report", "tables", "statement"),
    [
        (numbers.hot_and_cold, ("draws", "games"), draws.GAME_HOT_COLD_NUMBERS_SQL),
        (numbers.running_top, ("draws", "games"), draws.RUNNING_TOP_NUMBERS_SQL),
        (series.top_routes, ("trips",), earnings.MONTHLY_TOP_ROUTES_SQL),
        (fleets.best_and_worst_days, LINE_INPUTS, earnings.BEST_AND_WORST_DAYS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_top_k_limit_is_configurable_and_validated(
    spark, awkward_dir, report, tables, statement
):
    inputs = read_tables(spark, awkward_dir, *tables)
    result = report(*inputs, k=11)
    assert_matches_sql(result, awkward_dir, statement.replace("pos <= 5", "pos <= 11"))
    with pytest.raises(ValueError, match="at least 1"):
        report(*inputs, k=0)


def test_shift_break_threshold_is_configurable(spark, awkward_dir):
    result = cabs.shifts(*read_tables(spark, awkward_dir, "trips"), break_seconds=900)
    assert_matches_sql(
        result, awkward_dir, earnings.CAB_SHIFTS_SQL.replace("2 HOUR", "15 MINUTE")
    )
