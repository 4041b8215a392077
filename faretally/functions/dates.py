"""Date and duration helpers. Timestamps are TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    ltrim,
    pmod,
    regexp_replace,
    substring_index,
    trunc,
    when,
)

from faretally.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
DAYS_PER_WEEK = 7

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, or return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def calendar_date(day_key: ColumnOrName) -> Column:
    """Parse a day key's first token as ``yyyy-MM-dd`` or ``M/d/yyyy``; return null if invalid."""
    first_token = substring_index(ltrim(day_key), " ", 1)
    mdy_date = regexp_replace(first_token, _MONTH_DAY_YEAR, "$3-$1-$2").try_cast("date")
    return when(first_token.rlike(_MONTH_DAY_YEAR), mdy_date).otherwise(
        iso_date(first_token)
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(timestamp), "week")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, ignoring clock changes such as DST."""
    elapsed = as_column(end) - as_column(start)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), timestamp)


def timestamp_from_micros(micros: int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(f"{_EPOCH} + INTERVAL {micros:d} MICROSECOND")


def whole_periods(micros: Column, period_seconds: int) -> Column:
    """Return the number of whole periods in ``micros``, using integer floor division."""
    period_micros = lit(period_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / (60 * MICROS_PER_SECOND)
