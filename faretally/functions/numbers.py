"""Numeric parsing, validation and formatting. Results are the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    concat,
    floor,
    get,
    greatest,
    isnotnull,
    java_method,
    least,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import DecimalType

from faretally.functions.columns import ColumnOrName, as_column
from faretally.functions.text import TOKEN_SEPARATORS, tokens

# Maximum number of digits before the decimal point for values included in an exact sum.
EXACT_DIGITS = 15

# Matches an invalid character, or a sign that does not directly precede a token's first digit.
_NON_INTEGER_TOKEN = rf"[^0-9+\-{TOKEN_SEPARATORS}]|[+-](?:(?![0-9])|(?<=[0-9].))"


def parse_double(text: ColumnOrName) -> Column:
    """Parse a string as a double, or return null if it is invalid.

    Accepts decimal and scientific notation, ``NaN`` and ``Infinity``, with any sign and padding.
    Unlike a plain cast, it rejects strings such as ``nan`` and ``inf``: exports use them for
    missing values, and a single one would turn an entire daily total into NaN.
    """
    text = as_column(text)
    is_word = text.contains("n") | text.contains("N")
    is_special_value = text.contains("NaN") | text.contains("Infinity")
    return when(~is_word | is_special_value, text.try_cast("double"))


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse unpadded, optionally signed ASCII digits; return null if invalid or on overflow."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def has_non_integer_token(text: ColumnOrName) -> Column:
    """Check whether any token is not an optionally signed ASCII integer, ignoring overflow."""
    return as_column(text).rlike(_NON_INTEGER_TOKEN)


def integer_tokens(text: ColumnOrName) -> Column:
    """Parse a string of only integer tokens into an array. Values beyond 32 bits become null."""
    return tokens(text).try_cast("array<int>")


def has_only_integers(text: ColumnOrName) -> Column:
    """Check whether ``parse_integer`` accepts every token. True if there are no tokens."""
    values = concat(integer_tokens(text), array(lit(0)))
    return ~has_non_integer_token(text) & isnotnull(get(sort_array(values), 0))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and greater than zero. Never returns null."""
    return is_finite(value) & (as_column(value) > 0)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp a value to ``[low, high]``. Null maps to ``low`` and NaN maps to ``high``."""
    return least(greatest(value, lit(low)), lit(high))


def log_bin(value: ColumnOrName, resolution: float) -> Column:
    """Return a value's bin index on an asinh scale (linear below 1, logarithmic above).

    There are ``resolution`` bins per factor of e. Magnitudes above about 1e10 are clamped to the
    outermost bins, so there are at most ``48 * resolution + 1`` bins for any input.
    """
    return floor(clamp(asinh(value), -24.0, 24.0) * resolution)


def exact_sum(value: ColumnOrName, scale: int) -> Column:
    """Compute a deterministic sum that is independent of row order.

    Values are rounded to ``scale`` decimal places (half away from zero) and summed as decimals.
    Non-finite values and values with more than ``EXACT_DIGITS`` integer digits are skipped.
    """
    decimal_value = as_column(value).cast(DecimalType(EXACT_DIGITS + 1 + scale, scale))
    return F.sum(when(F.abs(value) < 10.0**EXACT_DIGITS, decimal_value)).cast("double")


def format_double(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, e.g. ``10.0``, ``1.25E-4``, ``NaN``.

    Before Java 19, casting to string produces extra digits for some values, e.g. 2e23 becomes
    ``1.9999999999999998E23``. The Jackson formatter bundled with Spark avoids this.
    """
    formatter_class = lit("com.fasterxml.jackson.core.io.NumberOutput")
    return when(
        isnotnull(value),
        java_method(formatter_class, lit("toString"), value, lit(True)),
    )
