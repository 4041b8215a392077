"""Helpers for splitting text into fields and tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_join, array_remove, lit, replace, split

from faretally.functions.columns import ColumnOrName, as_column

# The only characters that separate tokens. Vertical tabs and non-breaking spaces are excluded.
TOKEN_SEPARATORS = " \t\n\r\f"

_REGEX_SYNTAX = re.compile(r"[\\.^$|?*+()\[\]{}]")


def split_fields(
    line: ColumnOrName, separator: str, max_splits: int | None = None
) -> Column:
    """Split a line into fields, at most ``max_splits`` times if set. Quoting is not supported."""
    # Escape only regex metacharacters: Spark skips the regex engine for a plain character.
    pattern = _REGEX_SYNTAX.sub(r"\\\g<0>", separator)
    return split(line, pattern, -1 if max_splits is None else max_splits + 1)


def tokens(text: ColumnOrName) -> Column:
    """Split a string on ``TOKEN_SEPARATORS`` and drop empty tokens. Null input returns null."""
    for separator in TOKEN_SEPARATORS.replace(" ", ""):
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def has_line_break(text: ColumnOrName) -> Column:
    """Check whether a string contains LF or CR, either of which would end a line in a file."""
    return as_column(text).contains("\n") | as_column(text).contains("\r")


def percent_encode(text: ColumnOrName, characters: str) -> Column:
    """Percent-encode the given ASCII characters in a string, e.g. a comma becomes ``%2C``."""
    for character in characters:
        text = replace(text, lit(character), lit(f"%{ord(character):02X}"))
    return as_column(text)


def join_numbers(numbers: ColumnOrName) -> Column:
    """Join an array of integers into a space-separated string."""
    return array_join(as_column(numbers).cast("array<string>"), " ")
