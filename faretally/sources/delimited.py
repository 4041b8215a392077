"""Parse delimited lines into typed columns by field position.

Spark's CSV reader is unsuitable for these files: it honours quotes, skips blank lines and treats
extra fields as malformed. This parser splits on every separator, ignores extra fields, and tags
each malformed line with a ``reason``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    replace,
    struct,
    when,
)

from faretally.functions.columns import all_of, with_columns_once
from faretally.functions.numbers import parse_double, parse_integer
from faretally.functions.text import has_line_break, split_fields
from faretally.sources.lines import Paths, read_lines
from faretally.sources.scratch import checkpoint

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
LINE_BREAK = "line_break"
MALFORMED_COLUMNS = ("line_id", "file_name", "reason", "line")
REJECTED_COLUMN = "_rejected"

PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "double": parse_double,
    "int": parse_integer,
    "bigint": partial(parse_integer, data_type="bigint"),
}


@dataclass(frozen=True)
class Field:
    """A field at a 0-based position in a line. An optional field is null if it fails to parse."""

    name: str
    position: int
    data_type: str = "string"
    optional: bool = False

    def __post_init__(self) -> None:
        if self.name in MALFORMED_COLUMNS:
            raise ValueError(f"the field name {self.name} is reserved")
        if self.position < 0:
            raise ValueError(f"the position of {self.name} is negative")
        if self.data_type not in PARSERS:
            raise ValueError(
                f"the type of {self.name} must be one of {', '.join(PARSERS)}"
            )


@dataclass(frozen=True)
class Layout:
    """The fields to extract from each line, and the field separator."""

    fields: Sequence[Field]
    separator: str = ","

    def __post_init__(self) -> None:
        if not self.separator:
            raise ValueError("the separator is empty")
        if not self.required:
            raise ValueError("a layout needs at least one required field")
        if len(set(self.names)) < len(self.names):
            raise ValueError("field names must differ")

    @property
    def names(self) -> list[str]:
        """The names of all fields, in declaration order."""
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[Field]:
        """The fields that a valid line must contain."""
        return [field for field in self.fields if not field.optional]


def parse_lines(
    lines: DataFrame, layout: Layout, strict: bool = False, text_key: str | None = None
) -> DataFrame:
    """Add a column for each layout field, and a ``reason`` that is null for valid lines.

    In strict mode the first malformed line fails the query, whichever columns it selects.
    ``text_key`` names a field that will be written as text. A line break in that field, which is
    possible when the input is a line table, makes the line malformed.
    """
    field_count = max(field.position for field in layout.fields) + 1
    last_required_pos = max(field.position for field in layout.required)
    typed_columns = {
        field.name: PARSERS[field.data_type](get("_fields", field.position))
        for field in layout.fields
    }
    # Trailing empty fields are treated as missing.
    tail = array_join(
        F.slice("_fields", last_required_pos + 1, field_count + 1), layout.separator
    )
    has_enough_fields = (get("_fields", last_required_pos) != "") | (
        replace(tail, lit(layout.separator)) != ""
    )
    split_df = lines.withColumn(
        "_fields", split_fields("line", layout.separator, field_count)
    )
    parsed_df = with_columns_once(
        split_df, {**typed_columns, "_short": ~has_enough_fields.eqNullSafe(True)}
    )

    has_required_values = all_of(isnotnull(field.name) for field in layout.required)
    reason = when(col("_short"), TOO_FEW_FIELDS).when(~has_required_values, BAD_NUMBER)
    if text_key:
        reason = reason.when(has_line_break(text_key), LINE_BREAK)
    parsed_df = parsed_df.withColumn("reason", reason).drop("_fields", "_short")
    return fail_on_malformed(parsed_df) if strict else parsed_df


def fail_on_malformed(parsed_df: DataFrame) -> DataFrame:
    """Make the query fail on the first line with a non-null ``reason``."""
    message = format_string(
        "malformed line in %s (%s): %s", "file_name", "reason", "line"
    )
    return parsed_df.filter(
        when(isnull("reason"), True).otherwise(raise_error(message))
    )


def parse_valid_lines(
    lines: DataFrame, layout: Layout, strict: bool = False
) -> DataFrame:
    """Return the lines that match the layout, with its fields added as columns."""
    return parse_lines(lines, layout, strict).filter(isnull("reason")).drop("reason")


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``reason``, using the quarantine table schema."""
    return parsed_df.filter(isnotnull("reason")).select(*MALFORMED_COLUMNS)


def build_rejected_key(columns: Sequence[str] = MALFORMED_COLUMNS) -> Column:
    """Build the ``REJECTED_COLUMN`` key: null for valid lines, otherwise a struct of ``columns``.

    Adding it to an aggregation's grouping keys puts each malformed line in its own group. This
    avoids skew however many there are, and avoids a second scan of the input to find them.
    """
    return when(isnotnull("reason"), struct(*columns)).alias(REJECTED_COLUMN)


def split_rejected(aggregated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Save a reduction by ``rejected_line``, and return its rows and the malformed lines."""
    checkpointed_df = checkpoint(aggregated_df)
    return (
        checkpointed_df.filter(isnull(REJECTED_COLUMN)).drop(REJECTED_COLUMN),
        checkpointed_df.filter(isnotnull(REJECTED_COLUMN)).select(
            f"{REJECTED_COLUMN}.*"
        ),
    )


def aggregate_lines(
    parsed_df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Aggregate valid lines and return malformed lines separately, in a single input scan."""
    return split_rejected(
        parsed_df.groupBy(*keys, build_rejected_key()).agg(*aggregates)
    )


def read_delimited(
    spark: SparkSession, paths: Paths, layout: Layout, strict: bool = True
) -> DataFrame:
    """Read the layout's fields. Fail on malformed lines in strict mode, otherwise skip them."""
    return parse_valid_lines(read_lines(spark, paths), layout, strict).select(
        *layout.names
    )
