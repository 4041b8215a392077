"""Small helpers for working with columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. The result is true if there are none."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Catalyst inlines a projected expression into every filter that references it, so expensive
    splitting and parsing would be repeated for each predicate. Generator output is not inlined,
    and a single-row generator still supports whole-stage code generation.
    """
    row_struct = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(row_struct)))
