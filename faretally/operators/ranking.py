"""Ranking and top-k operators. Each task selects its local top rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, explode, lit, rank, row_number, when

from faretally.arguments import require_at_least
from faretally.functions.columns import ColumnOrName
from faretally.operators.ordering import with_position


def build_frequency_order(
    freq: str = "freq", tie_break: str = "number"
) -> list[Column]:
    """Return sort expressions for descending frequency, then ascending ``tie_break``."""
    return [desc(freq), asc(tie_break)]


def sort_by_frequency(
    df: DataFrame, freq: str = "freq", tie_break: str = "number"
) -> DataFrame:
    """Rank all rows using ``build_frequency_order`` and prepend the rank as ``pos``."""
    return with_position(df, build_frequency_order(freq, tie_break))


def top_k(df: DataFrame, sort_keys: Sequence[ColumnOrName], k: int = 5) -> DataFrame:
    """Return the first ``k`` rows in sort order. Tied rows beyond the limit are dropped."""
    require_at_least(1, k=k)
    return df.orderBy(*sort_keys).limit(k)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[ColumnOrName],
    k: int = 5,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per key, with their rank as ``pos``.

    With ``keep_ties``, tied rows share a rank and are all retained.
    """
    require_at_least(1, k=k)
    rank_expr = rank() if keep_ties else row_number()
    other_columns = [column for column in df.columns if column not in keys]
    position = rank_expr.over(Window.partitionBy(*keys).orderBy(*sort_keys)).alias(
        "pos"
    )
    return df.select(*keys, position, *other_columns).filter(col("pos") <= k)


def top_and_bottom_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    score: Column,
    tie_break: str,
    side_labels: tuple[str, str],
    k: int = 5,
) -> DataFrame:
    """Return the top and bottom ``k`` rows per key, with ``side`` taken from ``side_labels``.

    ``pos`` starts at the highest score for the top rows and the lowest for the bottom rows.
    Ties on both sides are broken by ascending ``tie_break``.
    """
    labeled_df = df.withColumn("side", explode(lit(list(side_labels))))
    signed_score = when(col("side") == side_labels[0], score).otherwise(-score)
    return top_k_per_key(
        labeled_df, [*keys, "side"], [signed_score.desc(), tie_break], k
    )
