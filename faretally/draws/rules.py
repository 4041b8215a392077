"""Draw validation: a valid draw has ``pick_count`` distinct numbers from 1 to ``max_number``.

The feed redelivers some draws as exact duplicate rows. Each ``draw_id`` is counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from faretally.functions.columns import with_columns_once
from faretally.functions.numbers import has_non_integer_token, integer_tokens
from faretally.operators.joins import join_lookup
from faretally.operators.ordering import deduplicate_rows


def check_draws(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Add the game's rules, the sorted ``values`` and the first violated rule as ``reason``."""
    values = integer_tokens(coalesce("numbers", lit("")))
    rules_df = games.select("game_id", "pick_count", "max_number")
    parsed_df = with_columns_once(draws, {"values": sort_array(values)})
    return join_lookup(parsed_df, rules_df, ["game_id"], "left").withColumn(
        "reason", _first_violated_rule()
    )


def _first_violated_rule() -> Column:
    size = F.size("values")
    # Integers that overflow 32 bits are parsed as null, and nulls sort first.
    in_range = (get("values", 0) >= 1) & (array_max("values") <= col("max_number"))
    return (
        when(isnull("pick_count"), "unknown_game")
        .when(size == 0, "no_numbers")
        .when(has_non_integer_token("numbers"), "not_integer")
        .when(~in_range.eqNullSafe(True), "out_of_range")
        .when(size != col("pick_count"), "wrong_count")
        .when(F.size(array_distinct("values")) < size, "repeated_number")
    )


def find_rule_violations(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Return the draws that fail validation and would distort the frequencies."""
    return (
        check_draws(draws, games)
        .filter(isnotnull("reason"))
        .select("draw_id", "game_id", F.size("values").alias("token_count"), "reason")
        .distinct()
    )


def get_valid_draws(
    draws: DataFrame, games: DataFrame, *extra_cols: str, order: Sequence[str] = ()
) -> DataFrame:
    """Return distinct valid draws: ``draw_id``, ``game_id``, sorted ``values`` and ``extra_cols``.

    ``order`` lists the columns that the caller sorts by downstream; see ``deduplicate_rows``.
    """
    valid_df = check_draws(draws, games).filter(isnull("reason"))
    return deduplicate_rows(
        valid_df.select("draw_id", "game_id", "values", *extra_cols), order
    )
