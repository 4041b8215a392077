"""Number co-occurrence reports per game, computed from valid draws only."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode, size, xxhash64

from faretally.draws.rules import get_valid_draws
from faretally.functions.numbers import clamp
from faretally.functions.text import join_numbers
from faretally.operators.aggregates import count_by_key, row_count
from faretally.operators.itemsets import frequent_itemsets
from faretally.operators.sketches import estimate_distinct_count, build_distinct_sketch


def pair_frequencies(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each number pair's observed frequency with the frequency expected by chance.

    Pairs are generated within a draw, whose size is fixed by the game's rules, and pre-aggregated
    before the shuffle. A game yields at most ``max_number ** 2 / 2`` rows regardless of draw count.
    """
    larger_numbers = F.slice("values", col("place") + 2, size("values"))
    pairs_df = (
        get_valid_draws(draws, games)
        .select("game_id", "values", posexplode("values").alias("place", "number_a"))
        .select("game_id", "number_a", explode(larger_numbers).alias("number_b"))
    )
    # The expected frequency assumes a uniform distribution over all of a game's possible pairs.
    max_number = col("max_number").cast("double")
    expected_freq = (
        F.sum("freq").over(Window.partitionBy("game_id"))
        * 2
        / (max_number * (max_number - 1))
    )
    return (
        count_by_key(pairs_df, ["game_id", "number_a", "number_b"])
        .join(games, "game_id")
        .select(
            "game_id", "number_a", "number_b", "freq", expected_freq.alias("expected")
        )
        .withColumn("ratio", col("freq") / col("expected"))
    )


def find_repeated_combinations(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Return full combinations drawn more than once in a game, with first and last draw times."""
    return (
        get_valid_draws(draws, games, "drawn_at")
        .groupBy("game_id", join_numbers("values").alias("combination"))
        .agg(
            row_count("freq"),
            F.min("drawn_at").alias("first_drawn_at"),
            F.max("drawn_at").alias("last_drawn_at"),
        )
        .filter(col("freq") > 1)
    )


def estimate_distinct_combinations(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Return each game's exact draw count and approximate count of distinct combinations."""
    estimate = estimate_distinct_count(build_distinct_sketch(xxhash64("values")))
    return (
        get_valid_draws(draws, games)
        .groupBy("game_id")
        .agg(
            row_count("draw_count"),
            clamp(estimate, 1, count("*")).alias("combinations_estimate"),
        )
    )


def find_frequent_itemsets(
    draws: DataFrame,
    games: DataFrame,
    min_count: int = 5,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return itemsets of two or more numbers that meet both ``min_count`` and ``min_support``."""
    itemsets_df = frequent_itemsets(
        get_valid_draws(draws, games), ["game_id"], "values", min_count, min_support
    )
    return itemsets_df.filter(size("itemset") >= 2).select(
        "game_id",
        join_numbers("itemset").alias("number_set"),
        size("itemset").alias("set_size"),
        "freq",
        (col("freq") / col("baskets")).alias("support"),
    )
