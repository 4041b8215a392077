"""Number frequency reports per game, computed from valid draws only.

Draws are first aggregated to counts per game and number. All window functions run on these
aggregates, whose size is bounded by the game's rules and the number of calendar periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    var_pop,
    when,
)

from faretally.draws.rules import get_valid_draws
from faretally.functions.dates import month_start
from faretally.operators.aggregates import count_by_key, sum_by_key
from faretally.operators.ranking import (
    top_and_bottom_k_per_key,
    build_frequency_order,
    top_k_per_key,
)


def count_numbers_per_game(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``game_id``, ``number`` and ``freq`` for every number drawn at least once."""
    numbers_df = get_valid_draws(draws, games).select(
        "game_id", explode("values").alias("number")
    )
    return count_by_key(numbers_df, ["game_id", "number"])


def hot_and_cold(draws: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """Return each game's ``k`` most and ``k`` least frequent numbers, including undrawn numbers.

    Among undrawn numbers, only the ``k`` smallest can appear in the result. Each is at most ``k``
    above zero or a drawn number, which avoids enumerating the game's full range.
    """
    number = col("number").cast("bigint")
    candidate_numbers = array_union(
        sequence(number, number + k), sequence(lit(1), lit(k))
    )
    exploded_df = (
        count_numbers_per_game(draws, games)
        .join(games, "game_id")
        .withColumn("candidate", explode(candidate_numbers))
        .filter(col("candidate") <= col("max_number"))
        .select(
            "game_id",
            col("candidate").cast("int").alias("number"),
            when(col("candidate") == number, col("freq")).otherwise(0).alias("freq"),
        )
    )
    candidates_df = sum_by_key(exploded_df, ["game_id", "number"], ["freq"])
    return top_and_bottom_k_per_key(
        candidates_df, ["game_id"], col("freq"), "number", ("hot", "cold"), k
    )


def running_top(draws: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """Return each game's cumulative top ``k`` numbers as of the end of each month with draws."""
    dated_df = get_valid_draws(draws.filter(isnotnull("drawn_at")), games, "drawn_at")
    return rank_numbers_by_period(
        dated_df.withColumn("month_start", month_start("drawn_at")), "month_start", k
    )


def rank_numbers_by_period(
    valid_draws: DataFrame, period_col: str, k: int
) -> DataFrame:
    """Return each game's cumulative top ``k`` numbers as of the end of each period with draws."""
    numbers_df = valid_draws.select(
        "game_id", period_col, explode("values").alias("number")
    )
    game_window = Window.partitionBy("game_id")
    counts_df = (
        count_by_key(numbers_df, ["game_id", "number", period_col])
        .withColumn("step", dense_rank().over(game_window.orderBy(period_col)))
        .withColumn("last_step", F.max("step").over(game_window))
    )
    # Forward-fill each number's cumulative count across the game's periods until it is drawn again.
    number_window = Window.partitionBy("game_id", "number").orderBy("step")
    fill_end_step = coalesce(lead("step").over(number_window) - 1, "last_step")
    step_period = F.max(period_col).over(Window.partitionBy("game_id", "step"))
    cumulative_df = (
        counts_df.withColumns(
            {"freq": F.sum("freq").over(number_window), "until": fill_end_step}
        )
        .withColumn("step", explode(sequence("step", "until")))
        .select("game_id", step_period.alias(period_col), "number", "freq")
    )
    return top_k_per_key(
        cumulative_df, ["game_id", period_col], build_frequency_order(), k
    )


def compute_chi_square(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each game's chi-square goodness-of-fit statistic against a uniform distribution.

    The statistic is corrected for sampling without replacement, giving ``max_number - 1`` degrees
    of freedom for a fair game. It is null if there are no draws or each draw picks every number.
    """
    freq_stats_df = (
        count_numbers_per_game(draws, games)
        .groupBy("game_id")
        .agg(
            count("*").alias("drawn"),
            F.sum("freq").alias("picks"),
            var_pop("freq").alias("variance"),
        )
    )
    k = col("pick_count").cast("bigint")
    m = col("max_number").cast("bigint")
    n_distinct = col("drawn")
    total_picks = col("picks")
    n_undrawn = greatest(m - coalesce(n_distinct, lit(0)), lit(0))
    expected_freq = total_picks / m
    sum_of_squares = (
        n_distinct * (col("variance") + (total_picks / n_distinct - expected_freq) ** 2)
        + n_undrawn * expected_freq**2
    )
    return games.join(freq_stats_df, "game_id", "left").select(
        "game_id",
        when(total_picks > 0, call_function("div", total_picks, k))
        .otherwise(0)
        .alias("draw_count"),
        n_undrawn.cast("int").alias("never_drawn"),
        when(
            (total_picks > 0) & (k != m),
            sum_of_squares / expected_freq * (m - 1) / (m - k),
        ).alias("chi_square"),
    )
