"""Backtest whether a game's most frequent numbers predict its next draws better than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_union,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from faretally.draws.numbers import rank_numbers_by_period
from faretally.draws.rules import get_valid_draws
from faretally.functions.dates import day_of
from faretally.operators.aggregates import count_by_key
from faretally.operators.joins import join_lookup
from faretally.sources.scratch import checkpoint, materialize


def backtest_top_numbers(draws: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """Count draws by number of hits against their game's top ``k`` as of the previous day.

    ``expected_count`` assumes uniformly random draws. Draws on a game's first date have no history
    and are excluded. A top list shorter than ``k`` is padded with the smallest undrawn numbers.
    """
    dated_df = get_valid_draws(draws.filter(isnotnull("drawn_at")), games, "drawn_at")
    dated_df = materialize(
        dated_df.select("game_id", day_of("drawn_at").alias("day"), "values")
    )
    rules_df = games.withColumn("n_picks", least(lit(k), "max_number"))
    n_picks = col("n_picks")

    top_numbers = collect_list("number").alias("top")
    daily_top_df = (
        rank_numbers_by_period(dated_df, "day", k)
        .groupBy("game_id", "day")
        .agg(top_numbers)
    )
    picks_df = daily_top_df.join(rules_df, "game_id").select(
        "game_id",
        lead("day").over(Window.partitionBy("game_id").orderBy("day")).alias("day"),
        F.slice(array_union("top", sequence(lit(1), n_picks)), 1, n_picks).alias(
            "picks"
        ),
    )
    backtest_df = join_lookup(dated_df, checkpoint(picks_df), ["game_id", "day"])
    hits = size(array_intersect("picks", "values")).alias("hits")
    hit_counts_df = (
        count_by_key(backtest_df, ["game_id", hits])
        .groupBy("game_id")
        .agg(
            F.sum("freq").alias("n_tested"),
            map_from_entries(collect_list(struct("hits", "freq"))).alias("counts"),
        )
    )
    possible_hits = explode(sequence(lit(0), least(n_picks, "pick_count")))
    return (
        hit_counts_df.join(rules_df, "game_id")
        .withColumn("hits", possible_hits)
        .select(
            "game_id",
            "hits",
            zeroifnull(try_element_at("counts", col("hits"))).alias("draw_count"),
            (col("n_tested") * _hypergeometric_probability()).alias("expected_count"),
        )
    )


def _hypergeometric_probability() -> Column:
    """Compute the hypergeometric probability as a product of one small factor per pick."""
    hits, n_picks, pick_count, max_number = map(
        col, ("hits", "n_picks", "pick_count", "max_number")
    )

    def apply_pick_factor(acc: Column, i: Column) -> Column:
        hit_factor = (n_picks - i) / (i + 1) * (pick_count - i)
        miss_factor = greatest(max_number - pick_count - (i - hits), lit(0))
        return (
            acc * when(i < hits, hit_factor).otherwise(miss_factor) / (max_number - i)
        )

    return aggregate(sequence(lit(0), n_picks - 1), lit(1.0), apply_pick_factor)
