"""Reports on each game's draw sequence, ordered by ``drawn_at`` and then ``draw_id``.

The data can be heavily skewed toward one game, so no window spans all of a game's draws. Draws
are numbered by a distributed sort and then processed in chunks of consecutive positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    size,
)

from faretally.draws.rules import get_valid_draws
from faretally.operators.aggregates import count_by_key, row_count
from faretally.operators.ordering import (
    CHUNK_BITS,
    get_chunk_id,
    partition_for_sort,
    with_position,
    with_previous_value,
)


def add_draw_positions(draws: DataFrame, games: DataFrame) -> DataFrame:
    """Return valid, timestamped draws with a ``pos`` that is consecutive within each game."""
    sort_cols = ["game_id", "drawn_at", "draw_id"]
    dated_df = partition_for_sort(draws.filter(isnotnull("drawn_at")), sort_cols)
    return with_position(
        get_valid_draws(dated_df, games, "drawn_at", order=sort_cols), sort_cols
    )


def compute_number_gaps(
    draws: DataFrame, games: DataFrame, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Compute each number's current gap and longest gap between appearances, measured in draws."""
    chunk_window = Window.partitionBy("number", "chunk", "game_id").orderBy("pos")
    chunk_stats_df = (
        add_draw_positions(draws, games)
        .withColumn("chunk", get_chunk_id("pos", chunk_bits))
        .repartition("chunk")
        .withColumn("number", explode("values"))
        .withColumn("gap", col("pos") - lag("pos").over(chunk_window) - 1)
        .groupBy("chunk", "game_id", "number")
        .agg(
            row_count("freq"),
            F.min("pos").alias("first"),
            F.max("pos").alias("last"),
            F.max("gap").alias("gap_inside"),
            F.max("drawn_at").alias("drawn_at"),
        )
    )
    cross_chunk_window = Window.partitionBy("game_id", "number").orderBy("chunk")
    latest_pos = F.max("last").over(Window.partitionBy("game_id"))
    return (
        chunk_stats_df.withColumn(
            "gap_before", col("first") - lag("last").over(cross_chunk_window) - 1
        )
        .groupBy("game_id", "number")
        .agg(
            F.sum("freq").alias("freq"),
            F.max("drawn_at").alias("last_drawn_at"),
            F.max(greatest("gap_inside", "gap_before")).alias("longest_gap"),
            F.max("last").alias("last"),
        )
        .withColumn("current_gap", latest_pos - col("last"))
        .drop("last")
    )


def overlaps(
    draws: DataFrame, games: DataFrame, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Count draws by overlap with the previous draw, to detect stuck machines and copied draws."""
    numbered_df = add_draw_positions(draws, games).select("pos", "game_id", "values")
    lagged_df = with_previous_value(
        numbered_df, ["game_id"], "values", "previous", chunk_bits
    )
    overlap_size = size(array_intersect("values", "previous")).alias("shared_numbers")
    counts_df = count_by_key(
        lagged_df.filter(isnotnull("previous")), ["game_id", overlap_size], "draw_count"
    )
    game_total = F.sum("draw_count").over(Window.partitionBy("game_id"))
    return counts_df.withColumn("share", col("draw_count") / game_total)
