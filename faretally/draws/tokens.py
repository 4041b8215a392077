"""Token frequencies in raw draw lines.

Tokens are counted as raw strings, then each distinct token is parsed once. As a result, ``05``
and ``5`` produce two rows with the value 5, unless a report merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, isnotnull, min_by, struct

from faretally.functions.columns import with_columns_once
from faretally.functions.numbers import parse_integer
from faretally.functions.text import tokens
from faretally.operators.aggregates import count_by_key, row_count
from faretally.operators.ranking import build_frequency_order, top_k, top_k_per_key
from faretally.operators.rows import explode_tokens
from faretally.operators.sketches import estimate_frequent_values
from faretally.sources.delimited import (
    REJECTED_COLUMN,
    aggregate_lines,
    parse_valid_lines,
    parse_lines,
    build_rejected_key,
    split_rejected,
)
from faretally.sources.layouts import DRAWS, SAVED_NUMBER_COUNTS
from faretally.sources.scratch import checkpoint


def explode_draw_tokens(draw_lines: DataFrame) -> DataFrame:
    """Explode draw lines into one row per ``token``, skipping malformed lines."""
    return explode_tokens(
        parse_valid_lines(draw_lines, DRAWS).select("numbers"), "numbers"
    )


def count_tokens(draw_lines: DataFrame) -> DataFrame:
    """Count the occurrences of each ``token`` as ``freq``."""
    return count_by_key(explode_draw_tokens(draw_lines), ["token"])


def count_tokens_with_rejects(
    draw_lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``token_counts`` and the malformed lines, from a single pass."""
    exploded_df = (
        parse_lines(draw_lines, DRAWS, strict)
        .withColumn("token", explode_outer(tokens("numbers")))
        .filter(isnotnull("token") | isnotnull("reason"))
    )
    return aggregate_lines(exploded_df, ["token"], [row_count("freq")])


def parse_integer_tokens(df: DataFrame) -> DataFrame:
    """Keep tokens that parse as 32-bit integers and add the parsed value as ``number``."""
    return with_columns_once(df, {"number": parse_integer("token")}).filter(
        isnotnull("number")
    )


def count_numbers(draw_lines: DataFrame) -> DataFrame:
    """Return ``number`` and ``freq`` for each distinct raw token that parses as an integer."""
    return parse_integer_tokens(count_tokens(draw_lines)).select("number", "freq")


def get_top_numbers(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent numbers in order, breaking ties by the smaller number."""
    return top_k(counts.select("number", "freq"), build_frequency_order(), k)


def rank_saved_counts_with_rejects(
    count_lines: DataFrame, k: int = 5, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The top ``k`` of each file of saved counts, and the malformed lines, from a single pass."""
    parsed_df = parse_lines(count_lines, SAVED_NUMBER_COUNTS, strict)
    candidates_df = parsed_df.select(
        "file_name", build_rejected_key(), "number", "freq"
    )
    return split_rejected(
        top_k_per_key(
            candidates_df, ["file_name", REJECTED_COLUMN], build_frequency_order(), k
        )
    )


def count_normalized_numbers(draw_lines: DataFrame) -> DataFrame:
    """Count numbers by parsed value and report how many distinct raw tokens map to each."""
    counts_df = checkpoint(
        parse_integer_tokens(count_tokens(draw_lines))
        .groupBy("number")
        .agg(
            F.sum("freq").alias("freq"),
            row_count("spellings"),
            min_by("token", struct(-col("freq"), "token")).alias("top_spelling"),
        )
    )
    return counts_df.withColumn(
        "share", col("freq") / counts_df.agg(F.sum("freq")).scalar()
    )


def estimate_frequent_tokens(
    draw_lines: DataFrame, min_share: float = 0.01, max_error: float = 0.0004
) -> DataFrame:
    """Estimate the frequent tokens in constant memory, regardless of junk token cardinality."""
    frequent_df = estimate_frequent_values(
        explode_draw_tokens(draw_lines), "token", min_share, max_error
    )
    return frequent_df.withColumnRenamed("total", "total_tokens")
