"""Duplicate detection for groups of rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, min_by, xxhash64

from faretally.operators.aggregates import count_by_key
from faretally.operators.joins import join_by_key, join_lookup
from faretally.operators.rows import union_all
from faretally.sources.scratch import checkpoint

_FINGERPRINT_COLUMNS = ["size", "hash_sum"]


def find_duplicate_groups(
    df: DataFrame,
    group: str,
    value: str,
    order_by: str,
    hash_function: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Find groups that contain the same multiset of values as an earlier group.

    The result contains the group, its ``original`` and its ``size``. Among identical groups, the
    original is the one with the smallest value of the unique column ``order_by``.

    Candidates are selected by a hash-sum fingerprint without shuffling any values. Only their rows
    are then compared with the earliest matching group, so hash collisions cannot affect the result.
    """
    rows = df.select(col(group).alias("group"), col(value).alias("value"), order_by)
    pending_groups = checkpoint(
        rows.groupBy("group").agg(
            count("*").alias("size"),
            F.sum(hash_function("value").cast("decimal(19,0)")).alias("hash_sum"),
            F.min(order_by).alias("first_row"),
        )
    )
    duplicates = []
    while True:
        comparisons = checkpoint(
            _verify_duplicate_candidates(
                rows, checkpoint(_find_fingerprint_matches(pending_groups))
            )
        )
        duplicates.append(comparisons.filter("is_copy"))
        # Groups that matched their original only by hash collision may still duplicate each other.
        pending_groups = comparisons.filter(~col("is_copy")).select(
            *pending_groups.columns
        )
        if pending_groups.isEmpty():
            return union_all(duplicates).select(
                col("group").alias(group), "original", "size"
            )


def _find_fingerprint_matches(groups: DataFrame) -> DataFrame:
    """Return groups that share a fingerprint, with the earliest match as ``original``."""
    shared_fingerprints = (
        groups.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            min_by("group", "first_row").alias("original"), count("*").alias("members")
        )
        .filter(col("members") > 1)
    )
    return join_lookup(
        groups, checkpoint(shared_fingerprints.drop("members")), _FINGERPRINT_COLUMNS
    )


def _verify_duplicate_candidates(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return non-original candidates with an ``is_copy`` flag. Assumes group sizes match."""
    is_original = col("group").eqNullSafe(col("original"))
    candidate_rows = join_lookup(
        rows, candidates.select("group", "original"), ["group"]
    )
    counts = checkpoint(count_by_key(candidate_rows, ["group", "original", "value"]))
    expected = counts.filter(is_original).select(
        "original", "value", col("freq").alias("wanted")
    )
    duplicate_flags = (
        join_by_key(
            counts.filter(~is_original), expected, ["original", "value"], "left"
        )
        .groupBy("group")
        .agg(every(col("freq").eqNullSafe(col("wanted"))).alias("is_copy"))
    )
    return join_by_key(candidates, duplicate_flags, ["group"])
