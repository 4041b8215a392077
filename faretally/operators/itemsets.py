"""Frequent itemset mining with a per-key support threshold.

MLlib's FP-growth supports only one threshold per table, and builds a frequent item's conditional
tree in a single task. This module uses the level-wise Apriori search of Agrawal and Srikant
(VLDB 1994): each level is one aggregation, with partial counts computed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    monotonically_increasing_id,
    posexplode,
    size,
)

from faretally.operators.aggregates import count_by_key
from faretally.operators.joins import join_lookup
from faretally.operators.rows import union_all
from faretally.sources.scratch import checkpoint, materialize

# An itemset is identified by its parent itemset's ID and the appended item.
_EXTENSION_KEYS = ["parent_id", "item"]


def frequent_itemsets(
    baskets: DataFrame,
    keys: Sequence[str],
    items: str,
    min_count: int,
    min_support: Fraction,
) -> DataFrame:
    """Find each key's itemsets that meet both ``min_count`` and the ``min_support`` fraction.

    ``items`` must be a sorted array column without duplicates. The result contains the keys,
    ``itemset``, its ``freq`` and the key's number of ``baskets``. Itemset size is unbounded.
    """
    distinct_baskets = materialize(count_by_key(baskets, [*keys, items], "weight"))
    level = checkpoint(
        distinct_baskets.groupBy(*keys)
        .agg(F.sum("weight").alias("baskets"), count("*").alias("holders"))
        .withColumn("itemset", array().cast(distinct_baskets.schema[items].dataType))
        .withColumn("set_id", monotonically_increasing_id())
    )
    # One row per extendable itemset and supporting basket, with the basket's remaining suffix.
    projected_baskets = join_lookup(
        distinct_baskets, level.select(*keys, "set_id"), keys
    ).select("set_id", col(items).alias("later"), "weight")
    num_materialized_rows = _sum_support_counts(level)

    results = []
    while True:
        candidates = projected_baskets.select(
            col("set_id").alias("parent_id"),
            posexplode("later").alias("place", "item"),
            "later",
            "weight",
        )
        frequent = checkpoint(
            _build_next_level(candidates, level, keys, min_count, min_support)
        )
        results.append(frequent.select(*keys, "itemset", "freq", "baskets"))
        level = frequent.filter("is_open")
        num_rows = _sum_support_counts(level)
        if num_rows == 0:
            return union_all(results)
        projected_baskets = join_lookup(
            candidates, level.select(*_EXTENSION_KEYS, "set_id"), _EXTENSION_KEYS
        )
        suffix = F.slice("later", col("place") + 2, size("later")).alias("later")
        projected_baskets = projected_baskets.select("set_id", suffix, "weight")
        # Recomputing is cheaper than materializing until the projection is well below its source size.
        if num_rows < num_materialized_rows / 2:
            projected_baskets = materialize(projected_baskets)
            num_materialized_rows = num_rows


def _sum_support_counts(level: DataFrame) -> int:
    return level.agg(F.sum("holders")).first()[0] or 0


def _build_next_level(
    candidates: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    min_count: int,
    min_support: Fraction,
) -> DataFrame:
    """Return the frequent itemsets that extend their parents by one item.

    An itemset is extendable (``is_open``) only if its parent also has a frequent extension with a
    later item. Otherwise none of its own extensions can be frequent.
    """
    counts = candidates.groupBy(*_EXTENSION_KEYS).agg(
        F.sum("weight").alias("freq"), count("*").alias("holders")
    )
    parents = parents.select(
        col("set_id").alias("parent_id"), *keys, "itemset", "baskets"
    )
    has_min_support = (
        col("freq") * min_support.denominator >= col("baskets") * min_support.numerator
    )
    return (
        counts.filter(col("freq") >= min_count)
        .join(parents, "parent_id")
        .filter(has_min_support)
        .withColumn("itemset", concat("itemset", array("item")))
        .withColumn(
            "is_open", col("item") < F.max("item").over(Window.partitionBy("parent_id"))
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
