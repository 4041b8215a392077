"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    create_map,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from faretally.llm.frames import document_size, private, save, uniform
from faretally.operators.joins import join_lookup
from faretally.operators.ordering import sort_by_key

_SOURCE, _TARGET, _SEED, _ORIGIN = map(private, ("source", "target", "seed", "origin"))

# A Poisson count is over this many standard deviations from its mean with probability < 2 ** -53.
_DEVIATIONS = 9

# For means at least this large, start summing near the mean because exp(-mean) nears underflow.
_LARGE_MEAN = 500

# Generate each document's copies in batches of this size to bound the row size.
_COPY_BATCH_SIZE = 1000


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's ``size`` in bytes, ``target_weight`` and sampling ``rate``.

    The target size of the mixture is ``epochs`` times the input size. Without ``weights``, a
    source's weight is ``size ** (1 / temperature)``. Null is treated as a separate source. Sources
    missing from ``weights`` get 0, and weights are normalized to sum to 1 over the sources present.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    sizes = save(docs.groupBy("source").agg(F.sum(document_size()).alias("size")))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    target_weight = weight / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / col("size")
    return sizes.withColumns({"target_weight": target_weight, "rate": rate})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies.

    The mean is the rate from ``compute_sampling_rates``, so each source's expected fraction of the
    bytes equals its weight. Adds ``target_weight``, ``rate``, ``n_copies``, ``copy`` (zero-based)
    and ``shuffle_key``, the global sort key. Existing columns with these names are overwritten;
    other columns pass through.

    The copy count depends only on the seed, the rate, ``doc_id`` and the full ``text``; both
    columns are nullable. Identical texts with different ids are therefore sampled independently,
    while duplicate rows each get the same count. A null or empty text counts as one byte. The
    output is empty if the input is empty or all weights are 0.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs).select(
        col("source").alias(_SOURCE), struct("target_weight", "rate").alias(_TARGET)
    )
    seeded = docs.withColumns(
        {_SOURCE: col("source"), _SEED: xxhash64(lit(seed), "doc_id", "text")}
    )
    target = col(_TARGET)
    with_counts = join_lookup(seeded, rates, [_SOURCE]).withColumns(
        {
            "target_weight": target["target_weight"],
            "rate": target["rate"],
            "n_copies": poisson_quantile(uniform(col(_SEED)), target["rate"]),
        }
    )
    batch_start = col("copy")
    last_index = col("n_copies") - 1
    batch_starts = when(
        last_index >= 0, sequence(lit(0), last_index, lit(_COPY_BATCH_SIZE))
    )
    copy_indices = sequence(
        batch_start, least(batch_start + _COPY_BATCH_SIZE - 1, last_index)
    )
    copies = with_counts.withColumn("copy", explode(batch_starts)).withColumn(
        "copy", explode(copy_indices)
    )
    # Salt the sort key with the input partition id so identical rows don't all land in one task.
    sort_keys = {"shuffle_key": xxhash64(_SEED, "copy"), _ORIGIN: spark_partition_id()}
    shuffled = sort_by_key(copies.withColumns(sort_keys), list(sort_keys))
    return shuffled.drop(_SOURCE, _TARGET, _SEED, _ORIGIN)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``."""
    half_width = _DEVIATIONS * sqrt(mean)
    is_large = mean >= _LARGE_MEAN
    lower = when(is_large, floor(mean - half_width)).otherwise(0)
    upper = ceil(mean + half_width) + _DEVIATIONS
    log_factorial = (
        lower * (log(lower) - 1) + log(2 * math.pi * lower) / 2 + 1 / (12 * lower)
    )
    initial_pmf = exp(
        when(is_large, lower * log(mean) - log_factorial).otherwise(0) - mean
    )

    def build_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * mean / count
        quantile_found = acc["total"] > probability
        return when(quantile_found, acc).otherwise(
            build_state(count, pmf, acc["total"] + pmf)
        )

    initial_state = build_state(lower, initial_pmf, initial_pmf)
    return aggregate(sequence(lower + 1, upper), initial_state, add_term)["count"]


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = create_map(
        *(lit(value) for entry in source_weights.items() for value in entry)
    )
    source = col("source").cast("string")
    mapped_weight = zeroifnull(
        try_element_at(weight_map.cast("map<string, double>"), source)
    )
    return when(source.isNull(), float(weights.get(None, 0))).otherwise(mapped_weight)
