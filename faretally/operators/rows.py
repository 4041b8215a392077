"""Operators that reshape or filter rows without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, isnotnull, lit, shiftrightunsigned, xxhash64

from faretally.functions.columns import all_of
from faretally.functions.text import tokens

_HASH_RANGE = 1 << 53


def explode_tokens(df: DataFrame, column: str, name: str = "token") -> DataFrame:
    """Explode a text column into one row per token. Null or blank text produces no rows."""
    other_columns = [other for other in df.columns if other != column]
    return df.select(*other_columns, explode(tokens(column)).alias(name))


def swap_columns(df: DataFrame, first: str, second: str) -> DataFrame:
    """Swap the positions of two columns."""
    swap_map = {first: second, second: first}
    if not swap_map.keys() <= set(df.columns):
        raise ValueError(f"{first} and {second} must both be among {df.columns}")
    return df.select(*(swap_map.get(column, column) for column in df.columns))


def filter_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this retains NaN."""
    return df.filter(all_of(isnotnull(column) for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(sources: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Combine the sources with ``union_all``, prepending a column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag), "*") for name, df in sources.items()
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample keys with probability ``fraction``, retaining all rows of each sampled key.

    Sampling depends only on a hash of the key and the seed, so it is deterministic regardless of
    row order, partitioning and task retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11)
    return df.filter(key_hash < int(fraction * _HASH_RANGE))
