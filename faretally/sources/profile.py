"""Profile delimited lines by field position to help validate or infer a layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, posexplode, struct, when

from faretally.functions.numbers import finite_or_null, parse_double
from faretally.functions.text import split_fields
from faretally.operators.aggregates import count_by_key, row_count
from faretally.operators.rows import union_tagged

# Exclude codes such as 12F or 0x1p3, which the parser for known numeric fields would accept.
_NON_DECIMAL_PATTERN = r"[^0-9eE.+\-\x00-\x20]"


def profile_fields(sources: Mapping[str, DataFrame], separator: str = ",") -> DataFrame:
    """Compute exact statistics per ``source`` and ``field_no``, including malformed lines.

    Fields are counted by value first, so each distinct value is parsed only once.
    """
    lines = union_tagged({name: df.select("line") for name, df in sources.items()})
    fields = posexplode(split_fields("line", separator)).alias("field_no", "value")
    value_counts = count_by_key(
        lines.select("source", fields), ["source", "field_no", "value"]
    )
    value, freq = col("value"), col("freq")
    number = when(
        ~value.rlike(_NON_DECIMAL_PATTERN), finite_or_null(parse_double(value))
    )
    return (
        value_counts.withColumn("number", number)
        .groupBy("source", "field_no")
        .agg(
            F.sum(freq).alias("line_count"),
            F.sum(when(value == "", freq).otherwise(0)).alias("empty_count"),
            row_count("distinct_count"),
            min_by(value, struct(-freq, value)).alias("top_value"),
            F.max(freq).alias("top_count"),
            F.sum(when(isnotnull("number"), freq).otherwise(0)).alias("number_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
