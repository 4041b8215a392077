"""Validate the raw inputs before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, isnull, when, zeroifnull

from faretally.functions.columns import with_columns_once
from faretally.functions.numbers import has_only_integers
from faretally.jobs.output import QUARANTINE, JobOutput
from faretally.operators.aggregates import count_by_key
from faretally.operators.rows import union_all, union_tagged
from faretally.sources import layouts
from faretally.sources.delimited import (
    BAD_NUMBER,
    MALFORMED_COLUMNS,
    parse_lines,
    build_rejected_key,
    split_rejected,
)
from faretally.sources.lines import Paths, read_lines
from faretally.sources.sinks import write_table

REPORT = "report"


def run_validation(
    spark: SparkSession, trips: Paths, fuel: Paths, draws: Paths, output: str
) -> DataFrame:
    """Return every line that would fail a job in strict mode, with its rejection reason.

    Writes them to the table ``quarantine/``, and the read and rejected counts per source and file
    to the table ``report/``. Each input is read once. Inputs must be all text or all tables.
    """
    out = JobOutput(spark, output, [QUARANTINE, REPORT])
    sources = {
        "taxi": parse_lines(read_lines(spark, trips), layouts.TRIPS),
        "fuel": parse_lines(read_lines(spark, fuel), layouts.FUEL),
        "draw": _check_draw_lines(read_lines(spark, draws)),
    }
    parsed = union_tagged(
        {name: df.select(*MALFORMED_COLUMNS) for name, df in sources.items()}
    )
    keys = ["source", "file_name"]
    counts = count_by_key(
        parsed, [*keys, build_rejected_key(parsed.columns)], "accepted"
    )
    accepted, rejected = split_rejected(counts)
    quarantine = write_table(rejected, out.path(QUARANTINE))

    rejected_count = count_if(isnull("accepted"))
    report = (
        union_all([accepted, quarantine.select(*keys)])
        .groupBy(*keys)
        .agg(
            (zeroifnull(F.sum("accepted")) + rejected_count).alias("lines_read"),
            rejected_count.alias("lines_rejected"),
        )
    )
    write_table(report, out.path(REPORT))
    return quarantine


def _check_draw_lines(draw_lines: DataFrame) -> DataFrame:
    """Parse draw lines, also flagging those with non-integer tokens, which cannot be ranked."""
    reason = coalesce("reason", when(~has_only_integers("numbers"), BAD_NUMBER))
    return with_columns_once(parse_lines(draw_lines, layouts.DRAWS), {"reason": reason})
