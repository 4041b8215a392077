"""Jobs that count and rank drawn numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from faretally.arguments import require_at_least
from faretally.draws.tokens import (
    rank_saved_counts_with_rejects,
    count_tokens_with_rejects,
    get_top_numbers,
)
from faretally.jobs.output import JobOutput
from faretally.operators.ordering import sort_by_key
from faretally.operators.rows import swap_columns
from faretally.sources import layouts
from faretally.sources.delimited import select_malformed_lines, parse_lines
from faretally.sources.lines import Paths, read_lines

# Output subfolders.
COUNTER = "counter"
SORTED = "sorted"
TOP = "top"


def run_draw_frequencies(
    spark: SparkSession,
    draws: Paths,
    output: str,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Count how often each token was drawn.

    Writes ``counter/`` as ``token TAB freq``, sorted by token in byte order.
    """
    out = JobOutput(spark, output, [COUNTER], ["draws"], resume)
    if out.lacks(COUNTER):
        _write_token_counts(read_lines(spark, draws), out, strict)
    return out.read_text(COUNTER, layouts.SAVED_TOKEN_COUNTS)


def run_top_numbers(
    spark: SparkSession,
    draws: Paths,
    output: str,
    k: int = 5,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Find the most frequently drawn numbers.

    Writes ``counter/`` with every token, then ``sorted/`` as ``freq TAB number`` and ``top5/`` as
    ``number TAB freq``. Non-integer tokens are treated as malformed. A non-default ``k`` writes
    ``sorted<k>/`` and ``top<k>/``, so a resumed run never reuses a shorter ranking.
    """
    require_at_least(1, k=k)
    sorted_folder = SORTED if k == 5 else f"{SORTED}{k}"
    top_folder = f"{TOP}{k}"
    out = JobOutput(
        spark, output, [COUNTER, sorted_folder, top_folder], ["draws", "tokens"], resume
    )
    if out.lacks(top_folder):
        if out.lacks(sorted_folder):
            if out.lacks(COUNTER):
                _write_token_counts(read_lines(spark, draws), out, strict)
            counts = _reload_counts(out.read_lines(COUNTER), out, strict)
            ranking = swap_columns(get_top_numbers(counts, k), "number", "freq")
            out.write_text(sorted_folder, ranking, layouts.TAB)
        saved_ranking = out.read_text(sorted_folder, layouts.SAVED_RANKING)
        out.write_text(top_folder, get_top_numbers(saved_ranking, k), layouts.TAB)
    return out.read_text(top_folder, layouts.SAVED_NUMBER_COUNTS)


def run_top_numbers_from_counts(
    spark: SparkSession, counts: Paths, output: str, k: int = 5, strict: bool = False
) -> DataFrame:
    """Rank the counts saved by earlier runs, per file, without reading the original draws.

    Writes ``top5/`` (``top<k>/``) as ``file_name TAB pos TAB number TAB freq``.
    """
    require_at_least(1, k=k)
    top_folder = f"{TOP}{k}"
    out = JobOutput(spark, output, [top_folder], ["counts"])
    ranking, rejected = rank_saved_counts_with_rejects(
        read_lines(spark, counts), k, strict
    )
    out.quarantine("counts", rejected)
    out.write_text(top_folder, ranking, layouts.TAB)
    return ranking


def _write_token_counts(draw_lines: DataFrame, out: JobOutput, strict: bool) -> None:
    counts, rejected = count_tokens_with_rejects(draw_lines, strict)
    out.quarantine("draws", rejected)
    out.write_text(COUNTER, sort_by_key(counts, ["token"]), layouts.TAB)


def _reload_counts(count_lines: DataFrame, out: JobOutput, strict: bool) -> DataFrame:
    parsed = parse_lines(count_lines, layouts.SAVED_NUMBER_COUNTS, strict)
    out.quarantine("tokens", select_malformed_lines(parsed))
    return parsed.filter(isnull("reason"))
