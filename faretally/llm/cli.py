"""Run a corpus operator on a Parquet table and write the result to a new directory.

    python -m faretally.llm COMMAND INPUT OUTPUT [OPTIONS]

Commands preserve their input columns, so they can be chained.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faretally.llm.decontamination import find_contamination
from faretally.llm.fingerprints import with_fingerprints
from faretally.llm.frames import save
from faretally.llm.html_text import extract_text
from faretally.llm.language import identify_languages, train_language_model
from faretally.llm.mixing import mix_sources
from faretally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from faretally.llm.personal_data import find_personal_data, redact
from faretally.llm.repeats import remove_repeats
from faretally.llm.sharding import assign_shards, write_shards
from faretally.llm.urls import ALLOW, BLOCK, apply_url_rules
from faretally.session import build_session
from faretally.sources.folders import raise_if_exists
from faretally.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Omitted options use the operator's defaults."""
    options = vars(_build_parser().parse_args(argv))
    job, write, input_path, output_path = (
        options.pop(name) for name in ("job", "write", "input", "output")
    )
    spark = build_session("corpus")
    raise_if_exists(spark, output_path)
    with scratch_scope(spark):
        write(job(spark.read.parquet(input_path), **options), output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m faretally.llm", description="Prepare a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, help_text: str, write: Callable = save
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(job=job, write=write)
        return subparser.add_argument

    add_option = add_command(
        "filter-urls", _filter_allowed_pages, "keep the pages whose url the rules allow"
    )
    add_option("--rules", required=True, help="a table of host, path and verdict")
    add_option(
        "--default", choices=[ALLOW, BLOCK], help="the verdict where no rule fits"
    )

    add_command(
        "extract-text", extract_text, "add the visible text of each page's html"
    )

    add_option = add_command(
        "identify-languages", _detect_languages, "add the language of each text"
    )
    add_option(
        "--labelled", help="a table of text and lang to learn from, if not the input"
    )

    add_option = add_command(
        "drop-near-duplicates",
        _deduplicate_documents,
        "keep one of each group of near copies",
    )
    add_option("--shingle-words", type=int, help="the words in a shingle")
    add_option(
        "--threshold-percent", type=int, help="the similarity that links two documents"
    )

    add_option = add_command(
        "remove-repeats", _remove_repeated_spans, "cut passages that also occur earlier"
    )
    add_option(
        "--min-bytes", type=int, help="the length of the shortest passage that is cut"
    )

    add_command("fingerprint", with_fingerprints, "add the fingerprint of each text")

    add_option = add_command(
        "decontaminate", _decontaminate, "drop documents that quote a benchmark"
    )
    add_option("--benchmark", required=True, help="a table of item_id and text")
    add_option(
        "--window-words", type=int, help="how many consecutive words make a quotation"
    )

    add_option = add_command(
        "redact",
        _redact_personal_data,
        "replace personal data by marks such as [EMAIL]",
    )
    add_option(
        "--seeds", help="a table whose column value names further known identifiers"
    )

    add_option = add_command(
        "mix", mix_sources, "repeat and shuffle documents to reach source weights"
    )
    add_option("--weights", type=_parse_weights, help="such as web=1,books=3")
    add_option(
        "--temperature",
        type=float,
        help="without weights: 1 keeps the sizes, more evens them",
    )
    add_option(
        "--epochs",
        type=float,
        help="the size of the mixture, as a multiple of the input",
    )
    add_option("--seed", type=int, help="another seed draws another mixture")

    add_option = add_command(
        "shard", assign_shards, "deal rows into balanced folders", write_shards
    )
    add_option("--shards", type=int, required=True, help="how many folders")
    add_option("--key", help="the column that places a row on the ring")
    add_option(
        "--slack", type=float, help="the share by which a shard may exceed the mean"
    )
    return parser


def _parse_weights(listed: str) -> dict[str, float]:
    entries = (entry.rsplit("=", 1) for entry in listed.split(","))
    return {source: float(weight) for source, weight in entries}


def _filter_allowed_pages(pages: DataFrame, rules: str, **options) -> DataFrame:
    classified_df = apply_url_rules(
        pages, pages.sparkSession.read.parquet(rules), **options
    )
    return classified_df.filter(col("verdict") == ALLOW)


def _detect_languages(docs: DataFrame, labelled: str | None = None) -> DataFrame:
    training_df = docs.sparkSession.read.parquet(labelled) if labelled else docs
    return identify_languages(docs, train_language_model(training_df))


def _deduplicate_documents(docs: DataFrame, **options) -> DataFrame:
    return drop_near_duplicates(docs, SimilarityConfig(**options))


def _remove_repeated_spans(docs: DataFrame, **options) -> DataFrame:
    deduplicated_df = remove_repeats(docs, **options)
    return deduplicated_df.withColumn("text", col("kept_text")).drop(
        "kept_text", "kept_bytes"
    )


def _decontaminate(docs: DataFrame, benchmark: str, **options) -> DataFrame:
    annotated_df = find_contamination(
        docs, docs.sparkSession.read.parquet(benchmark), **options
    )
    return annotated_df.filter(~col("contaminated")).drop(
        "hit_words", "item_ids", "contaminated"
    )


def _redact_personal_data(docs: DataFrame, seeds: str | None = None) -> DataFrame:
    seeds_df = docs.sparkSession.read.parquet(seeds) if seeds else None
    return redact(find_personal_data(docs, seeds_df))
