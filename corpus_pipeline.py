"""Pipeline that turns raw documents into balanced shards of training data.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
input columns, including extra ones, pass through unchanged regardless of their names. Only the
last stage adds columns: ``shard`` and ``slot``. Every stage processes the full document text and
returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT [--stages FOLDER]
"""

from __future__ import annotations

import argparse
import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from faretally.llm.decontamination import find_contamination
from faretally.llm.frames import private, read_corpus_table, save
from faretally.llm.language import identify_languages, train_language_model
from faretally.llm.mixing import mix_sources
from faretally.llm.near_duplicates import drop_near_duplicates
from faretally.llm.queries import SHARDS
from faretally.llm.sharding import assign_shards, write_shards
from faretally.session import build_session
from faretally.sources.folders import has_success_marker, raise_if_exists
from faretally.sources.scratch import cleanup_scratch, new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

_ORIGINAL = private("original")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on rows with a ``lang`` label and applied to all rows. If there are no
    labels, every text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    identified_df = identify_languages(
        _pack_original_row(docs), train_language_model(docs)
    )
    return _unpack_original_row(identified_df.filter(~col("rejected")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (0.8 similarity, 5-word shingles).

    Rows that share an ID are deduplicated. Rows with no ID or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any ``benchmark`` item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    flagged_df = find_contamination(
        _pack_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_original_row(flagged_df.filter(~col("contaminated")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A document may be sampled zero or more times and keeps its ID. Null is treated as a separate
    source, a null text counts as one byte, and duplicate rows get the same sample count.
    """
    return _unpack_original_row(mix_sources(_pack_original_row(docs), temperature=2.0))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot`` on every row, including null and duplicate rows."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Outputs go to scratch space, or to one subdirectory of ``folder`` per stage. A rerun with the
    same ``folder`` resumes after the last completed stage, so it must use the same input tables.
    A stage's temporary tables are deleted as soon as its output is written.
    """
    folder = folder or new_scratch_path(spark, "pipeline")
    paths = [posixpath.join(folder, name) for name, _ in STAGES]
    n_completed = max(
        (n for n, path in enumerate(paths, 1) if has_success_marker(spark, path)),
        default=0,
    )
    if n_completed:
        docs = spark.read.parquet(paths[n_completed - 1])
    else:
        docs = read_corpus_table(spark, sf_dir, "documents")
    for (name, stage), path in zip(STAGES[n_completed:], paths[n_completed:]):
        raise_if_exists(spark, path)
        with scratch_scope(spark):
            input_df, docs = docs, save(stage(spark, docs, sf_dir), path)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows in, %d out", name, input_df.count(), docs.count())
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so that columns added by an operator cannot overwrite it."""
    return docs.select("*", struct("*").alias(_ORIGINAL))


def _unpack_original_row(docs: DataFrame) -> DataFrame:
    return docs.select(f"{_ORIGINAL}.*")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn documents into shards of training data."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--stages", help="a folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("corpus-pipeline")
    try:
        raise_if_exists(spark, args.output)
        write_shards(run(spark, args.tables, args.stages), args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
