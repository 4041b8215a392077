"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from faretally.llm.frames import read_corpus_table, save
from faretally.sources.folders import exists
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

STAGES = dict(corpus_pipeline.STAGES)
RESULT_COLUMNS = [
    "score",
    "rejected",
    "kept",
    "contaminated",
    "n_words",
    "rate",
    "copy",
]

LEAK = generate_text("leak", 12)
RECORDS = [
    (1, None, "aa", None),
    (2, "", None, "web"),
    (3, "1234 ...", "aa", "web"),
    *[(4, generate_text(4, 100), "aa", "web")] * 2,
    (5, replace_random_words(generate_text(4, 100), 0, 1), "aa", "books"),
    (6, f"{generate_text(6, 50)} {LEAK}", "aa", "web"),
    (7, generate_text(7, 100_000), None, None),
    (8, "xyzzy wyxz zyx", "zz", "books"),
    (None, generate_text(9, 20), None, "web"),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=RECORDS, benchmark=[(1, LEAK)]
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [4, 4, 5, 6, 7, 8, None]),
        ("near_dedup", [1, 2, 3, 4, 6, 7, 8, None]),
        ("decontamination", [1, 2, 3, 4, 4, 5, 7, 8, None]),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_columns(
    spark, corpus_dir, stage, kept
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, RECORDS), *RESULT_COLUMNS
    )
    rows_by_id = {row[0]: row for row in collect_rows(docs_df)}
    result_df = STAGES[stage](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert get_query_plan(result_df).count("ArrowEvalPython") <= 1
    assert_same_rows(collect_rows(result_df), [rows_by_id[doc_id] for doc_id in kept])


def test_mixing_and_sharding_preserve_input_columns(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, RECORDS), *RESULT_COLUMNS
    )
    mixed_df, sharded_df = (
        STAGES[stage](spark, docs_df, corpus_dir) for stage in ("mixing", "sharding")
    )
    input_rows = collect_rows(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.count() > len(RECORDS)
    assert all(row in input_rows for row in collect_rows(mixed_df))
    assert_same_rows(collect_rows(sharded_df.drop("shard", "slot")), input_rows)


def test_main_writes_filtered_shards_and_refuses_to_overwrite(
    spark, corpus_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    corpus_pipeline.main([corpus_dir, output_dir])
    ids = {row.doc_id for row in spark.read.parquet(output_dir).collect()}
    assert {4, 8} <= ids <= {4, 7, 8, None}
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([corpus_dir, output_dir])


def test_failed_run_resumes_and_cleans_up_intermediate_tables(
    spark, corpus_dir, tmp_path, monkeypatch
):
    calls, intermediate_files = [], []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            filtered_df = save(docs_df.filter(f"doc_id != {doc_id}"))
            intermediate_files.extend(filtered_df.inputFiles())
            return (
                filtered_df.filter("raise_error('interrupted') IS NULL")
                if len(calls) == 2
                else filtered_df
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(4), make_drop_stage(7)],
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    for _ in range(2):
        resumed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        assert sorted(row.doc_id for row in resumed_df.collect()) == [2, 3, 5, 6, 8]
    assert calls == [1, 4, 4, 7]
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )


def test_run_matches_applying_stages_sequentially(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    counts = []
    for stage in STAGES.values():
        docs_df = save(stage(spark, docs_df, sample_dir))
        counts.append(docs_df.count())
    assert (
        counts[0] >= 995
        and counts[0] > counts[1] > counts[2] > 750
        and counts[3] == counts[4]
    )
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, sample_dir)), collect_rows(docs_df)
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
