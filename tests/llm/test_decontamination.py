"""Tests for benchmark decontamination using Wu-Manber multi-pattern search."""

import random

import numpy as np
import pytest

from faretally.llm import wu_manber
from faretally.llm.arrays import common_prefixes, uint64_windows
from faretally.llm.decontamination import find_contamination
from faretally.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from faretally.llm.wu_manber import build_tables, search
from tests.llm.corpora import (
    assert_passes_columns_through,
    make_documents_df,
    generate_text,
    run_duckdb_query,
    make_corpus_df,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

ADDED_COLUMNS = ["n_words", "hit_words", "item_ids", "contaminated"]


def run_contamination_check(spark, docs, items, **options):
    result_df = find_contamination(
        make_documents_df(spark, docs),
        make_corpus_df(spark, "benchmark", items),
        **options,
    )
    return collect_rows(result_df.select("doc_id", *ADDED_COLUMNS))


@pytest.fixture(scope="module")
def repetitive():
    """Build a corpus from a three-word vocabulary, so windows overlap and recur across items."""
    rng = random.Random(0)

    def random_text(n_words):
        words = rng.choices(["a", "A", "ab", "É"], [4, 4, 2, 1], k=n_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0"]) for word in words
        )

    items = list(
        enumerate(map(random_text, [0, 4, 7, 9, 10, 10, 11, 30, 30, 60, 6, 12]))
    )
    return {
        "documents": [(i, random_text(i)) for i in range(80)] + [(80, None)],
        "benchmark": items,
    }


@pytest.mark.parametrize("seed", range(5))
def test_search_finds_all_occurrences(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"ab\0", [9, 1, 1], k=3000))
    lengths = np.array([rng.choice([1, 3, 8, 9, 20, 33, 300]) for _ in range(30)])
    starts = np.array([rng.choice([0, 3000 - n, rng.randrange(2000)]) for n in lengths])
    matches = [
        pair
        for shifts in build_tables(uint64_windows(text), starts, lengths)
        for batch in search(
            uint64_windows(text), shifts, uint64_windows(text), starts, lengths
        )
        for pair in zip(*batch)
    ]
    patterns = list(
        enumerate(text[start : start + n] for start, n in zip(starts, lengths))
    )
    expected = [
        (pos, i)
        for pos in range(3000)
        for i, pattern in patterns
        if text.startswith(pattern, pos)
    ]
    assert sorted(matches) == expected


def test_large_hash_bucket_needs_few_comparisons(monkeypatch):
    patterns = [
        b"the same first words",
        *(b"the same first words %d." % i for i in range(4000)),
    ]
    lengths = np.array([len(pattern) for pattern in patterns])
    source = uint64_windows(b"".join(patterns))
    starts = np.cumsum(lengths) - lengths
    compared_positions = []

    def common_prefixes_spy(text, positions, *args):
        compared_positions.extend(positions)
        return common_prefixes(text, positions, *args)

    monkeypatch.setattr(wu_manber, "common_prefixes", common_prefixes_spy)
    (shifts,) = build_tables(source, starts, lengths)
    text = uint64_windows(b"the same first words 77. the same first words 12")
    matches = [
        hit
        for batch in search(text, shifts, source, starts, lengths)
        for hit in zip(*batch)
    ]
    assert sorted(matches) == [(0, 0), (0, 78), (25, 0)]
    assert len(compared_positions) <= 2 * 12


def test_reports_all_items_sharing_a_template(spark):
    template = generate_text("template", 10)
    items = [(i, f"{template} {generate_text(i, 10)}") for i in range(3000)]
    docs = [(1, template), (2, generate_text(7, 10)), (3, template.rpartition(" ")[0])]
    assert run_contamination_check(spark, docs, items) == [
        (1, 10, list(range(10)), sorted(map(str, range(3000))), True),
        (2, 10, list(range(10)), ["7"], True),
        (3, 9, [], [], False),
    ]


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert_same_rows(
        collect_rows(result_df),
        run_duckdb_query(sample_dir, BENCHMARK_CONTAMINATION_SQL),
    )
    assert result_df.filter("contaminated").count() > 0
    assert "Exchange" not in get_query_plan(result_df)


def test_overlapping_and_short_windows_match_reference_sql(spark, tmp_path, repetitive):
    data_dir = write_corpus(tmp_path, **repetitive)
    expected = run_duckdb_query(data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert_same_rows(collect_rows(benchmark_contamination(spark, data_dir)), expected)


def test_results_match_when_benchmark_exceeds_broadcast_limit(spark, repetitive):
    expected = run_contamination_check(spark, *repetitive.values())
    assert_same_rows(
        run_contamination_check(spark, *repetitive.values(), benchmark_bytes=300),
        expected,
    )


def test_matches_only_full_windows_on_word_boundaries(spark):
    docs = [
        (1, "x ONE two-three, y"),
        (2, "one two"),
        (3, "three"),
        (4, "gone two threes"),
    ]
    assert run_contamination_check(
        spark, docs, [(7, "one two three four")], window_words=3
    ) == [
        (1, 5, [1, 2, 3], ["7"], True),
        (2, 2, [], [], False),
        (3, 1, [], [], False),
        (4, 3, [], [], False),
    ]


def test_handles_nulls_duplicates_and_long_texts(spark):
    items = [
        (10, "leak"),
        (10, "leak"),
        (9, "LEAK"),
        (None, "nameless"),
        (1, None),
        (2, "?!"),
    ]
    docs = [(None, "leak"), (1, None), (2, ""), (3, "nameless"), (3, "nameless")]
    assert run_contamination_check(
        spark, [*docs, (4, generate_text(0, 300_000) + " leak")], items
    ) == [
        (None, 1, [0], ["10", "9"], True),
        (1, 0, [], [], False),
        (2, 0, [], [], False),
        *[(3, 1, [0], [], True)] * 2,
        (4, 300_001, [300_000], ["10", "9"], True),
    ]


def test_handles_empty_tables(spark):
    assert run_contamination_check(spark, [(1, "a b")], []) == [(1, 2, [], [], False)]
    assert run_contamination_check(spark, [], [(1, "a b")]) == []


def test_other_columns_pass_through(spark):
    benchmark_df = make_corpus_df(spark, "benchmark", [(1, "leak")])
    docs_df = make_documents_df(spark, [(1, "a leak"), (2, "clean")])
    assert_passes_columns_through(
        lambda df: find_contamination(df, benchmark_df), docs_df, ADDED_COLUMNS
    )
