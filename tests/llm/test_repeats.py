"""Tests for the run-length index and passage deduplication against brute-force references."""

import hashlib
import random
import re
from os.path import commonprefix

import pytest

from faretally.llm.queries import repeated_passages
from faretally.llm.repeats import remove_repeats
from faretally.llm.run_index import (
    build_index,
    join_passages,
    matching_statistics,
    suffix_array,
)
from tests.llm.corpora import (
    assert_passes_columns_through,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_records,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_remove_repeats(records, min_bytes: int = 100) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each record, deduplicating in input order."""
    seen, results = set(), []
    for doc_id, text in records:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def run_repeat_removal(spark, records, **options) -> list[tuple]:
    result = remove_repeats(
        make_documents_df(spark, records).repartition(3), **options
    ).collect()
    return [
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    ]


@pytest.mark.parametrize("seed", range(8))
def test_matching_statistics_finds_longest_match_among_smaller_suffixes(seed):
    rng = random.Random(seed)
    texts = [
        bytes(rng.choices(b"a\0\xff", [8, 1, 1], k=1 + seed * n)) for n in range(6)
    ]
    passages = join_passages(texts + texts[: seed % 6])
    symbols = passages.symbols.tolist()
    suffix_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(passages.symbols).tolist() == suffix_order

    pointers, lengths = matching_statistics(build_index(passages), passages, limit=20)
    for previous, position in zip(suffix_order, suffix_order[1:]):
        lcp_length = len(commonprefix([symbols[previous:], symbols[position:]]))
        assert lengths[position] == min(lcp_length, 20)
        assert not lcp_length or pointers[position] == previous


def test_index_grows_by_one_run_per_duplicate():
    text = generate_text(0, 80).encode()
    baseline_runs, duplicated_runs = (
        len(build_index(join_passages([text] * n)).lengths) for n in (1, 50)
    )
    assert duplicated_runs == baseline_runs + 49


def test_repeated_passages_matches_brute_force(spark, sample_dir):
    texts = sorted(
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            i,
            sizes[i],
            sizes[i] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, spans, kept_bytes in brute_force_remove_repeats(texts)
    ]
    assert_same_rows(collect_rows(repeated_passages(spark, sample_dir)), expected)


def test_keeps_first_occurrence_and_duplicates_below_min_bytes(spark):
    passage = "".join(f"{i:04d}" for i in range(25))
    records = [
        (3, f"<{passage}>"),
        (1, passage[:99] + "|"),
        (2, passage),
        (4, "z" * 101),
    ]
    assert sorted(run_repeat_removal(spark, records)) == [
        (1, [], passage[:99].encode() + b"|"),
        (2, [], passage.encode()),
        (3, [(1, 101)], b"<>"),
        (4, [(1, 101)], b"z"),
    ]


def test_deduplicates_frequent_passages_that_overflow_one_block(spark):
    base = generate_text("base", 100)
    line = generate_text("line", 11)
    footer = generate_text("footer", 40)
    texts = [replace_random_words(base, i, 1 + i % 4) for i in range(200)] + [
        "ab" * 20_000,
        "b" * 9000,
    ]
    texts += [
        f"{generate_text(i, 9)} {line} {generate_text(i % 90, 12)} {i} {footer}"
        for i in range(400)
    ]
    random.Random(0).shuffle(texts)
    records = list(enumerate(texts))
    assert_same_rows(
        run_repeat_removal(spark, records, block_bytes=25_600),
        brute_force_remove_repeats(records),
    )


@pytest.mark.parametrize("min_bytes", [8, 30])
def test_deduplicates_short_period_text_with_custom_min_bytes(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", [12, 1], k=n)) for n in range(120)]
    # Runs near min_bytes test self-overlap. Each uses a letter that occurs in no other document.
    texts += [letter * (min_bytes + extra) for extra, letter in enumerate("cdefgh")]
    records = list(enumerate(texts))
    actual = run_repeat_removal(spark, records, min_bytes=min_bytes)
    assert_same_rows(actual, brute_force_remove_repeats(records, min_bytes))


def test_handles_nulls_duplicate_rows_and_long_texts(spark):
    long_text = generate_text("long", 25_000)
    text = generate_text("text", 30)
    ordered_records = [
        (1, None),
        (2, ""),
        (3, long_text + long_text[60_000:70_000]),
        (4, text),
        (5, text),
    ]
    ordered_records += [
        (6, "short"),
        (7, "short"),
        (8, "x" + long_text[1000:]),
        (None, f"{text} more"),
    ]
    expected = brute_force_remove_repeats(ordered_records)
    assert_same_rows(
        run_repeat_removal(spark, [*ordered_records, (4, text)]),
        [*expected, expected[3]],
    )


def test_keeps_one_occurrence_when_different_texts_share_a_doc_id(spark):
    text = generate_text(0, 30)
    actual = run_repeat_removal(spark, [(1, f"a{text}"), (1, f"b{text}")])
    assert sorted(len(kept_bytes) for *_, kept_bytes in actual) == [
        1,
        len(text.encode()) + 1,
    ]


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    text = generate_text(0, 30)
    deduplicated_df = remove_repeats(
        make_documents_df(spark, [(1, f"{text}é"), (2, f"{text}è!")])
    )
    assert dict(collect_rows(deduplicated_df.select("doc_id", "kept_text"))) == {
        1: f"{text}é",
        2: "\ufffd!",
    }


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == []


def test_other_columns_pass_through(spark):
    docs = make_documents_df(
        spark, [(1, generate_text(0, 30)), (2, generate_text(0, 40))]
    )
    added_columns = ["removed_spans", "kept_bytes", "kept_text"]
    assert_passes_columns_through(remove_repeats, docs, added_columns)
