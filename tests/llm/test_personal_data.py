"""Tests for PII seeds, bootstrapping and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from faretally.llm.personal_data import find_personal_data, redact
from faretally.llm.queries import personal_data_spans
from tests.llm.corpora import (
    assert_passes_columns_through,
    make_documents_df,
    read_records,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force_pii_scan(doc_id, text) -> tuple:
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def collect_pii_matches(spark, texts, **options) -> list[list[tuple]]:
    """Return a list of ``(kind, matched text)`` pairs for each input text."""
    pii_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **options
    ).orderBy("doc_id")
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.spans]
        for row in pii_df.collect()
    ]


def test_sample_documents_yield_only_seed_matches(spark, sample_dir):
    result_df = personal_data_spans(spark, sample_dir)
    docs = read_records(sample_dir, "documents")
    assert_same_rows(
        collect_rows(result_df),
        [brute_force_pii_scan(doc["doc_id"], doc["text"]) for doc in docs],
    )
    assert not any(
        keyword in get_query_plan(result_df) for keyword in ("Python", "Arrow", "RDD")
    )


def test_seeds_in_fuzzed_text_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "1",
        "0",
        "😀",
        "\n",
        "b@c.de",
        "1.2.3",
    ]
    fragments += [
        "256",
        "(",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "0010.0.0.255",
        "٣",
    ]
    rng = random.Random(0)
    records = [(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(1500)]
    result_df = personal_data_spans(spark, write_corpus(tmp_path, documents=records))
    expected = [brute_force_pii_scan(*record)[:-1] for record in records]
    assert_same_rows(collect_rows(result_df.drop("spans")), expected)
    assert all(any(row[column] for row in expected) for column in range(1, 5))


@pytest.mark.parametrize(
    "n_seeds, second_step", [(20, [("identifier", "ZX-99871")]), (12, [])]
)
def test_bootstrapping_learns_patterns_until_confidence_drops_below_threshold(
    spark, n_seeds, second_step
):
    # The handles have confidence 20 / 25 or 12 / 17; "my badge _" gets 4 / 6 of that: 0.53 or 0.47.
    seed_texts = [f"Reach me: user{i}@example.test" for i in range(n_seeds)]
    first_step_texts = [f"reach me @ handle-{i}00" for i in range(4)]
    new_context_texts = [f"my badge handle-{i}00" for i in range(4)]
    other_texts = [
        "😀 My badge: ZX-99871.",
        "lost ZX-99871 today",
        "order QQ-123456",
        "reach me soon",
    ]
    matches = collect_pii_matches(
        spark, first_step_texts + new_context_texts + other_texts + seed_texts
    )
    assert matches[:8] == [[("identifier", f"handle-{i}00")] for i in range(4)] * 2
    assert matches[8:12] == [second_step, second_step, [], []]
    assert matches[12:] == [
        [("email", f"user{i}@example.test")] for i in range(n_seeds)
    ]


def test_learns_no_patterns_from_common_words_mixed_values_or_duplicates(spark):
    common_word_texts = [f"of the user{i}@example.test" for i in range(6)] + [
        "of the people, " * 50
    ]
    mixed_value_texts = [f"see 10.0.0.{i}" for i in range(3)] + [
        f"see page-{i}000" for i in range(5)
    ]
    duplicate_texts = ["write to one@example.test"] * 50
    matches = collect_pii_matches(
        spark,
        [
            *common_word_texts,
            *mixed_value_texts,
            *duplicate_texts,
            "of the AB-123456",
            "write to CD-123456",
        ],
    )
    assert {kind for spans in matches for kind, _ in spans} == {"email", "ip"}


def test_known_identifiers_serve_as_seeds(spark):
    seeds_df = spark.createDataFrame(
        [(f"EMP-000{i}",) for i in range(3)] + [(None,)], "value string"
    )
    matches = collect_pii_matches(
        spark, [f"emp-000{i} clocked in" for i in range(4)], seeds=seeds_df
    )
    assert matches == [[("identifier", f"emp-000{i}")] for i in range(4)]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_runs = ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "a." * 100_000]
    long_runs.append("x@" + "y." * 50_000 + "z")
    same_start_text = "1.2.3.4@example.test"
    repeated_ip_text = "see 10.0.0.1, " * 20_000
    matches = collect_pii_matches(
        spark,
        [
            None,
            "",
            same_start_text,
            same_start_text,
            repeated_ip_text,
            " ; ".join([*long_runs, "a@b.cd"]),
        ],
    )
    assert matches[:4] == [
        [],
        [],
        *[[("email", same_start_text), ("ip", "1.2.3.4")]] * 2,
    ]
    assert matches[4] == [("ip", "10.0.0.1")] * 20_000
    assert matches[5] == [("email", long_runs[-1]), ("email", "a@b.cd")]


@pytest.mark.parametrize("records", [[], [(None, "a@b.cd")]])
def test_handles_empty_table_and_null_id(spark, records):
    spans_df = find_personal_data(make_documents_df(spark, records)).select("spans")
    assert collect_rows(spans_df) == [([("email", 0, 6, 1.0)],)] * len(records)


def test_other_columns_pass_through(spark):
    docs_df = make_documents_df(spark, [(1, "a@b.cd"), (2, "clean")])
    assert_passes_columns_through(find_personal_data, docs_df, ["spans"])


def make_spans_df(spark, cases):
    """Build a DataFrame from ``(text, spans)`` pairs, where each span is ``(kind, start, end)``."""
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    texts, spans = zip(*cases)
    columns = {
        "start": range(len(cases)),
        "text": texts,
        "spans": pa.array(spans, pa.list_(span_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def test_redaction_masks_all_spans_and_preserves_other_text(spark):
    cases = [
        (None, [], None),
        ("", [], ""),
        ("abc", None, "abc"),
        ("abc", [("ip", 0, 3)], "[IP]"),
        ("abc", [("ip", 0, 3)], "[IP]"),
        ("abcd", [("ip", 0, 1), ("card", 1, 3)], "[IP][CARD]d"),
        ("abcdefgh", [("phone", 1, 6), ("ip", 2, 3), ("card", 4, 7)], "a[PHONE]h"),
        ("abcd", [("email", 1, 2), ("card", 1, 3)], "a[EMAIL]d"),
        ("\ufeff😀é1\ufeff😀", [("ip", 3, 4)], "\ufeff😀é[IP]\ufeff😀"),
        (
            "é12 " * 200_000,
            [("ip", i, i + 2) for i in range(1, 800_000, 4)],
            "é[IP] " * 200_000,
        ),
    ]
    spans_df = make_spans_df(spark, [case[:2] for case in cases])
    assert sorted(collect_rows(redact(spans_df))) == [
        (i, case[2]) for i, case in enumerate(cases)
    ]
    assert redact(spans_df.limit(0)).isEmpty()


def test_redacted_samples_match_reference_masking(spark, sample_dir):
    pii_df = find_personal_data(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    expected = []
    for doc_id, text, spans in pii_df.select("doc_id", "text", "spans").collect():
        chars, masked_end = list(text or ""), 0
        for kind, start, end, _ in spans:
            if start >= masked_end:
                chars[start], masked_end = f"[{kind.upper()}]", start + 1
            chars[masked_end:end] = [""] * (end - masked_end)
            masked_end = max(masked_end, end)
        expected.append((doc_id, text and "".join(chars)))
    assert any("[EMAIL]" in (text or "") for _, text in expected)
    assert_same_rows(collect_rows(redact(pii_df).select("doc_id", "text")), expected)
