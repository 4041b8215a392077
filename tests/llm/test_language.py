"""Tests for language identification with error-correcting output codes (ECOC)."""

import random
import zlib
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from faretally.llm.language import (
    LanguageModel,
    codewords,
    decode,
    identify_languages,
    train_language_model,
)
from faretally.llm.queries import document_languages
from tests.llm.corpora import (
    assert_passes_columns_through,
    make_documents_df,
    read_records,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

ADDED_COLUMNS = ["lang_pred", "score", "ambiguous", "rejected"]

# Synthetic languages with overlapping alphabets.
ALPHABETS = {f"l{i}": "abcdefghijklmnopαβγδ漢字"[2 * i : 2 * i + 6] for i in range(9)}


def generate_language_text(language: str, seed, n_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(n_words)
    )


def run_language_identification(spark, model, texts):
    docs_df = make_documents_df(spark, [(None, text) for text in texts])
    return collect_rows(identify_languages(docs_df, model).select(ADDED_COLUMNS))


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (i, generate_language_text(language, i), language)
        for language in ALPHABETS
        for i in range(30)
    ]
    invalid_records = [(None, None, "zz"), (1, "123", "zz"), (2, "no label")]
    return train_language_model(
        make_documents_df(spark, records + records[:1] * 99 + invalid_records), 20
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 16, 17])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(n_languages):
    codebook = codewords(n_languages)
    assert all((a != b).mean() > 0.5 for a, b in combinations(codebook, 2))
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decode_corrects_single_bit_error():
    codebook = codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codebook, np.zeros((0, 7)), np.full((4, 7), 1 / 7)
    )
    for language, bit in np.ndindex(codebook.shape):
        margins = 3 * codebook[language] * np.where(np.arange(7) == bit, -1, 1)
        assert decode(margins, uniform_model).argmax() == language


def test_decode_downweights_unreliable_bits_per_language():
    codebook = codewords(4)
    unreliable_bits = np.flatnonzero(codebook[0] != codebook[1])[:2]
    margins = 3 * codebook[1]
    bit_weights = np.full((4, 7), 1 / 7)
    margins[unreliable_bits] *= -1
    tied_scores = decode(
        margins, LanguageModel(list("abcd"), codebook, np.zeros((0, 7)), bit_weights)
    )
    assert tied_scores[0] == pytest.approx(tied_scores[1])
    bit_weights[1] = np.where(np.isin(np.arange(7), unreliable_bits), 0, 1 / 5)
    scores = decode(
        margins, LanguageModel(list("abcd"), codebook, np.zeros((0, 7)), bit_weights)
    )
    # The first language still has two of seven bits wrong, each by a margin of 3.
    assert scores.argmax() == 1 and scores[1] / scores[0] == pytest.approx(
        np.exp(2 * 3 * 2 / 7)
    )


def test_classifies_unseen_texts_in_nine_languages(spark, model):
    assert model.languages == list(ALPHABETS)
    predictions = run_language_identification(
        spark,
        model,
        [generate_language_text(language, "new").upper() for language in ALPHABETS],
    )
    assert [(language, rejected) for language, _, _, rejected in predictions] == [
        (language, False) for language in ALPHABETS
    ]


def test_handles_non_alphabetic_duplicate_and_long_texts(spark, model):
    long_text = f"{generate_language_text('l0', 0, 5000)} {generate_language_text('l5', 0, 200_000)}"
    predictions = run_language_identification(
        spark, model, [None, "", "12 + 3 € ½", long_text, long_text]
    )
    assert predictions[:3] == [("und", 0.0, False, True)] * 3
    assert predictions[3] == predictions[4] and predictions[3][0] == "l5"


def test_tie_is_flagged_ambiguous_and_resolves_to_first_language(spark):
    tied_model = train_language_model(
        make_documents_df(spark, [(1, "abc", "yy"), (2, "abc", "xx")])
    )
    assert run_language_identification(spark, tied_model, ["abc"]) == [
        ("xx", 0.5, True, True)
    ]


def test_handles_single_language_and_empty_models(spark):
    monolingual_model, empty_model = (
        train_language_model(make_documents_df(spark, r))
        for r in ([(1, "abc", "xx")], [])
    )
    assert run_language_identification(spark, monolingual_model, ["def"]) == [
        ("xx", 1.0, False, False)
    ]
    assert run_language_identification(spark, empty_model, ["def"]) == [
        ("und", 0.0, False, False)
    ]
    assert run_language_identification(spark, empty_model, ["1"]) == [
        ("und", 0.0, False, True)
    ]
    assert run_language_identification(spark, monolingual_model, []) == []


def test_other_columns_pass_through(spark, model):
    docs_df = make_documents_df(
        spark, [(1, generate_language_text("l1", 0)), (2, None)]
    )
    assert_passes_columns_through(
        lambda df: identify_languages(df, model), docs_df, ADDED_COLUMNS
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_records(sample_dir, "documents")
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    held_out_ids = {i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2}
    predictions = document_languages(spark, sample_dir).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.97
    )

    relabelled_docs = [
        (
            doc["doc_id"],
            doc["text"],
            "xx" if doc["doc_id"] in held_out_ids else doc["lang"],
        )
        for doc in docs
    ]
    relabelled_dir = write_corpus(tmp_path, documents=relabelled_docs)
    assert_same_rows(
        collect_rows(document_languages(spark, relabelled_dir)), predictions
    )
