"""Tests for SuperMinHash, link verification and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from faretally.llm.arrays import hash_to_range, mix_hash
from faretally.llm.components import connected_components
from faretally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from faretally.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from faretally.llm.shingles import ShingleSets, build_shingle_sets
from faretally.llm.superminhash import compute_signatures
from faretally.llm.verification import find_spanning_links
from faretally.operators.joins import join_by_key, join_lookup
from faretally.session import configured
from tests.llm.corpora import (
    assert_passes_columns_through,
    make_documents_df,
    replace_random_words,
    jaccard_similarity,
    generate_text,
    get_shingles,
    run_duckdb_query,
    generate_words,
)
from tests.support import assert_same_rows, recorded_plans, collect_rows


def brute_force_groups(texts: dict[int, str], width: int) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


def compute_reference_signature(hashes: np.ndarray, n_slots: int) -> list[int]:
    """Compute a SuperMinHash signature with a full permutation per element (no early stopping)."""
    signature = [1 << 64] * n_slots
    for element in hashes.reshape(-1, 1):
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            rank_hash = mix_hash(element, rank)
            swap_index = rank + int(hash_to_range(rank_hash, n_slots - rank)[0])
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            candidate = (rank << 32) + int(rank_hash[0]) % (1 << 32)
            signature[permutation[rank]] = min(signature[permutation[rank]], candidate)
    return signature


def get_shuffled_columns(plans: list[str], key: str) -> list[list[str]]:
    """Return the input columns of each shuffle partitioned only by ``key``, in plan order."""
    exchanges = re.findall(
        r"\) Exchange\nInput .*?: (.*)\nArguments: (.*)", "".join(plans)
    )
    extract_names = re.compile(r"(\w+)#").findall
    return [
        extract_names(columns)
        for columns, keys in exchanges
        if set(extract_names(keys)) == {key}
    ]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_hashing_preserves_set_and_intersection_sizes(width):
    texts = [
        "",
        " \t\n",
        "a",
        "A\x0bb",
        "a b",
        "a\xa0b",
        "É é",
        "a\0",
        "x" * 17,
        "x" * 16 + "y",
    ]
    texts += [
        "a b c d a b c d a",
        "abcdefgh12345678 a",
        "12345678abcdefgh a",
        generate_text(1, 50),
        "",
    ]
    shingle_sets = build_shingle_sets([text.encode() for text in texts], width).split()
    for (text, hashes), (other_text, other_hashes) in combinations(
        zip(texts, shingle_sets), 2
    ):
        assert len(hashes) == len(get_shingles(text, width))
        shared_shingles = get_shingles(text, width) & get_shingles(other_text, width)
        assert len(np.intersect1d(hashes, other_hashes)) == len(shared_shingles)


def test_early_stopping_does_not_change_signatures():
    shingle_sets = build_shingle_sets(
        [generate_text(n, n).encode() for n in (1, 2, 9, 40, 300)], 1
    )
    expected = [
        compute_reference_signature(hashes, 16) for hashes in shingle_sets.split()
    ]
    assert compute_signatures(shingle_sets, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix_hash(np.arange(400 * 60, dtype=np.uint64)).reshape(400, 60)
    left, right = (
        compute_signatures(ShingleSets(subsets.ravel(), np.full(400, 45)), 128)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 128)


@pytest.mark.parametrize("count", [1, 2, 3, 10, 80])
def test_verified_links_meet_threshold_and_span_every_group(count):
    rng = random.Random(count)
    sizes = rng.choices(range(13), k=count)
    texts = [" ".join(rng.sample("abcdefghijkl", size)) for size in sizes]
    links = list(
        find_spanning_links(
            build_shingle_sets([text.encode() for text in texts], 1), 80
        )
    )
    assert all(
        jaccard_similarity(set(texts[a].split()), set(texts[b].split())) >= 0.8
        for a, b in links
    )
    groups = brute_force_groups(dict(enumerate(texts)), 1)
    assert len({dst for _, dst in links}) == sum(not is_kept for *_, is_kept in groups)


def test_connected_components_handles_chains_and_stars_exceeding_task_limit(spark):
    ids = random.Random(0).sample(range(-500, 500), 200)
    chain = ids[:60]
    hub = max(ids[60:])
    spokes = ids[60:]
    links = [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes),
        (chain[1], chain[0]),
    ]
    components_df = connected_components(
        spark.createDataFrame(links, "a long, b long"), forest_nodes=7
    )
    expected = [
        (node, min(component))
        for component in (chain, spokes)
        for node in component
        if node > min(component)
    ]
    assert_same_rows(collect_rows(components_df), expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, NEAR_DUPLICATES_SQL)
    assert_same_rows(collect_rows(near_duplicates(spark, sample_dir)), expected)
    assert sum(not is_kept for *_, is_kept in expected) > 50


def test_threshold_is_inclusive_and_links_are_transitive(spark):
    words = generate_words(0, 200)
    shingle_counts = {1: 125, 2: 100, 3: 80, 4: 63}
    docs_df = make_documents_df(
        spark, [(i, " ".join(words[: n + 4])) for i, n in shingle_counts.items()]
    )
    assert sorted(collect_rows(find_near_duplicate_groups(docs_df))) == [
        (1, 125, 1, True),
        (2, 100, 1, False),
        (3, 80, 1, False),
        (4, 63, 4, True),
    ]


def test_groups_exceeding_task_limit_match_brute_force(spark):
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 70)
    texts = [replace_random_words(base, i, 1 + i % 5) for i in range(150)] + [base] * 40
    # Add isolated near-duplicate pairs whose shared boilerplate puts them in large LSH buckets.
    prefixed_texts = [f"{boilerplate} {generate_text(i, 22)}" for i in range(60)]
    texts += prefixed_texts + [
        f"{text} {generate_text(-i - 1, 20 + i % 5)}"
        for i, text in enumerate(prefixed_texts)
    ]
    random.Random(1).shuffle(texts)
    small_block_config = SimilarityConfig(
        shingle_words=4, bands=30, band_rows=1, block_shingles=3000
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), small_block_config
    )
    assert_same_rows(
        collect_rows(groups_df), brute_force_groups(dict(enumerate(texts)), 4)
    )


def test_large_near_duplicate_group_avoids_shingle_level_join(spark, monkeypatch):
    # Synthetic texts: the last ten share LSH bands with the others but are not near-duplicates.
    base = generate_text("base", 300)
    texts = dict(
        enumerate(
            replace_random_words(base, i, 2 if i < 150 else 10) for i in range(160)
        )
    )
    join_row_counts = []

    def join_by_key_spy(*args):
        joined_df = join_by_key(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("faretally.llm.near_duplicates.join_by_key", join_by_key_spy)
    docs_df = make_documents_df(spark, texts.items())
    expected = brute_force_groups(texts, 5)
    assert_same_rows(
        collect_rows(
            find_near_duplicate_groups(docs_df, SimilarityConfig(block_shingles=20_000))
        ),
        expected,
    )
    assert max(join_row_counts) < sum(n_shingles for _, n_shingles, *_ in expected) / 4


@pytest.mark.parametrize("fits", [True, False])
def test_exact_search_shuffles_texts_only_when_ids_exceed_broadcast_limit(
    spark, monkeypatch, fits
):
    # Synthetic texts: the last five share LSH bands with the others but are not near-duplicates.
    base = generate_text("base", 300)
    texts = dict(
        enumerate(replace_random_words(base, i, 2 if i < 40 else 10) for i in range(45))
    )
    expected = brute_force_groups(texts, 5)
    docs_df = make_documents_df(
        spark, [*texts.items(), (44, texts[44]), (1, None), (None, base), (45, "")]
    )
    expected += [
        expected[44],
        (1, 0, 0, False),
        (None, 296, None, True),
        (45, 0, 45, True),
    ]

    monkeypatch.setattr("faretally.operators.joins.fits_broadcast", lambda *_: fits)
    no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_auto_broadcast_conf), recorded_plans() as plans:
        actual = collect_rows(
            find_near_duplicate_groups(docs_df, SimilarityConfig(block_shingles=10_000))
        )
    assert_same_rows(actual, expected)
    assert any("FlatMapCoGroupsInArrow" in plan for plan in plans)
    assert (
        any("text" in columns for columns in get_shuffled_columns(plans, "doc_id"))
        != fits
    )


def test_singleton_buckets_shuffle_only_keys_and_counts(spark, monkeypatch):
    # Synthetic texts: the only near-duplicate pairs are ids 0 and 50, and the two texts with id 1.
    records = [(i, generate_text(i, 100)) for i in range(50)]
    records += [
        (50, replace_random_words(generate_text(0, 100), 0, 1)),
        (1, replace_random_words(generate_text(1, 100), 1, 1)),
    ]
    docs_df = make_documents_df(
        spark, [*records, (None, generate_text(2, 100)), (51, None), (52, "")]
    )
    expected = [(i, 96, i % 50, i < 50) for i, _ in records]
    expected += [(None, 96, None, True), (51, 0, 51, True), (52, 0, 52, True)]
    ids_with_pivot = set()

    def join_lookup_spy(entries_df, lookup_df, *args):
        if "group" in lookup_df.columns:
            ids_with_pivot.update(row.doc_id for row in entries_df.collect())
        return join_lookup(entries_df, lookup_df, *args)

    monkeypatch.setattr("faretally.llm.near_duplicates.join_lookup", join_lookup_spy)
    with recorded_plans() as plans:
        assert_same_rows(collect_rows(find_near_duplicate_groups(docs_df)), expected)
    assert get_shuffled_columns(plans, "bucket")[0] == ["bucket", "count"]
    assert ids_with_pivot == {0, 1, 50}


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = generate_text("long", 200_000)
    records = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS"),
    ]
    records += [
        (7, long_text),
        (8, replace_random_words(long_text, 0, 100)),
        (None, "two words"),
        (5, "Two words"),
    ]
    return make_documents_df(
        spark, [*records, (9, "one text"), (9, "another"), (10, "another")]
    )


def test_handles_nulls_duplicates_and_long_texts(odd_docs):
    expected = [(i, 0, i, True) for i in (1, 2, 3, 4)] + [
        (5, 1, 5, True),
        (9, 1, 9, True),
    ] * 2
    expected += [(6, 1, 5, False), (10, 1, 9, False), (None, 1, None, True)]
    expected += [(7, 199_996, 7, True), (8, 199_996, 7, False)]
    assert_same_rows(collect_rows(find_near_duplicate_groups(odd_docs)), expected)


def test_id_with_null_and_non_null_texts_keeps_its_links(spark):
    text = generate_text(0, 100)
    docs_df = make_documents_df(
        spark, [(1, text), (2, None), (2, replace_random_words(text, 0, 1))]
    )
    expected = [(1, 96, 1, True), (2, 0, 1, False), (2, 96, 1, False)]
    assert_same_rows(collect_rows(find_near_duplicate_groups(docs_df)), expected)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_rows = collect_rows(drop_near_duplicates(odd_docs).select("doc_id"))
    assert_same_rows(deduplicated_rows, [(i,) for i in (None, 1, 2, 3, 4, 5, 7, 9)])


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_empty_table_and_all_null_texts(spark, records):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, records))
    assert collect_rows(groups_df) == [(1, 0, 1, True)] * len(records)


def test_other_columns_pass_through(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b")])
    assert_passes_columns_through(drop_near_duplicates, docs_df, [])
