"""Tests for trie-based URL rule matching."""

from itertools import product

import pytest

from faretally.llm.queries import URL_VERDICTS_SQL, url_verdicts
from faretally.llm.urls import apply_url_rules
from tests.llm.corpora import (
    assert_passes_columns_through,
    run_duckdb_query,
    make_corpus_df,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

ADDED_COLUMNS = ["host", "path", "rule", "verdict"]

# All hosts and URLs in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://EXAMPLE.org/es",
    "http://Ä.example.org/es/?next=http://example.com/de/",
    "http://example.org/ES/",
    "http://myexample.org/es/",
    "http://example.org/en/1",
    "http://a.b.example.org/en/123/4#x",
    "http://example.org/en/21",
    "http://example.org//es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://example.com?/de/",
    "http://com/de/\nx",
    "http://" + "a." * 50_000 + "com/fr/" + "x/" * 50_000,
]


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def evaluate_url_rules(spark, urls, rules, **options):
    pages = make_corpus_df(spark, "pages", enumerate(urls))
    verdicts_df = apply_url_rules(pages, make_rules_df(spark, rules), **options)
    return collect_rows(verdicts_df.orderBy("page_id").select("rule", "verdict"))


def test_url_verdicts_matches_sql_without_shuffle(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    assert_same_rows(
        collect_rows(result), run_duckdb_query(sample_dir, URL_VERDICTS_SQL)
    )
    assert "Exchange" not in get_query_plan(result) and "html" not in get_query_plan(
        result
    )


def test_edge_case_and_duplicate_urls_match_sql(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, pages=[*enumerate(EDGE_CASE_URLS), *[(None, EDGE_CASE_URLS[9])] * 2]
    )
    assert_same_rows(
        collect_rows(url_verdicts(spark, data_dir)),
        run_duckdb_query(data_dir, URL_VERDICTS_SQL),
    )


def test_precedence_is_rule_length_then_host_length_then_block(spark):
    rules = [
        ("test", "/long/path", "allow"),
        ("a.test", "/", "block"),
        ("test", "/xy", "allow"),
    ]
    rules += [
        ("B.test", None, "allow"),
        ("b.test", "", "block"),
        (None, "/any", "allow"),
    ]
    rules += [("c.test", "/", None), ("a.test", "/", "block")]
    urls = [
        "x://a.test/long/paths",
        "x://a.test/xy",
        "x://b.test",
        "x://z/any",
        "x://c.test/",
    ]
    assert evaluate_url_rules(spark, urls, rules, default="block") == [
        ("test/long/path", "allow"),
        ("a.test/", "block"),
        ("b.test", "block"),
        ("/any", "allow"),
        (None, "block"),
    ]


@pytest.mark.parametrize("trie_bytes", [1 << 20, 10_000])
def test_single_and_multiple_tries_match_brute_force(spark, trie_bytes):
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b", "//"]
    host_path_pairs = list(product(["t", "a.t", "b.a.t", "ba.t"], paths))
    rules = [
        (*pair, ["allow", "block"][i % 2])
        for i, pair in enumerate(host_path_pairs)
        if i % 3
    ]

    def find_longest_match(host, path):
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    actual = evaluate_url_rules(
        spark, [f"x://{h}{p}" for h, p in host_path_pairs], rules, trie_bytes=trie_bytes
    )
    assert actual == [find_longest_match(*pair) for pair in host_path_pairs]


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    assert evaluate_url_rules(spark, ["x://a.test/"], []) == [(None, "allow")]
    assert evaluate_url_rules(spark, [], [("test", "/", "block")]) == []
    with pytest.raises(ValueError, match="deny"):
        evaluate_url_rules(spark, [], [("test", "/", "deny")])


def test_other_columns_pass_through(spark):
    rules = make_rules_df(spark, [("test", "/", "block")])
    pages = make_corpus_df(spark, "pages", [(1, "x://a.test/"), (2, None)])
    assert_passes_columns_through(
        lambda df: apply_url_rules(df, rules), pages, ADDED_COLUMNS
    )
