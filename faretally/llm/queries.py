"""Named queries that run the corpus operators on full tables and return per-row results.

Each query takes a SparkSession and the directory containing ``documents``, ``pages`` and
``benchmark``. Queries that can be expressed in SQL are followed by a ``<NAME>_SQL`` constant: a
DuckDB reference implementation, not designed to scale, that the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from faretally.llm.decontamination import find_contamination
from faretally.llm.frames import document_size, literal_table, read_corpus_table
from faretally.llm.html_text import extract_text
from faretally.llm.language import identify_languages, train_language_model
from faretally.llm.mixing import mix_sources
from faretally.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from faretally.llm.personal_data import DISCOVERED, SEED_FORMS, find_personal_data
from faretally.llm.repeats import remove_repeats
from faretally.llm.sharding import assign_shards
from faretally.llm.urls import apply_url_rules

SHARDS = 16

URL_RULES = [
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 16-shard manifest with each document's shard, slot, size and checksum.

    Null text is treated as empty.

    ``law`` names the balance guarantee: shard row counts differ by at most one. ``grown_shard``,
    the assignment with 17 shards, is null because it depends on shard loads and cannot be derived
    from the key alone.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = zeroifnull(crc32(col("text").cast("binary")))
    manifest = docs.select(
        "doc_id",
        document_size().alias("size"),
        checksum.alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), temperature=2.0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, threshold_percent=80)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
    FROM split, widths WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM passages doc JOIN passages item USING (passage) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, len(words)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that also occur earlier."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    )
    n_bytes = document_size() - 1
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching ``URL_RULES`` entry. Unmatched pages are allowed."""
    rules = literal_table(
        spark, URL_RULES, "host: string, path: string, verdict: string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT row_number() OVER () AS place, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM located page LEFT JOIN rules
    ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the seed spans, plus a list of all spans."""
    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(texts, ",")

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED)
    return detections.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in SEED_FORMS),
        sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")
