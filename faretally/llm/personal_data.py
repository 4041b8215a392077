"""Personal data (PII) detection by bootstrapping from seed entities, in pure Spark SQL.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as
seeds. Their neighbouring words become context patterns, such as ``reach me _``. Patterns and the
values they match form a bipartite graph, over which confidence is propagated until no new values
are found. Every occurrence of a scored value is then tagged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    encode,
    explode,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from faretally.arguments import require_at_least
from faretally.functions.columns import with_columns_once
from faretally.llm.frames import private, save
from faretally.operators.joins import fits_broadcast, join_by_key, join_lookup

# Seed regexes. Matches are anchored to the start of a character run and use possessive quantifiers.
# This does not change what matches, but avoids quadratic time or stack overflow on very long runs.
SEED_FORMS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Entity kind and candidate regex for bootstrapped values. A candidate is alphanumeric, optionally
# joined by @ . _ / - or by a space between digits, and contains at least one digit or @.
DISCOVERED = "identifier"
_CANDIDATE_FORM = (
    r"(?<![\p{L}0-9])(?<![\p{L}0-9][@._/-])(?=(?:\p{L}++[._/-]?+)*+[0-9@])"
    r"[\p{L}0-9]++(?:(?:[@._/-]|(?<=[0-9]) (?=[0-9]))[\p{L}0-9]++)*+"
)
_MIN_CANDIDATE_CHARS = 6

_FORMS = {**SEED_FORMS, DISCOVERED: _CANDIDATE_FORM}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Size of the context window on each side of a value, in characters.
_CONTEXT_CHARS = 80

# In UTF-32 every code point takes four bytes. Decoding drops one leading byte order mark.
_POINT_BYTES = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, confidence: double>>"
_TEXT_KEY = private("text_key")
_FOUND = private("found")


class BootstrapConfig(NamedTuple):
    """Thresholds for accepting a context pattern.

    A pattern must match at least ``min_support`` distinct known values. Its confidence (the mean
    over its values, smoothed with one extra unknown value) must reach ``min_confidence``. The
    fraction of its words' occurrences that are adjacent to a value must reach ``min_selectivity``,
    which excludes generic patterns such as ``of the _``.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.25


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``confidence`` of each PII match.

    Offsets are in code points, with exclusive ends. Spans are sorted by start, then by kind in
    ``SEED_FORMS`` order. Matches of each kind are leftmost and non-overlapping, and a match that
    fails validation is dropped entirely. Seeds have confidence 1, and candidates overlapping a seed
    are discarded. ``seeds`` can supply additional known identifiers in a ``value`` column.

    Texts are not truncated. Null or empty texts have no spans. The result depends only on ``text``:
    identical texts get the same spans, and duplicates do not increase a pattern's support. Empty
    input gives empty output. An existing ``spans`` column is overwritten; others pass through.
    """
    require_at_least(1, min_support=bootstrap.min_support)
    texts = docs.select(col("text").cast("string"))
    mentions = save(_extract_mentions(texts))
    known_values = mentions.filter(col("kind") != DISCOVERED).select("value")
    if seeds is not None:
        known_values = known_values.union(seeds.select(lower("value")))
    known_values = save(known_values.distinct().withColumn("confidence", lit(1.0)))
    scores = score_values(
        _build_pattern_graph(mentions, texts, bootstrap), known_values, bootstrap
    )

    kind_order = array_position(lit(list(_FORMS)), col("kind"))
    span = struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", kind_order, span)))["span"]
    spans_by_text = mentions.join(scores, "value").groupBy("text_key").agg(sorted_spans)
    keyed_docs = docs.withColumn(_TEXT_KEY, _text_hash())
    annotated_docs = join_lookup(
        keyed_docs, save(spans_by_text.toDF(_TEXT_KEY, _FOUND)), [_TEXT_KEY], "left"
    )
    spans = coalesce(_FOUND, array().cast(_SPANS))
    return annotated_docs.withColumn("spans", spans).drop(_TEXT_KEY, _FOUND)


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``, then drop ``spans``.

    ``annotated_docs`` is the output of ``find_personal_data``, optionally with spans filtered by
    kind or confidence. Overlapping spans are merged and use the first span's placeholder. Texts
    without spans, including null and empty ones, are unchanged. Runtime is linear in text length,
    regardless of the number of spans. Duplicate rows are preserved, empty input gives empty
    output, and other columns pass through.
    """
    text = col("text").cast("string")
    spans = col("spans")
    # With starts and ends sorted independently, the range between an end and the next start
    # is outside all spans.
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))

    def mask_spans(utf32: Column) -> Column:
        def render_segment(start: Column, span: Column) -> Column:
            offset = start * _POINT_BYTES
            length = coalesce(span["start"] * _POINT_BYTES, F.length(utf32)) - offset
            gap = concat(lit(_BYTE_ORDER_MARK), utf32.substr(offset + 1, length))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(length >= 0, concat_ws("", decode(gap, "UTF-32"), placeholder))

        return array_join(zip_with(gap_starts, spans, render_segment), "")

    # UTF-8 would be rescanned from the start for every gap. The array wrapper avoids re-encoding.
    redacted = transform(array(encode(text, "UTF-32")), mask_spans)[0]
    output_text = when(size(spans) > 0, redacted).otherwise(text)
    return annotated_docs.withColumn("text", output_text).drop("spans")


def score_values(
    graph: DataFrame, known_values: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Propagate the ``confidence`` of known values over a graph of ``pattern, value`` edges.

    A new value takes the confidence of its best matching pattern and is never rescored, which
    prevents a feedback loop between a pattern and its own matches. A pattern scores lower than its
    values, so confidence decays with each hop from the seeds, which limits semantic drift.
    """
    # Sum as decimals so the result does not depend on row order.
    total = F.sum(col("confidence").cast("decimal(10, 9)")).cast("double")
    metrics = (total / (count("*") + 1)).alias("trust"), count("confidence").alias(
        "support"
    )
    while True:
        patterns = (
            graph.join(known_values, "value", "left")
            .groupBy("pattern")
            .agg(*metrics)
            .filter(col("trust") >= bootstrap.min_confidence)
            .filter(col("support") >= bootstrap.min_support)
        )
        candidates = join_by_key(
            graph.join(known_values, "value", "anti"), patterns, ["pattern"]
        )
        new_values = save(
            candidates.groupBy("value").agg(F.max("trust").alias("confidence"))
        )
        if new_values.isEmpty():
            return known_values
        known_values = known_values.union(new_values)


def _text_hash() -> Column:
    return unhex(sha2(col("text").cast("binary"), 256))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and candidates from each distinct text, with offsets and context words."""
    text = col("text")
    scans = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all(text, lit(regex), 0).alias("value"),
            split(text, regex).alias("before"),
        )
        for kind, regex in _FORMS.items()
    ]
    # Every regex requires a digit or an @. Offsets are derived from the gaps between matches.
    matches = (
        texts.filter(text.rlike("[0-9@]"))
        .withColumn("text_key", _text_hash())
        .select("text_key", inline(array(*scans)))
        .withColumn("after", F.slice("before", 2, size("value")))
        .select("text_key", "kind", posexplode(arrays_zip("value", "before", "after")))
        .filter(isnotnull("col.value"))
    )
    # Invalid matches are kept only because their length contributes to later offsets.
    value = col("col.value")
    context_chars = lit(_CONTEXT_CHARS)
    left = F.right("col.before", context_chars)
    right = F.left("col.after", context_chars)
    mention = struct(
        lower(value).alias("value"),
        F.length(value).alias("length"),
        F.slice(reverse(_tokenize(left)), 1, 2).alias("left"),
        F.slice(_tokenize(right), 1, 2).alias("right"),
    )
    unique_matches = matches.groupBy(
        "text_key",
        "kind",
        "pos",
        (F.length("col.before") + F.length(value)).alias("room"),
        when(_is_valid_value(col("kind"), value), mention).alias("mention"),
    ).agg(count("*").alias("copies"))
    end = F.sum("room").over(Window.partitionBy("text_key", "kind").orderBy("pos"))
    mentions = (
        unique_matches.repartition("text_key")
        .select("text_key", "kind", "copies", end.alias("end"), "mention.*")
        .filter(isnotnull("value"))
        .withColumn("start", col("end") - col("length"))
    )

    is_seed = col("kind") != DISCOVERED
    text_window = Window.partitionBy("text_key")
    last_end = F.max(when(is_seed, col("end"))).over(text_window.orderBy("start"))
    next_start = F.min(when(is_seed, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps = ((last_end > col("start")) | (next_start < col("end"))).eqNullSafe(True)
    return (
        mentions.withColumn("is_kept", is_seed | ~overlaps)
        .filter("is_kept")
        .drop("is_kept")
    )


def _is_valid_value(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(
            kind == "card", when(F.length(digits).between(14, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == DISCOVERED, F.length(value) >= _MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), compute_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return ``pattern, value`` edges for patterns with enough selectivity and distinct values."""

    def build_context(template: str, *words: Column) -> Column:
        pattern = format_string(template, *words).alias("pattern")
        has_all_words = words[0].isNotNull() & words[-1].isNotNull()
        return when(has_all_words, struct(pattern, xxhash64(*words).alias("phrase")))

    left, right = (
        [get(side, index) for index in range(2)] for side in ("left", "right")
    )
    contexts = array(
        build_context("%s _", left[0]),
        build_context("%s %s _", left[1], left[0]),
        build_context("_ %s", right[0]),
        build_context("_ %s %s", *right),
    )
    edges = save(
        mentions.select("value", "copies", inline(array_compact(contexts)))
        .groupBy("pattern", "phrase", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    candidates = save(
        edges.groupBy("pattern", "phrase")
        .agg(count("*").alias("n_values"), F.sum("copies").alias("n_filled"))
        .filter(col("n_values") >= bootstrap.min_support)
    )
    # Count each value once so that duplicate texts cannot inflate selectivity.
    n_unmatched = greatest(col("count") - col("n_filled"), lit(0))
    selectivity = col("n_values") / (col("n_values") + n_unmatched)
    pattern_counts = candidates.join(
        _count_phrases(texts, candidates.select("phrase")), "phrase"
    )
    selective_patterns = save(
        pattern_counts.filter(selectivity >= bootstrap.min_selectivity).select(
            "pattern"
        )
    )
    return save(edges.join(selective_patterns, "pattern").select("pattern", "value"))


def _count_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus occurrences of the unigrams and bigrams in ``target_phrases``.

    If ``target_phrases`` is too large to broadcast, all phrases are counted.
    """
    words = with_columns_once(texts, {"first": _tokenize(col("text"))}).filter(
        size("first") > 0
    )
    shifted = words.withColumn("second", F.slice("first", 2, size("first")))
    bigram_hash = when(isnotnull("second"), xxhash64("first", "second"))
    phrases = shifted.select(inline(arrays_zip("first", "second"))).select(
        explode(array(xxhash64("first"), bigram_hash)).alias("phrase")
    )
    if fits_broadcast(target_phrases):
        phrases = phrases.join(broadcast(target_phrases), "phrase", "semi")
    return phrases.groupBy("phrase").count()
