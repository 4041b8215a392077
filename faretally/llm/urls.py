"""URL allow and block filtering, using a trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    translate,
)

from faretally.arguments import require_at_least
from faretally.llm.frames import collect_in_batches, private, save
from faretally.operators.joins import join_lookup
from faretally.operators.rows import union_all

ALLOW, BLOCK = "allow", "block"

# Maximum size of one broadcast trie, estimated from the number of nodes its rules can add.
MAX_TRIE_BYTES = 128 * 1024 * 1024
_BYTES_PER_NODE = 200

_HOST, _PATH, _MATCH, _EARLIER = map(private, ("host", "path", "match", "earlier"))

# Field order sets rule precedence: structs compare field by field, and the maximum is selected.
_MATCH_TYPE = "length int, host_length int, verdict string, rule string"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path, even one that ends mid-segment. An empty
    or null rule host matches every host, and an empty or null rule path matches every path. The
    longest rule takes precedence; ties go to the longer host, then to ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. URLs may be of any length, and duplicate rows are preserved.
    Duplicate rules are allowed, rules with a null verdict are ignored, and an unknown verdict
    raises an error. Either DataFrame may be empty. The added columns overwrite existing columns
    of the same name; all others pass through.

    If the rules exceed ``trie_bytes``, they are applied in batches, with one URL scan per batch.
    """
    require_at_least(1, trie_bytes=trie_bytes)
    _check_verdict(default)
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({_HOST: _ascii_lower(host), _PATH: path})

    normalised_rules = rules.filter(isnotnull("verdict")).select(
        _ascii_lower(coalesce("host", lit(""))).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    size = (regexp_count(rule, lit("[./]")) + 3) * _BYTES_PER_NODE + 2 * octet_length(
        rule
    )
    prior_matches = []
    for batch, is_last in collect_in_batches(normalised_rules, size, trie_bytes):
        trie = pages.sparkSession.sparkContext.broadcast(_build_trie(batch))
        matched = parsed_pages.withColumn(_MATCH, _best_match(trie))
        if not is_last:
            prior_matches.append(
                save(matched.select(_HOST, _PATH, _MATCH).filter(isnotnull(_MATCH)))
            )
            trie.destroy()

    match = col(_MATCH)
    if prior_matches:
        best_prior = save(
            union_all(prior_matches)
            .groupBy(_HOST, _PATH)
            .agg(F.max(_MATCH).alias(_EARLIER))
        )
        matched = join_lookup(matched, best_prior, [_HOST, _PATH], "left")
        match = greatest(_MATCH, _EARLIER)
    output_columns = {
        "host": col(_HOST),
        "path": col(_PATH),
        "rule": match["rule"],
        "verdict": coalesce(match["verdict"], lit(default)),
    }
    return matched.withColumns(output_columns).drop(_HOST, _PATH, _MATCH, _EARLIER)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _check_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, got {verdict!r}")


def _build_trie(rules: Iterable[Row]) -> tuple[dict, dict]:
    """Return the trie's edges as ``(node, token) -> node`` and the rules that end at each node.

    Node 0 is the root. A token is ``.label`` or ``/segment``. A rule's last path segment is
    matched as a prefix, so it is not an edge: each node stores these prefixes grouped by length.
    """
    edges, node_rules = {}, {}
    for host, path, verdict, *_ in rules:
        _check_verdict(verdict)
        *segments, prefix = path.split("/")
        node = 0
        for token in [*_host_steps(host), *(f"/{segment}" for segment in segments)]:
            node = edges.setdefault((node, token), len(edges) + 1)
        rules_by_prefix = node_rules.setdefault(node, {}).setdefault(len(prefix), {})
        match = (len(host + path), len(host), verdict, host + path)
        rules_by_prefix[prefix] = max(match, rules_by_prefix.get(prefix, match))
    return edges, node_rules


def _host_steps(host: str) -> list[str]:
    return [f".{label}" for label in reversed(host.split("."))] if host else []


def _iter_matching_rules(
    edges: dict, node_rules: dict, host: str, path: str
) -> Iterator[tuple]:
    """Yield matching rules by traversing the host labels, then the path from each host node."""
    host_nodes = [0]
    for token in _host_steps(host):
        if (host_nodes[-1], token) not in edges:
            break
        host_nodes.append(edges[host_nodes[-1], token])
    segments = path.split("/")
    for node in host_nodes:
        for segment in segments:
            for length, rules_by_prefix in node_rules.get(node, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match
            if (node := edges.get((node, f"/{segment}"))) is None:
                break


def _best_match(trie: Broadcast) -> Column:
    length_fields = [("length", pa.int32()), ("host_length", pa.int32())]
    match_type = pa.struct(
        [*length_fields, ("verdict", pa.string()), ("rule", pa.string())]
    )

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best_matches = [
            max(_iter_matching_rules(*trie.value, *url), default=None) for url in urls
        ]
        return pa.array(best_matches, match_type)

    return arrow_udf(match_batch, _MATCH_TYPE)(_HOST, _PATH)
