"""Tests for invariants shared by all named corpus queries."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faretally.llm import personal_data, queries
from faretally.operators import joins
from faretally.session import configured
from faretally.sources.tables import table_path
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_arrow_table,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]

# The email address and the page are synthetic.
TEXT = f"{generate_text(0, 40)} someone@example.test"
EDGE_CASE_TABLES = {
    "documents": [
        (None,),
        (1, TEXT, "aa", "web"),
        *[(2, f"{TEXT} more", "aa")] * 2,
        (3, "", "bb"),
    ],
    "benchmark": [(None,), *[(1, generate_text(0, 12))] * 2],
    "pages": [(None,), *[(1, "http://example.org/es/", "<p>a")] * 2],
}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mixture,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.personal_data_spans,
    ],
)
def test_results_match_when_lookups_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, query
):
    duplicate_docs = [(10 + i, TEXT, "aa", "web") for i in range(20)]
    other_docs = [
        (30 + i, f"{generate_text(i % 10, 60)} 10.0.0.{i}", "aa", f"s{i % 3}")
        for i in range(40)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*EDGE_CASE_TABLES["documents"], *duplicate_docs, *other_docs],
    )
    expected = collect_rows(query(spark, data_dir))
    rejected_broadcasts = []

    def reject_broadcast(df, *_):
        rejected_broadcasts.append(df)
        return False

    for module in (joins, personal_data):
        monkeypatch.setattr(module, "fits_broadcast", reject_broadcast)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(collect_rows(query(spark, data_dir)), expected)
    assert rejected_broadcasts


@pytest.mark.parametrize("query", QUERIES)
def test_extra_columns_and_ansi_mode_do_not_affect_results(
    spark, tmp_path_factory, tmp_path, query
):
    baseline_df = query(
        spark, write_corpus(tmp_path_factory.mktemp("plain"), **EDGE_CASE_TABLES)
    )
    for name, records in EDGE_CASE_TABLES.items():
        table = make_arrow_table(name, records)
        for column in {*CONFLICTING_COLUMN_NAMES, *baseline_df.columns} - set(
            table.column_names
        ):
            table = table.append_column(column, pa.array([column] * len(table)))
        pq.write_table(table, table_path(str(tmp_path), name))
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_same_rows(
            collect_rows(query(spark, str(tmp_path)).select(baseline_df.columns)),
            collect_rows(baseline_df),
        )
