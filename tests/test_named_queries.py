"""Test each named query against its reference SQL."""

import re

import pytest

from faretally.plans.catalog import get_named_queries, get_reference_sql
from faretally.session import configured
from tests.support import assert_matches_sql, get_query_plan, query_rows

QUERIES = get_named_queries()
QUERY_NAMES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, get_reference_sql(QUERIES[name]))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", get_query_plan(result)
    )


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward_dir):
    assert [
        name
        for name in QUERY_NAMES_WITH_SQL
        if not query_rows(awkward_dir, get_reference_sql(QUERIES[name]))
    ] == []


@pytest.mark.parametrize(
    "name",
    [
        "cab_shifts",
        "daily_net_restatements",
        "draw_rule_violations",
        "merge_daily_totals",
        "stream_sliding_totals",
        "trip_arrival_delays",
        "trip_net_earnings",
    ],
)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, awkward_dir, name
):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, conf_overrides):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir),
            awkward_dir,
            get_reference_sql(QUERIES[name]),
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
