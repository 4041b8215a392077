"""Tests for incremental tables: batching, idempotency and recovery. Input lines are synthetic."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from faretally.incremental.corrections import CabDayTotals, CorrectedTrips
from faretally.incremental.ledger import Ledger
from faretally.incremental.prices import PriceHistory
from faretally.incremental.tallies import IncrementalDailyTotals, IncrementalTokenCounts
from faretally.plans import merges
from faretally.sources import stored as storage
from faretally.sources.stored import AppendTable, KeyedTable, TotalsTable
from faretally.sources.tables import read_tables
from tests.faults import interrupted_after
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_table_df,
    make_lines_df,
    make_line_records,
    query_rows,
    recorded_plans,
    collect_rows,
)

MERGE_CASES = {
    "tokens": (
        IncrementalTokenCounts,
        "archive_count_lines",
        "draw_lines",
        merges.MERGE_TOKEN_COUNTS_SQL,
    ),
    "days": (
        IncrementalDailyTotals,
        "archive_total_lines",
        "trip_lines",
        merges.MERGE_DAILY_TOTALS_SQL,
    ),
    "trips": (
        CorrectedTrips,
        "trips",
        "trip_corrections",
        merges.TRIP_CORRECTIONS_UPSERT_SQL,
    ),
}
SCHEMA = "key string, value bigint"


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, compact_every):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every)
    assert collect_rows(table.read()) == []
    expected = {"a": 1, "b": 2, None: 3}
    table.create(spark.createDataFrame(list(expected.items()), SCHEMA))
    for batch_id, changes in enumerate(
        [{"a": 0, "c": 4}, {None: 5, "x": 0}, {}, {"a": 6, None: 0}]
    ):
        batch_df = spark.createDataFrame(list(changes.items()), SCHEMA)
        table.upsert(f"step{batch_id}", batch_df, delete_where=col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(collect_rows(table.read()), list(expected.items()))
        expected_batch_rows = [item for item in expected.items() if item[0] in changes]
        assert_same_rows(collect_rows(table.read(only=batch_df)), expected_batch_rows)


@pytest.mark.parametrize("compact_every", [2, 20])
def test_totals_table_accumulates_without_scanning_existing_data(
    spark, tmp_path, compact_every
):
    table = TotalsTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=compact_every
    )
    table.create(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], SCHEMA))
    with recorded_plans() as plans:
        for batch_id, changes in enumerate(
            [[("a", 10)], [(None, 5), ("c", 4)], [("a", -3)]]
        ):
            table.upsert(f"step{batch_id}", spark.createDataFrame(changes, SCHEMA))
    assert_same_rows(
        collect_rows(table.read()), [("a", 8), ("b", 2), (None, 8), ("c", 4)]
    )
    assert "Scan parquet" not in plans[0] and "Exchange" not in plans[0]


def test_append_skips_committed_labels_without_listing_old_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "COMMITS_PER_PAGE", 2)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(7):
        table.append(f"step{batch_id}", spark.range(batch_id, batch_id + 1))

    reopened = AppendTable(spark, str(tmp_path), "id bigint")
    monkeypatch.setattr(
        storage, "list_names", list_spy := mock.Mock(wraps=storage.list_names)
    )
    for batch_id in (0, 6, 7):
        reopened.append(f"step{batch_id}", spark.range(batch_id, batch_id + 1))
    assert {call.args[1] for call in list_spy.call_args_list} == {
        f"{tmp_path}/commits/3"
    }
    assert sorted(collect_rows(table.read())) == [(batch_id,) for batch_id in range(8)]


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(0, 100, 1, 1).filter(assert_true(col("id") < 90).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.append("first", failing_df)
    # Simulate orphan files left by a process killed between the write and the commit.
    spark.range(5).write.parquet(str(tmp_path / "data" / "00000000.rows.first.1a"))
    assert not table.has("first") and collect_rows(table.read()) == []
    table.append("first", spark.range(2))
    assert sorted(collect_rows(table.read())) == [(0,), (1,)]


@pytest.mark.parametrize("batches", [1, 5])
@pytest.mark.parametrize("name", MERGE_CASES)
def test_result_is_independent_of_batch_count(
    spark, awkward_dir, tmp_path, name, batches
):
    target_cls, *table_names, expected_sql = MERGE_CASES[name]
    initial_df, incoming_df = read_tables(spark, awkward_dir, *table_names)
    target = target_cls(spark, str(tmp_path))
    target.create(initial_df)
    target.catch_up(incoming_df, batches)
    assert_matches_sql(target.read(), awkward_dir, expected_sql)


@pytest.mark.parametrize("name", MERGE_CASES)
def test_catch_up_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    target_cls, *table_names, expected_sql = MERGE_CASES[name]
    initial_df, incoming_df = read_tables(spark, awkward_dir, *table_names)

    def run(batches):
        target = target_cls(spark, str(tmp_path))
        target.create(initial_df)
        target.catch_up(incoming_df, batches)
        return target.read()

    with interrupted_after(writes=2), pytest.raises(InterruptedError):
        run(batches=4)
    run(batches=2)
    files_before = sorted(tmp_path.rglob("*"))
    assert_matches_sql(run(batches=3), awkward_dir, expected_sql)
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("stop_after", [None, 1, 2])
def test_files_are_ingested_once_regardless_of_arrival_timestamp(
    spark, tmp_path, stop_after
):
    daily_totals = IncrementalDailyTotals(spark, str(tmp_path))
    records = []

    def ingest_files(*days):
        for day in days:
            line = f"t,d,,,,,1,{2 ** len(records)}"
            records.extend(
                make_line_records([line], line, datetime(2024, 1, day), len(records))
            )
        daily_totals.catch_up(make_table_df(spark, "trip_lines", records))

    ingest_files(12)
    if stop_after:
        with interrupted_after(stop_after), pytest.raises(InterruptedError):
            ingest_files(13, 12, 11)
    else:
        ingest_files(13, 12, 11)
    ingest_files(11, 12, 1)
    assert collect_rows(daily_totals.read()) == [("d", 7, 7.0, 127.0)]


def test_merge_is_idempotent_per_batch_label(spark, tmp_path):
    token_counts = IncrementalTokenCounts(spark, str(tmp_path))
    token_counts.create(make_lines_df(spark, ["05\t2", "05\t3", "x\tmany"]))
    for label in ("monday", "tuesday", "monday"):
        token_counts.merge(label, make_lines_df(spark, ["d,05 5"]))
    assert sorted(collect_rows(token_counts.read())) == [
        ("05", 5, 2, 7),
        ("5", 0, 2, 2),
    ]


def test_stale_put_does_not_restore_voided_trip(spark, tmp_path):
    target = CorrectedTrips(spark, str(tmp_path))
    target.create(make_table_df(spark, "trips", [{"trip_id": 1}, {"trip_id": 2}]))
    for batch_id, (change_kind, day) in enumerate(
        [("void", 9), ("put", 3), ("PUT", 20)]
    ):
        change = {
            "trip_id": 1,
            "change_kind": change_kind,
            "issued_at": datetime(2024, 1, day),
        }
        batch_df = make_table_df(
            spark, "trip_corrections", [change | {"correction_id": batch_id}]
        )
        target.merge(f"batch{batch_id}", batch_df)
    assert collect_rows(target.read().select("trip_id")) == [(2,)]
    assert collect_rows(target.quarantine.read().select("change_kind")) == [("PUT",)]


def test_invalid_corrections_are_quarantined_once_across_restart(
    spark, awkward_dir, tmp_path
):
    trips_df, corrections_df = read_tables(
        spark, awkward_dir, "trips", "trip_corrections"
    )
    target = CorrectedTrips(spark, str(tmp_path))
    target.create(trips_df)
    with interrupted_after(writes=1), pytest.raises(InterruptedError):
        target.catch_up(corrections_df, batches=4)
    target.catch_up(corrections_df, batches=2)
    invalid_corrections_sql = """
        SELECT correction_id FROM trip_corrections
        WHERE trip_id IS NULL OR coalesce(change_kind, '') NOT IN ('put', 'void')
    """
    quarantined_rows = collect_rows(target.quarantine.read().select("correction_id"))
    assert_same_rows(quarantined_rows, query_rows(awkward_dir, invalid_corrections_sql))


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_refreshed_totals_match_full_recompute(spark, awkward_dir, tmp_path, writes):
    trips_df, corrections_df = read_tables(
        spark, awkward_dir, "trips", "trip_corrections"
    )
    totals = CabDayTotals(spark, str(tmp_path))
    totals.create(trips_df)
    with interrupted_after(writes), pytest.raises(InterruptedError):
        totals.refresh(trips_df, corrections_df.filter("correction_id < 100"))
    for _ in range(2):
        report_df = totals.refresh(trips_df, corrections_df)
        assert_matches_sql(report_df, awkward_dir, merges.CAB_DAY_TOTALS_REFRESH_SQL)
    recompute_sql = f"""
        SELECT cab_id, dropoff_at::DATE AS trip_day, count(*) AS trip_count,
               coalesce(sum(distance) FILTER (isfinite(distance)), 0) AS distance,
               coalesce(sum(earnings) FILTER (isfinite(earnings)), 0) AS earnings
        FROM ({merges.TRIP_CORRECTIONS_UPSERT_SQL})
        WHERE cab_id IS NOT NULL AND trip_day IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(totals.read(), awkward_dir, recompute_sql)


def make_trip_change(trip_id, cab_id=1, earnings=10.0, month=1, **overrides):
    timestamp = datetime(2024, month, 9)
    values = {"cab_id": cab_id, "distance": 1.0, "earnings": earnings}
    times = {
        "dropoff_at": datetime(2024, 1, 9),
        "sent_at": timestamp,
        "issued_at": timestamp,
    }
    return {"trip_id": trip_id, "change_kind": "put", **values, **times, **overrides}


def test_new_correction_rewrites_only_affected_groups(spark, tmp_path):
    trips_df = make_table_df(
        spark, "trips", [make_trip_change(i, cab_id=i) for i in range(9)]
    )
    corrections = [
        make_trip_change(i, cab_id=10 + i, correction_id=i) for i in range(3)
    ]
    totals = CabDayTotals(spark, str(tmp_path))
    totals.create(trips_df)
    totals.refresh(trips_df, make_table_df(spark, "trip_corrections", corrections))
    corrections.append(make_trip_change(0, cab_id=8, correction_id=3))
    report_df = totals.refresh(
        trips_df, make_table_df(spark, "trip_corrections", corrections)
    )

    rewritten_df = spark.read.parquet(
        str(max((tmp_path / "totals" / "data").iterdir()))
    )
    assert dict(collect_rows(rewritten_df.select("cab_id", "trip_count"))) == {
        10: 0,
        8: 2,
    }
    assert dict(collect_rows(report_df["cab_id", "trip_count"])) == {
        0: 0,
        1: 0,
        2: 0,
        8: 2,
        11: 1,
        12: 1,
    }


def test_incremental_ledger_close_matches_single_close(spark, sample_dir, tmp_path):
    trips_df, corrections_df = read_tables(
        spark, sample_dir, "trips", "trip_corrections"
    )
    ledger = Ledger(spark, str(tmp_path))
    with interrupted_after(writes=1), pytest.raises(InterruptedError):
        cutoff = "< '2024-03-15'"
        ledger.close(
            trips_df.filter(f"sent_at {cutoff}"),
            corrections_df.filter(f"issued_at {cutoff}"),
        )
    ledger.close(trips_df, corrections_df)
    files_before = sorted(tmp_path.rglob("*"))
    ledger.close(trips_df, corrections_df)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert_matches_sql(ledger.read(), sample_dir, merges.MONTHLY_LEDGER_CLOSE_SQL)
    totals_sql = f"""
        SELECT posting_month, sum(sign * distance) AS distance, sum(sign * earnings) AS earnings
        FROM (SELECT *, if(entry = 'post', 1, -1) AS sign FROM ({merges.MONTHLY_LEDGER_CLOSE_SQL}))
        GROUP BY ALL
    """
    assert_matches_sql(ledger.read_totals(), sample_dir, totals_sql)


def test_late_records_for_closed_month_are_posted_to_open_month(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    trips = [make_trip_change(1), make_trip_change(2, month=3)]
    ledger.close(
        make_table_df(spark, "trips", trips),
        make_table_df(spark, "trip_corrections", []),
    )
    backdated_df = make_table_df(
        spark, "trip_corrections", [make_trip_change(1, earnings=12.0, correction_id=1)]
    )
    ledger.close(
        make_table_df(spark, "trips", [*trips, make_trip_change(3, month=2)]),
        backdated_df,
    )
    entries_df = ledger.read().select(
        "trip_id", F.month("posting_month"), "entry", "earnings"
    )
    assert sorted(collect_rows(entries_df)) == [
        (1, 1, "post", 10.0),
        (1, 3, "post", 12.0),
        (1, 3, "reverse", 10.0),
        (2, 3, "post", 10.0),
        (3, 3, "post", 10.0),
    ]


def test_late_quotes_split_and_merge_validity_periods_across_restart(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    quotes = []

    def ingest_quotes(*days_and_prices):
        for day, price in days_and_prices:
            values = {
                "station_id": 1,
                "business_day": date(2024, 1, day),
                "price": price,
            }
            quotes.append({"quote_id": len(quotes), **values})
        history.catch_up(make_table_df(spark, "fuel_quotes", quotes), batches=1)
        validity_cols = F.day("valid_from"), F.day("valid_to")
        return sorted(
            collect_rows(history.read().select(*validity_cols, "price", "quoted_days"))
        )

    assert ingest_quotes((1, 3.0), (9, 3.0)) == [(1, None, 3.0, 2)]
    assert ingest_quotes((5, 4.0)) == [
        (1, 5, 3.0, 1),
        (5, 9, 4.0, 1),
        (9, None, 3.0, 1),
    ]
    with interrupted_after(writes=1), pytest.raises(InterruptedError):
        ingest_quotes((5, 3.0))
    assert (
        ingest_quotes((12, 2.0))
        == ingest_quotes()
        == [(1, 12, 3.0, 3), (12, None, 2.0, 1)]
    )
