"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faretally.plans import sql, streams
from faretally.plans.catalog import get_named_queries, get_reference_sql
from faretally.plans.jobs import MALFORMED_LINE_QUARANTINE_SQL
from faretally.sources.lines import stream_lines
from faretally.sources.tables import read_table, table_path
from faretally.streaming.deliveries import DeliveryLog
from faretally.streaming.draws import WeeklyTopStream
from faretally.streaming.lines import DailyNetStream, DailyTotalStream, TokenCountStream
from faretally.streaming.prices import LatestPriceStream
from faretally.streaming.replay import replay_table, stream_table
from faretally.streaming.trips import SlidingTotalStream, TripIngestionStream
from tests.faults import interrupted_after
from tests.support import assert_matches_sql, make_table_df, write_text

NUM_PARTS = 4


@pytest.fixture
def run_with_restart(spark, awkward_dir, tmp_path):
    """Return a runner that fails a job after ``writes`` batch writes, then restarts it.

    The failure occurs before Spark commits the batch, so the restarted job replays that batch
    and then processes the remaining input.
    """

    def write_input_parts(table_name: str, parts: range) -> None:
        table = pq.read_table(table_path(awkward_dir, table_name))
        input_dir = tmp_path / table_name
        input_dir.mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(table[part::NUM_PARTS], input_dir / f"{part}.parquet")

    def run(job_class, table_names, expected_sql, writes, static_inputs=()):
        def run_attempt(parts: range):
            for name in table_names:
                write_input_parts(name, parts)
            job = job_class(spark, str(tmp_path / "job"))
            job.run(
                *(
                    stream_table(spark, str(tmp_path / name), name, 1)
                    for name in table_names
                ),
                *static_inputs,
            )
            return job

        with interrupted_after(writes), pytest.raises(
            StreamingQueryException, match="by the test"
        ):
            run_attempt(range(NUM_PARTS - 1))
        job = run_attempt(range(NUM_PARTS - 1, NUM_PARTS))
        assert_matches_sql(job.read(), awkward_dir, expected_sql)
        return job

    return run


def build_malformed_lines_sql(condition: str) -> str:
    return f"FROM ({MALFORMED_LINE_QUARANTINE_SQL}) WHERE {condition}"


def overdue(table: str, id_column: str, event_time_column: str) -> str:
    return f"SELECT DISTINCT {id_column} FROM {table} WHERE sent_at > {event_time_column} + INTERVAL 24 HOUR"


def test_token_counts(run_with_restart, awkward_dir):
    job = run_with_restart(
        TokenCountStream, ["draw_lines"], streams.STREAM_DRAW_FREQUENCIES_SQL, 2
    )
    expected_sql = build_malformed_lines_sql(
        "source = 'draw' AND reason = 'too_few_fields'"
    )
    assert_matches_sql(job.read_quarantine(), awkward_dir, expected_sql)


def test_daily_totals(run_with_restart, awkward_dir):
    job = run_with_restart(
        DailyTotalStream, ["trip_lines"], streams.STREAM_DAILY_TOTALS_SQL, 1
    )
    assert_matches_sql(
        job.read_quarantine(), awkward_dir, build_malformed_lines_sql("source = 'taxi'")
    )


def test_daily_net(run_with_restart, awkward_dir):
    inputs = ["trip_lines", "fuel_lines"]
    job = run_with_restart(DailyNetStream, inputs, streams.STREAM_DAILY_NET_SQL, 2)
    assert_matches_sql(
        job.read_quarantine(),
        awkward_dir,
        build_malformed_lines_sql("source <> 'draw'"),
    )


@pytest.mark.parametrize("writes", [5, 7])
def test_weekly_top(run_with_restart, awkward_dir, writes):
    statement = streams.STREAM_WEEKLY_TOP_NUMBERS_SQL
    job = run_with_restart(WeeklyTopStream, ["draws"], statement, writes)
    expected_sql = f"{overdue('draws', 'draw_id', 'drawn_at')} AND game_id IS NOT NULL"
    assert_matches_sql(job.overdue.read().select("draw_id"), awkward_dir, expected_sql)


@pytest.mark.parametrize("writes", [3, 4])
def test_each_trip_is_ingested_or_quarantined_exactly_once(
    run_with_restart, awkward_dir, writes
):
    job = run_with_restart(
        TripIngestionStream, ["trips"], streams.STREAM_TRIP_DEDUP_SQL, writes
    )
    expected_sql = (
        f"SELECT trip_id FROM trips EXCEPT SELECT trip_id FROM {sql.VALID_TRIPS}"
    )
    assert_matches_sql(
        job.quarantine.read().select("trip_id"), awkward_dir, expected_sql
    )


@pytest.mark.parametrize("writes", [4, 6])
def test_sliding_totals(spark, run_with_restart, awkward_dir, writes):
    cabs = read_table(spark, awkward_dir, "cabs")
    statement = streams.STREAM_SLIDING_TOTALS_SQL
    job = run_with_restart(
        SlidingTotalStream, ["trips"], statement, writes, static_inputs=[cabs]
    )
    expected_sql = overdue("trips", "trip_id", "dropoff_at")
    assert_matches_sql(job.overdue.read().select("trip_id"), awkward_dir, expected_sql)


def test_latest_prices(run_with_restart):
    run_with_restart(
        LatestPriceStream, ["fuel_quotes"], streams.STREAM_LATEST_PRICES_SQL, 2
    )


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if name.startswith("stream_")]
)
def test_named_stream_resumes_on_single_file_table(spark, awkward_dir, tmp_path, name):
    query = get_named_queries()[name]
    with interrupted_after(2), pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), awkward_dir, get_reference_sql(query)
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), awkward_dir, get_reference_sql(query)
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_replay_fails_if_source_table_has_changed(
    spark, awkward_dir, empty_dir, tmp_path
):
    replay_table(spark, empty_dir, "trips", str(tmp_path))
    with pytest.raises(ValueError, match="has changed"):
        replay_table(spark, awkward_dir, "trips", str(tmp_path))


@pytest.mark.parametrize(
    ("kind", "name"), [(DailyTotalStream, "trip_lines"), (TripIngestionStream, "trips")]
)
def test_each_stream_row_is_read_once(spark, awkward_dir, tmp_path, kind, name):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stream = replay_table(spark, awkward_dir, name, str(tmp_path))
    kind(spark, str(tmp_path)).run(stream.mapInArrow(count_rows, stream.schema))
    assert rows_read.value == read_table(spark, awkward_dir, name).count()


def test_delivery_log_deduplicates_across_full_history_with_partition_pruning(
    spark, tmp_path
):
    log = DeliveryLog(spark, str(tmp_path), "trip_id bigint", "trip_id", file_every=3)

    def ingest(batch_label, *trip_ids):
        records = [
            {"trip_id": n, "sent_at": datetime(1970, 1, 1 + n)} for n in trip_ids
        ]
        new_trips = log.land(batch_label, make_table_df(spark, "trips", records))
        return sorted(row.trip_id for row in new_trips.collect())

    assert [ingest("a", 1, 2, 2), ingest("b"), ingest("c", 8), ingest("d", 1, 9)] == [
        [1, 2],
        [],
        [8],
        [9],
    ]
    assert ingest("c", 8) == [8]
    assert [ingest("e", 9, 10), ingest("f", 11), ingest("g", 12)] == [[10], [11], [12]]
    historical_ids = log.ids_sent_on([2])
    assert [row.trip_id for row in historical_ids.collect()] == [2]
    assert [Path(file).parent.name for file in historical_ids.inputFiles()] == [
        "sent_day=2"
    ]
    assert ingest("h", 2, 3, 12) == [3]


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = TokenCountStream(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            job.run, stream_lines(spark, str(input_dir), 9), interval="1 second"
        )
        try:
            for count in (1, 2):
                # Write a synthetic line, then rename the file so that it appears atomically.
                Path(write_text(tmp_path / "draft", ["d,07"])).rename(
                    input_dir / str(count)
                )
                deadline = time.monotonic() + 120
                while [row.freq for row in job.read().collect()] != [count]:
                    assert time.monotonic() < deadline and not job_future.done()
                    time.sleep(0.2)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert job_future.result(timeout=120).count() == 1
    assert spark.streams.active == []


def test_prices_without_line_id_are_rejected(spark, tmp_path):
    # The input lines are synthetic.
    write_text(tmp_path / "trips/a", ["t,d,,,,,1,1"])
    write_text(tmp_path / "fuel/a", ["d,,,,3"])
    inputs = [
        stream_lines(spark, str(tmp_path / subdir), 1) for subdir in ("trips", "fuel")
    ]
    with pytest.raises(StreamingQueryException, match="need a line_id"):
        DailyNetStream(spark, str(tmp_path / "job")).run(*inputs)


@pytest.mark.parametrize("files", [1, 8])
def test_replay_emits_all_rows_across_micro_batches(
    spark, awkward_dir, tmp_path, files
):
    trips = read_table(spark, awkward_dir, "trips")
    batch_sizes = []
    trips.repartition(files).write.parquet(table_path(str(tmp_path), "trips"))
    (
        replay_table(spark, str(tmp_path), "trips", str(tmp_path / "job"), batches=4)
        .writeStream.foreachBatch(lambda batch, _: batch_sizes.append(batch.count()))
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "checkpoint"))
        .awaitTermination()
    )
    assert len(batch_sizes) == 4
    assert sum(batch_sizes) == trips.count()
