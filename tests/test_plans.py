"""Tests for physical plan properties that cannot be verified from query results alone."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when, xxhash64

from faretally.draws.sequences import add_draw_positions
from faretally.incremental.batches import batches_by_arrival
from faretally.operators.joins import join_lookup, build_key_filter
from faretally.operators.ordering import RANGE_ID_COLUMN, sort_by_key, sorted_ranges
from faretally.plans import audits, basics, draws, earnings
from faretally.session import configured
from faretally.sources.scratch import checkpoint
from faretally.sources.tables import read_table, read_tables
from faretally.trips.audits import compute_duplicate_line_overcount
from faretally.trips.feed import get_valid_trips
from tests.support import assert_matches_sql, get_query_plan, collect_rows, write_tables


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range|Single)", plan))


def test_top_k_shuffles_partial_counts_once(spark, sample_dir):
    plan = get_query_plan(basics.top_k(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert count_shuffles(plan) == 1


def test_net_earnings_uses_partial_aggregation_and_splits_each_line_once(
    spark, sample_dir
):
    plan = get_query_plan(basics.net_earnings(spark, sample_dir))
    assert "partial_sum" in plan and "partial_max_by" in plan
    assert count_shuffles(plan) == 2
    assert plan.count("split(line") == 2


def test_deduplication_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(earnings.daily_totals_trend(spark, sample_dir), "formatted")
    assert "IsNotNull(dropoff_at)" in plan
    assert not re.search("remark|pickup|cab_id", plan)


@pytest.mark.parametrize(
    "query",
    [
        earnings.monthly_top_routes,
        earnings.best_and_worst_days,
        draws.game_hot_cold_numbers,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(query(spark, sample_dir))
    )


def test_arrival_batches_push_down_upper_bound(spark, sample_dir):
    batches = batches_by_arrival(read_table(spark, sample_dir, "trip_lines"), [], 3)
    assert len(batches) == 3
    for batch in batches.values():
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(line_id",
            get_query_plan(batch, "formatted"),
        )


def test_incremental_batch_pushes_down_high_water_mark(spark, sample_dir):
    lines = read_table(spark, sample_dir, "trip_lines")
    [batch] = batches_by_arrival(lines, ["through_9"], 1).values()
    assert re.search(
        r"PushedFilters: .*GreaterThan\(line_id,9\)", get_query_plan(batch, "formatted")
    )


def test_key_filter_pushes_down_bounds_and_broadcasts_keys(spark, sample_dir):
    key_filter = build_key_filter(spark.range(5, 8).toDF("trip_id"), ["trip_id"])
    plan = get_query_plan(
        key_filter(read_table(spark, sample_dir, "trips")), "formatted"
    )
    assert "LessThanOrEqual(trip_id,7)" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("fits", [True, False])
@pytest.mark.parametrize(
    "query", [earnings.trip_net_earnings, earnings.fleet_net_rollup]
)
def test_prices_are_broadcast_only_if_they_are_small(
    spark, sample_dir, monkeypatch, query, fits
):
    monkeypatch.setattr("faretally.operators.joins.fits_broadcast", lambda *_: fits)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ("BroadcastHashJoin" in get_query_plan(query(spark, sample_dir))) == fits


def test_sort_by_key_prunes_line_column(spark, sample_dir):
    plan = get_query_plan(basics.sort_by_key(spark, sample_dir), "formatted")
    assert "Scan parquet" in plan and not re.search(r"\bline#", plan)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_compares_only_duplicate_candidates_when_broadcastable(
    spark, awkward_dir, broadcast_bytes
):
    result = compute_duplicate_line_overcount(
        read_table(spark, awkward_dir, "trip_lines"), broadcast_bytes
    )
    candidate_filter = re.search(
        r"WHEN isnotnull\(freq#\w+\) THEN line#", get_query_plan(result)
    )
    assert bool(candidate_filter) == bool(broadcast_bytes)
    assert_matches_sql(result, awkward_dir, audits.REPEATED_TRIP_OVERCOUNT_SQL)


def test_non_overlapping_trips_are_excluded_from_range_sort(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []

    def sorted_ranges_spy(*args):
        ranges = sorted_ranges(*args)
        sorted_row_counts.append(ranges.count())
        return ranges

    def make_trip(trip_id, cab_id, *hours):
        start, end = (datetime(2024, 1, 1) + timedelta(hours=hour) for hour in hours)
        return {
            "trip_id": trip_id,
            "cab_id": cab_id,
            "pickup_at": start,
            "dropoff_at": end,
        }

    monkeypatch.setattr("faretally.operators.overlaps.sorted_ranges", sorted_ranges_spy)
    # Synthetic data: back-to-back trips for each cab, plus one trip that spans decades.
    trips = [make_trip(i, i % 40, i // 40, i // 40 + 1) for i in range(400)]
    trips += [trips[0], trips[1], make_trip(400, 0, -200_000, 0.5)]
    trips += [
        make_trip(401, None, 0, 1),
        make_trip(402, None, 0, 1),
        make_trip(403, 2, 1, 1),
        make_trip(404, 2, 3, 1),
    ]
    trips += [
        make_trip(405, 2, 0, 1) | {"pickup_at": None},
        make_trip(406, 2, 0, 1) | {"dropoff_at": None},
    ]
    result = audits.overlapping_trips(spark, write_tables(tmp_path, trips=trips))
    assert sorted(collect_rows(result)) == [
        (0, 0, 1, 1800.0, None),
        (400, 0, 1, 1800.0, None),
    ]
    # Start and end events for trips 0 and 400, and for trip 1, which overlaps only its duplicate.
    assert sorted_row_counts == [6]


@pytest.mark.parametrize(
    ("copies", "exchanges"), [(3, ["range"]), (5000, ["range", "hash"])]
)
def test_draw_positions_use_one_shuffle_unless_duplicates_cause_skew(
    spark, sample_dir, monkeypatch, copies, exchanges
):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return checkpoint(df)

    raw_draws, games = read_tables(spark, sample_dir, "draws", "games")
    expected = sorted(collect_rows(add_draw_positions(raw_draws, games)))
    first_draw = raw_draws.filter(col("draw_id") == expected[0][1])
    duplicates = first_draw.withColumn(
        "copy", explode(sequence(lit(1), lit(copies)))
    ).drop("copy")
    monkeypatch.setattr("faretally.operators.ordering.checkpoint", checkpoint_spy)
    assert (
        sorted(collect_rows(add_draw_positions(raw_draws.union(duplicates), games)))
        == expected
    )
    [plan] = plans
    assert re.findall(r"Exchange (\w+)partitioning", plan) == exchanges
    assert re.search("WindowGroupLimit .* Partial", plan) or "hash" not in exchanges
    assert "HashAggregate" not in plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 300_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "strategy"),
    [(10**6, "BroadcastHashJoin"), (1000, "SortMergeJoin(skew=true)")],
)
def test_uses_skew_join_if_lookup_exceeds_broadcast_limit(
    spark, skewed, broadcast_bytes, strategy
):
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with configured(spark, scaled_down_conf):
        lookup = spark.range(1000).toDF("key")
        joined = join_lookup(skewed, lookup, ["key"], broadcast_bytes=broadcast_bytes)
        result = joined.groupBy("key").agg(count("*"), F.max("payload"))
        assert sum(row[1] for row in collect_rows(result)) == 300_000
        assert strategy in get_query_plan(result)


def test_skewed_key_is_balanced_across_range_partitions(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = collect_rows(
            sorted_ranges(skewed, ["key", "payload"]).groupBy(RANGE_ID_COLUMN).count()
        )
    assert max(size for _, size in sizes) < 300_000 / 5


def test_trips_partitioned_by_id_are_not_reshuffled(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trips").repartition("trip_id")
    assert count_shuffles(get_query_plan(get_valid_trips(trips))) == 1


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_sort_caps_partition_count_to_preserve_file_name_order(spark, skewed, setting):
    with configured(spark, {setting: "500000"}):
        assert "NULLS FIRST, 100000)" in get_query_plan(sort_by_key(skewed, ["key"]))
