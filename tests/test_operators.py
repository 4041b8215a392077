"""Test the generic operators against brute force on data with skewed keys, nulls and ties."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from faretally.draws import sequences
from faretally.operators import joins, ordering, ranking
from faretally.operators.clipping import ClipRule, sigma_clip_by_key
from faretally.operators.copies import find_duplicate_groups
from faretally.operators.itemsets import frequent_itemsets
from faretally.operators.overlaps import measure_overlaps, filter_overlap_candidates
from faretally.operators.quantiles import compute_exact_quantiles, compute_value_counts
from faretally.operators.rows import filter_complete, swap_columns
from faretally.operators.sessions import sessionize
from faretally.plans import draws as draw_plans
from faretally.plans.models import clipped_earning_rates
from faretally.session import configured
from faretally.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_table_df,
    query_rows,
    collect_rows,
)

SKEWED_KEYS = ["hot"] * 5 + ["a", "b", None]


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so keys span partition boundaries even on small inputs."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rng():
    return random.Random(3)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_filter_complete_keeps_nan_zero_and_negatives(spark):
    records = [(1, math.nan, 0.0), (2, -1.0, 1.0), (3, None, 1.0), (4, 1.0, None)]
    df = spark.createDataFrame(records, "id int, a double, b double")
    assert sorted(row.id for row in filter_complete(df, ["a", "b"]).collect()) == [1, 2]


def test_swap_columns_exchanges_positions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert swap_columns(df, "a", "c").columns == ["c", "b", "a"]
    with pytest.raises(ValueError):
        swap_columns(df, "a", "missing")


def test_positions_have_no_gaps_or_duplicates(spark, rng):
    records = [
        (rng.randrange(30), rng.choice([5] * 9 + [*range(12)])) for _ in range(900)
    ]
    ranked_df = ranking.sort_by_frequency(
        spark.createDataFrame(records, "number int, freq bigint")
    )
    expected = sorted(records, key=lambda record: (-record[1], record[0]))
    assert sorted(collect_rows(ranked_df)) == [
        (pos, *record) for pos, record in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("chunk_bits", [0, 2, 16])
def test_previous_value_crosses_chunk_boundaries_but_not_keys(spark, chunk_bits):
    records = [(pos, pos // 13, pos * 10) for pos in range(1, 40)]
    df = spark.createDataFrame(records, "pos bigint, key int, value int")
    result = ordering.with_previous_value(df, ["key"], "value", "previous", chunk_bits)
    assert sorted(collect_rows(result)) == [
        (pos, key, value, value - 10 if pos > 1 and pos % 13 else None)
        for pos, key, value in records
    ]


@pytest.mark.parametrize("chunk_bits", [0, 3])
def test_draw_sequences_are_independent_of_chunk_size(spark, awkward_dir, chunk_bits):
    tables = read_tables(spark, awkward_dir, "draws", "games")
    gaps = sequences.compute_number_gaps(*tables, chunk_bits)
    overlaps = sequences.overlaps(*tables, chunk_bits)
    assert_matches_sql(gaps, awkward_dir, draw_plans.NUMBER_GAPS_SQL)
    assert_matches_sql(overlaps, awkward_dir, draw_plans.CONSECUTIVE_DRAW_OVERLAP_SQL)


def test_draw_positions_skip_duplicate_and_incomplete_draws(spark):
    # Synthetic draws sharing one timestamp; the last id is repeated with a later timestamp.
    noon = datetime(2024, 1, 1, 12)
    later = datetime(2024, 1, 2)
    valid_draws = [(i, 1, noon, "1 2") for i in range(1, 201)] + [
        (200, 1, later, "1 2")
    ]
    edge_cases = [
        (7, 1, noon, "02\t+1"),
        (301, None, noon, "1 2"),
        (302, 2, noon, "1 2"),
    ]
    edge_cases += [
        (303, 1, None, "1 2"),
        (304, 1, noon, None),
        (305, 1, noon, ""),
        (306, 1, noon, "1 1"),
    ]
    columns = ("draw_id", "game_id", "drawn_at", "numbers")
    draws = make_table_df(
        spark,
        "draws",
        [dict(zip(columns, draw)) for draw in valid_draws + edge_cases + valid_draws],
    )
    games = make_table_df(
        spark, "games", [{"game_id": 1, "pick_count": 2, "max_number": 9}]
    )
    assert sorted(collect_rows(sequences.add_draw_positions(draws, games))) == [
        (pos, draw_id, 1, [1, 2], drawn_at)
        for pos, (draw_id, _, drawn_at, _) in enumerate(valid_draws, 1)
    ]


def test_as_of_join_matches_latest_day_on_or_before_left_day(spark, rng):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(20)]
    left = [
        (index, rng.choice(SKEWED_KEYS), rng.choice([*days, None]))
        for index in range(200)
    ]
    right = {
        (rng.choice(SKEWED_KEYS), rng.choice([*days, None])): rng.choice([1, None])
        for _ in days
    }

    def find_as_of_match(key, day):
        candidates = [
            (d, v) for (k, d), v in right.items() if key and day and d and k == key
        ]
        return max((row for row in candidates if row[0] <= day), default=(None, None))

    result = joins.join_as_of(
        spark.createDataFrame(left, "id int, key string, day date"),
        spark.createDataFrame(
            [(*k, v) for k, v in right.items()], "key string, since date, v int"
        ),
        ["key"],
        "day",
        "since",
    )
    assert_same_rows(
        collect_rows(result), [(*row, *find_as_of_match(*row[1:])) for row in left]
    )


def test_sessionize_matches_sequential_scan(spark, rng):
    gap, spans = timedelta(hours=2), []
    for _ in range(500):
        start = datetime(1969, 12, 20) + timedelta(
            minutes=30 * rng.randrange(2000), microseconds=rng.choice([0, 0, 1])
        )
        spans.append(
            (
                rng.choice(SKEWED_KEYS),
                start,
                start + timedelta(hours=rng.choice([0, 0.5, 1, 9])),
            )
        )

    expected = []
    for key, key_spans in group_by_key((key, span) for key, *span in spans).items():
        sessions = []
        for start, end in sorted(key_spans):
            if not sessions or start - sessions[-1][1] > gap:
                sessions.append([start, end, 0])
            sessions[-1][1:] = max(sessions[-1][1], end), sessions[-1][2] + 1
        expected += [(key, *session) for session in sessions]
    df = spark.createDataFrame(
        spans, "key string, start timestamp_ntz, end timestamp_ntz"
    )
    assert_same_rows(
        collect_rows(sessionize(df, ["key"], "start", "end", 7200, [], "spans")),
        expected,
    )


@pytest.mark.parametrize("window_limit", [0, 30, 9999])
def test_overlap_filter_drops_only_non_overlapping_spans_in_small_groups(
    spark, rng, window_limit
):
    def to_timestamp(hour_offset):
        return datetime(1969, 12, 20) + timedelta(hours=hour_offset)

    group_sizes = Counter({"hot": 400, "a": 31, "b": 30, None: 20, "single": 1})
    expected = []
    starts = [
        (key, rng.randrange(5 * group_sizes[key])) for key in group_sizes.elements()
    ]
    hour_ranges = [
        (key, range(start, start + rng.choice([1] * 9 + [2, 20])))
        for key, start in starts
    ]
    for i, (key, hours) in enumerate(hour_ranges):
        overlaps = [
            {*hours} & {*other}
            for j, (k, other) in enumerate(hour_ranges)
            if k == key and j != i
        ]
        if any(overlaps) or key == "hot" or group_sizes[key] > window_limit:
            expected.append(
                (i, key, sum(map(bool, overlaps)), 3600.0 * len(set().union(*overlaps)))
            )

    spans = spark.createDataFrame(
        [
            (i, key, to_timestamp(hours.start), to_timestamp(hours.stop))
            for i, (key, hours) in enumerate(hour_ranges)
        ],
        "id int, key string, start timestamp_ntz, end timestamp_ntz",
    )
    candidates = filter_overlap_candidates(spans, "key", "start", "end", window_limit)
    assert_same_rows(
        collect_rows(measure_overlaps(candidates, "key", "id", "start", "end")),
        expected,
    )


def test_quantiles_match_nearest_rank_values(spark, rng):
    records = [
        (rng.choice(SKEWED_KEYS), rng.choice([rng.random(), 0.5, -1.0]))
        for _ in range(1500)
    ]
    records += [("single", 7.0)]
    levels = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "top": Fraction(1)}
    df = spark.createDataFrame([*records, ("hot", None)], "key string, value double")
    result = compute_exact_quantiles(
        compute_value_counts(df, ["key"], "value"), ["key"], "value", levels
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(level * len(values)) - 1]
                for level in levels.values()
            ),
        )
        for key, values in group_by_key(records).items()
    ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("hash_function", [xxhash64, lambda _: lit(0)])
def test_duplicate_detection_is_exact_despite_hash_collisions(spark, hash_function):
    contents = {
        "z": "aab",
        "y": "abb",
        "x": "baa",
        "w": "bab",
        "v": "ab",
        "u": "abc",
        "t": "aba",
    }
    records = [(name, value) for name, values in contents.items() for value in values]
    indexed_records = [(index, *record) for index, record in enumerate(records)]
    df = spark.createDataFrame(indexed_records, "id int, file string, line string")
    duplicates = find_duplicate_groups(df, "file", "line", "id", hash_function)
    assert sorted(collect_rows(duplicates)) == [
        ("t", "z", 3),
        ("w", "y", 3),
        ("x", "z", 3),
    ]


def test_frequent_itemsets_match_brute_force_subset_counts(spark, rng):
    baskets = [
        (rng.choice(SKEWED_KEYS), sorted(rng.sample(range(14), rng.randint(0, 5))))
        for _ in range(600)
    ]
    baskets += [("a", list(range(20, 28)))] * 6 + [("few", [1, 2])] * 2
    expected = []
    for key, key_baskets in group_by_key(baskets).items():
        subsets = (
            s
            for b in key_baskets
            for n in range(1, 9)
            for s in itertools.combinations(b, n)
        )
        expected += [
            (key, list(subset), freq, len(key_baskets))
            for subset, freq in Counter(subsets).items()
            if freq >= 3 and freq * 50 >= len(key_baskets)
        ]
    df = spark.createDataFrame(baskets, "key string, items array<int>")
    assert_same_rows(
        collect_rows(frequent_itemsets(df, ["key"], "items", 3, Fraction(1, 50))),
        expected,
    )


def compute_clipped_stats(values: list[float], max_passes: int = 10) -> tuple:
    inliers, passes = values, 0
    while passes < max_passes:
        mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
        next_inliers = [
            value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-6
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, passes = next_inliers, passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        statistics.fmean(inliers),
        min(inliers),
        max(inliers),
    )


@pytest.mark.parametrize(
    ("window_limit", "max_passes"), [(0, 10), (100, 3), (9999, 10), (100, 0)]
)
def test_sigma_clipping_is_consistent_for_small_and_large_groups(
    spark, rng, window_limit, max_passes
):
    records = [(rng.choice(SKEWED_KEYS), rng.lognormvariate(0, 1)) for _ in range(700)]
    records += [("endless", 10.0**power) for power in range(40)]
    records += [("flat", 0.1)] * 30 + [("single", 2.0)]
    df = spark.createDataFrame([*records, ("a", None)], "key string, x double")
    result = sigma_clip_by_key(
        df, "key", "x", ClipRule(max_passes=max_passes), window_limit
    )
    expected = [
        (key, *compute_clipped_stats(values, max_passes))
        for key, values in group_by_key(records).items()
    ]
    assert_same_rows(collect_rows(result), expected)


def test_clipped_earning_rates_match_brute_force(spark, data_dir):
    query = """
        SELECT cab_id, earnings / distance FROM (SELECT DISTINCT * FROM trips)
        WHERE cab_id IS NOT NULL AND isfinite(distance + earnings) AND distance > 0 AND earnings > 0
    """
    expected = [
        (cab, *compute_clipped_stats(cab_rates))
        for cab, cab_rates in group_by_key(query_rows(data_dir, query)).items()
    ]
    assert_same_rows(collect_rows(clipped_earning_rates(spark, data_dir)), expected)
