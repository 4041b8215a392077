"""Reporting queries for lottery draw numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.draws import backtest, combinations, numbers, rules, sequences, tokens
from faretally.plans import sql
from faretally.sources.tables import read_table, read_tables

# Frequency of every possible number, for each game with at least one valid draw.
_ALL_NUMBERS = f"""(
    WITH valid AS {sql.VALID_DRAWS}
    SELECT game_id, number, count(draw_id) AS freq
    FROM (SELECT game_id, unnest(generate_series(1, max_number))::INT AS number
          FROM games SEMI JOIN valid USING (game_id))
    LEFT JOIN (SELECT game_id, draw_id, unnest(picks) AS number FROM valid) USING (game_id, number)
    GROUP BY ALL)"""

_ORDERED_DRAWS = f"""(
    SELECT *, row_number() OVER game AS place, lag(picks) OVER game AS previous,
           count(*) OVER (PARTITION BY game_id) AS places
    FROM {sql.VALID_DRAWS} WHERE drawn_at IS NOT NULL
    WINDOW game AS (PARTITION BY game_id ORDER BY drawn_at, draw_id))"""


def number_frequencies_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drawn numbers by normalized value and summarize their raw token variants."""
    return tokens.count_normalized_numbers(read_table(spark, data_dir, "draw_lines"))


NUMBER_FREQUENCIES_MERGED_SQL = f"""
SELECT number, sum(freq)::BIGINT AS freq, count(*) AS spellings,
       first(token ORDER BY freq DESC, token) AS top_spelling,
       sum(freq) / sum(sum(freq)) OVER () AS share
FROM {sql.NUMBER_COUNTS} GROUP BY number
"""


def draw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draws that violate their game's rules, reporting the first violation for each."""
    return rules.find_rule_violations(*read_tables(spark, data_dir, "draws", "games"))


DRAW_RULE_VIOLATIONS_SQL = f"""
WITH cut AS (SELECT DISTINCT *, {sql.tokenize("numbers")} AS pieces FROM draws),
parsed AS (SELECT *, [TRY_CAST(t AS DOUBLE) FOR t IN pieces] AS picks FROM cut)
SELECT * FROM (
    SELECT draw_id, game_id, len(pieces)::INT AS token_count, CASE
        WHEN pick_count IS NULL THEN 'unknown_game'
        WHEN len(pieces) = 0 THEN 'no_numbers'
        WHEN false IN [regexp_full_match(t, '[+-]?[0-9]+') FOR t IN pieces] THEN 'not_integer'
        WHEN list_min(picks) < 1 OR list_max(picks) > max_number THEN 'out_of_range'
        WHEN len(pieces) <> pick_count THEN 'wrong_count'
        WHEN len(list_distinct(picks)) < len(picks) THEN 'repeated_number' END AS reason
    FROM parsed LEFT JOIN games USING (game_id))
WHERE reason IS NOT NULL
"""


def game_hot_cold_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most and five least frequently drawn numbers per game."""
    return numbers.hot_and_cold(*read_tables(spark, data_dir, "draws", "games"))


GAME_HOT_COLD_NUMBERS_SQL = f"""
SELECT game_id, side,
       row_number() OVER (PARTITION BY game_id, side
                          ORDER BY if(side = 'hot', -freq, freq), number)::INT AS pos,
       number, freq
FROM (SELECT *, unnest(['hot', 'cold']) AS side FROM {_ALL_NUMBERS}) QUALIFY pos <= 5
"""


def running_top_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's top five numbers by cumulative frequency at each month end."""
    return numbers.running_top(*read_tables(spark, data_dir, "draws", "games"))


RUNNING_TOP_NUMBERS_SQL = f"""
WITH drawn AS (
    SELECT game_id, {sql.trunc_to_month("drawn_at")} AS drawn_in, unnest(picks) AS number
    FROM {sql.VALID_DRAWS})
SELECT game_id, month_start,
       row_number() OVER (PARTITION BY game_id, month_start
                          ORDER BY count(*) DESC, number)::INT AS pos,
       number, count(*) AS freq
FROM (SELECT DISTINCT game_id, drawn_in AS month_start FROM drawn) JOIN drawn USING (game_id)
WHERE drawn_in <= month_start GROUP BY game_id, month_start, number QUALIFY pos <= 5
"""


def game_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's chi-square statistic against a uniform distribution of numbers."""
    return numbers.compute_chi_square(*read_tables(spark, data_dir, "draws", "games"))


GAME_UNIFORMITY_SQL = f"""
WITH sizes AS (
    SELECT game_id, games.pick_count AS k, games.max_number AS m, count(draw_id) AS n
    FROM games LEFT JOIN {sql.VALID_DRAWS} USING (game_id) GROUP BY ALL)
SELECT game_id, n AS draw_count, greatest(m - count(*) FILTER (freq > 0), 0)::INT AS never_drawn,
       CASE WHEN n > 0 AND k <> m
            THEN sum(pow(freq - n * k / m, 2) / (n * k / m)) * (m - 1) / (m - k) END AS chi_square
FROM sizes LEFT JOIN {_ALL_NUMBERS} USING (game_id) GROUP BY game_id, k, m, n
"""


def number_pair_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected co-occurrence counts of number pairs per game."""
    return combinations.pair_frequencies(
        *read_tables(spark, data_dir, "draws", "games")
    )


NUMBER_PAIR_FREQUENCIES_SQL = f"""
WITH drawn AS (
    SELECT draw_id, game_id, unnest(picks) AS number,
           count(*) OVER (PARTITION BY game_id) * pick_count * (pick_count - 1)
               / (max_number::DOUBLE * (max_number - 1)) AS expected
    FROM {sql.VALID_DRAWS})
SELECT a.game_id, a.number AS number_a, b.number AS number_b, count(*) AS freq, a.expected,
       count(*) / a.expected AS ratio
FROM drawn a JOIN drawn b ON a.draw_id = b.draw_id AND a.number < b.number
GROUP BY a.game_id, a.number, b.number, a.expected
"""


def repeated_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full combinations drawn more than once in the same game."""
    return combinations.find_repeated_combinations(
        *read_tables(spark, data_dir, "draws", "games")
    )


REPEATED_COMBINATIONS_SQL = f"""
SELECT game_id, array_to_string(picks, ' ') AS combination, count(*) AS freq,
       min(drawn_at) AS first_drawn_at, max(drawn_at) AS last_drawn_at
FROM {sql.VALID_DRAWS} GROUP BY ALL HAVING freq > 1
"""


def frequent_number_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets per game, with a minimum count of five and minimum support of 1%."""
    return combinations.find_frequent_itemsets(
        *read_tables(spark, data_dir, "draws", "games")
    )


FREQUENT_NUMBER_SETS_SQL = f"""
WITH masks AS (
    SELECT game_id, picks, count(*) OVER (PARTITION BY game_id) AS n,
           unnest(range(1 << pick_count)) AS mask
    FROM {sql.VALID_DRAWS}),
subsets AS (
    SELECT game_id, n, list_filter(picks, lambda p, i: (mask >> (i - 1)) & 1 = 1) AS chosen
    FROM masks)
SELECT game_id, array_to_string(chosen, ' ') AS number_set, len(chosen)::INT AS set_size,
       count(*) AS freq, count(*) / n AS support
FROM subsets WHERE len(chosen) >= 2 GROUP BY game_id, chosen, n HAVING freq >= 5 AND 100 * freq >= n
"""


def number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each number's current gap and longest gap between appearances, in draws."""
    return sequences.compute_number_gaps(
        *read_tables(spark, data_dir, "draws", "games")
    )


NUMBER_GAPS_SQL = f"""
SELECT game_id, number, count(*) AS freq, max(drawn_at) AS last_drawn_at, max(gap) AS longest_gap,
       min(places - place) AS current_gap
FROM (SELECT *, place - lag(place) OVER (PARTITION BY game_id, number ORDER BY place) - 1 AS gap
      FROM (SELECT *, unnest(picks) AS number FROM {_ORDERED_DRAWS}))
GROUP BY ALL
"""


def consecutive_draw_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of overlap sizes between consecutive draws per game."""
    return sequences.overlaps(*read_tables(spark, data_dir, "draws", "games"))


CONSECUTIVE_DRAW_OVERLAP_SQL = f"""
SELECT game_id, len(list_intersect(picks, previous))::INT AS shared_numbers,
       count(*) AS draw_count, count(*) / sum(count(*)) OVER (PARTITION BY game_id) AS share
FROM {_ORDERED_DRAWS} WHERE place > 1 GROUP BY game_id, shared_numbers
"""


def top_five_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each game's top five numbers from prior days against a random baseline."""
    return backtest.backtest_top_numbers(
        *read_tables(spark, data_dir, "draws", "games")
    )


TOP_FIVE_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, drawn_at::DATE AS day FROM {sql.VALID_DRAWS} WHERE drawn_at IS NOT NULL),
drawn AS (
    SELECT game_id, day, number, count(*) AS freq
    FROM (SELECT *, unnest(picks) AS number FROM dated) GROUP BY ALL),
earlier AS (
    SELECT game_id, day, number, sum(coalesce(freq, 0)) OVER (
        PARTITION BY game_id, number ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
    FROM (SELECT DISTINCT game_id, day, unnest(generate_series(1, max_number)) AS number FROM dated)
    LEFT JOIN drawn USING (game_id, day, number)),
tested AS (
    SELECT game_id, len(list_intersect(picks, top)) AS hits
    FROM dated JOIN (SELECT game_id, day, list(number ORDER BY so_far DESC, number)[:5] AS top
                     FROM earlier WHERE so_far IS NOT NULL GROUP BY ALL) USING (game_id, day)),
possible AS (
    SELECT game_id, n, pick_count AS k, max_number AS m, least(5, m) AS p,
           unnest(generate_series(0, least(p, k)))::INT AS hits
    FROM games JOIN (SELECT game_id, count(*) AS n FROM tested GROUP BY ALL) USING (game_id))
SELECT game_id, hits, count(tested.hits) AS draw_count,
       CASE WHEN k - hits > m - p THEN 0 ELSE n * {sql.binomial("p", "hits")}
           * {sql.binomial("m - p", "k - hits")} / {sql.binomial("m", "k")} END AS expected_count
FROM possible LEFT JOIN tested USING (game_id, hits) GROUP BY game_id, hits, n, k, m, p
"""
