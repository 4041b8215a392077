"""Tests for column expressions against Python references. Edge-case strings are synthetic."""

import itertools
import math
import random
import re
import struct
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from faretally.functions import dates, numbers, text
from faretally.operators.aggregates import sum_by_key
from faretally.plans.basics import sink_comma
from faretally.session import configured
from tests.awkward_tables import (
    NON_NUMERIC_STRINGS,
    NUMERIC_STRINGS,
    EDGE_CASE_TOKENS,
    NON_FINITE_STRINGS,
)
from tests.support import assert_same_rows, query_rows, collect_rows


@pytest.fixture(params=["true", "false"])
def evaluate(spark, request):
    """Yield a helper that applies a column function to values, with ANSI mode on and off."""

    def apply(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn("value")).collect()]

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


def printed(value: float) -> str:
    """Format a double using the digits of Python's shortest round-trip representation."""
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(value)]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def as_int32(token: str) -> int | None:
    is_int32 = re.fullmatch("[+-]?[0-9]+", token) and -(2**31) <= int(token) < 2**31
    return int(token) if is_int32 else None


def test_parse_double_accepts_signs_exponents_and_padding(evaluate):
    inputs = NUMERIC_STRINGS + NON_FINITE_STRINGS
    expected = [float(value.strip("\x01\x1f ")) for value in inputs]
    assert list(map(repr, evaluate(numbers.parse_double, inputs))) == list(
        map(repr, expected)
    )


def test_parse_double_returns_null_for_non_numeric_strings(evaluate):
    inputs = [*NON_NUMERIC_STRINGS, "NAN", "-inf", "INFINITY", "NaNs", "--1", None]
    assert evaluate(numbers.parse_double, inputs) == [None] * len(inputs)


def test_parse_integer_requires_unpadded_ascii_in_int32_range(evaluate):
    inputs = [*EDGE_CASE_TOKENS, "", " 5", "5\n", "-2147483649"]
    assert evaluate(numbers.parse_integer, inputs) == [
        as_int32(token) for token in inputs
    ]


def test_integer_list_validation_matches_per_token_validation(evaluate):
    inputs = [
        "".join(p) for n in range(6) for p in itertools.product("1+- x", repeat=n)
    ]
    inputs += EDGE_CASE_TOKENS
    token_lists = [[token for token in value.split(" ") if token] for value in inputs]
    assert evaluate(numbers.has_non_integer_token, inputs) == [
        not all(re.fullmatch("[+-]?[0-9]+", token) for token in tokens)
        for tokens in token_lists
    ]
    assert evaluate(numbers.has_only_integers, inputs) == [
        None not in map(as_int32, tokens) for tokens in token_lists
    ]


def test_tokenizer_splits_only_on_five_whitespace_delimiters(evaluate):
    values = [" a\t\tb\r\nc\fd ", "a\x0bb c\xa0d,e", " ", "", None]
    expected = [["a", "b", "c", "d"], ["a\x0bb", "c\xa0d,e"], [], [], None]
    assert evaluate(text.tokens, values) == expected


def test_format_double_uses_shortest_representation(evaluate):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        10.0,
        1e7,
        9999999.5,
        1e-3,
        1.25e-4,
        math.nan,
        math.inf,
        -math.inf,
    ]
    values += [2e23, 1e23, 8.41e21, 2.82879384806159e17, 1.7976931348623157e308]
    values += [
        float(f"{rng.randint(1, 99999)}e{rng.randint(-30, 30)}") for _ in range(5000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 25) for _ in range(5000)]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)]
    values += [2.0**exponent for exponent in range(-200, 200)]
    assert evaluate(numbers.format_double, values, "double") == list(
        map(printed, values)
    )


def test_exported_trips_match_reference_formatting(spark, data_dir):
    query = "SELECT dropoff_at::DATE, distance, earnings FROM trips"
    expected = [
        (f"{day},{printed(distance)},{printed(earnings)}",)
        for day, distance, earnings in query_rows(data_dir, query)
        if None not in (day, distance, earnings)
    ]
    assert_same_rows(collect_rows(sink_comma(spark, data_dir)), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sums_equal_decimal_arithmetic_bit_for_bit(spark, partitions):
    rng = random.Random(2)
    values = [
        2.675,
        1.005,
        -0.005,
        0.004999,
        1e-300,
        999999999999999.9,
        -999999999999999.9,
    ]
    values += [
        float(f"{rng.randrange(10 ** rng.randint(1, 16))}5e-3") for _ in range(4000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 15) for _ in range(4000)]
    values += [round(rng.uniform(-50, 50), 2) for _ in range(4000)]
    records = [(index % 3000, value) for index, value in enumerate(values)]
    records += [(3000, 999999999999999.9)] * 500
    invalid_records = [
        (key, x) for key in (0, -1) for x in (None, math.nan, math.inf, 1e15, -1e300)
    ]

    expected = dict.fromkeys(range(3001), Decimal(0))
    for key, value in records:
        expected[key] += Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    df = spark.createDataFrame(
        records + invalid_records, "key int, value double"
    ).repartition(partitions)
    actual = dict(collect_rows(sum_by_key(df, ["key"], ["value"], scale=2)))
    assert actual == {key: float(total) for key, total in expected.items()} | {-1: None}


def test_date_parsers_accept_only_valid_dates_in_supported_formats(evaluate):
    valid_dates = [
        "2024-02-29",
        "2/29/2024",
        "02/29/2024",
        "  2024-02-29 10:00",
        "2/29/2024 x",
    ]
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "29/2/2024",
        "2/29/24",
        "2024-02-29T1",
        "\t2/29/2024",
        "",
    ]
    leap_day = date(2024, 2, 29)
    assert (
        evaluate(dates.calendar_date, valid_dates + invalid_dates)
        == [leap_day] * 5 + [None] * 7
    )
    assert (
        evaluate(dates.iso_date, valid_dates + invalid_dates)
        == [leap_day] + [None] * 11
    )


def test_durations_ignore_session_time_zone_dst(spark, evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]

    def to_epoch_seconds(timestamp):
        return dates.whole_periods(dates.epoch_micros(timestamp), 1)

    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(to_epoch_seconds, timestamps, "timestamp_ntz") == [
            1_710_037_800,
            -1,
        ]
