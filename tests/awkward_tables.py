"""Generators for small versions of the standard tables, dense with edge cases.

All data is synthetic, including the malformed lines. Values are drawn from short lists, so ties,
duplicates and boundary cases are frequent, and each key type is skewed toward one hot key.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_line_records

DAY_KEYS = [
    *["2024-01-05"] * 8,
    *[
        "2023-12-29",
        "2023-12-31",
        "2024-01-01",
        "2024-01-08",
        "2024-02-29",
        "2024-03-10",
    ]
    * 2,
    *[
        "1/5/2024",
        "01/05/2024",
        "2024-01-05 10:00:00",
        "  2024-01-08",
        "2024-01-08 ",
        "2024-1-5",
    ],
    *["2023-02-29", "13/01/2024", "0000-01-01", "２０２４-01-05", '"2024-01-05"'],
    *[
        "2024-01-05T1",
        "",
        "NULL",
        "Zebra",
        "apple",
        "10",
        "9",
        "\U0001f695",
        "～",
        "\t2024-01-05",
    ],
]
NUMERIC_STRINGS = [
    "7",
    "7.",
    "-.5",
    "1.0E7",
    "+2.25",
    " 3.5 ",
    "\x014\x1f",
    "0",
    "-0.0",
    "1e-4",
]
NON_FINITE_STRINGS = ["NaN", "-NaN", "Infinity", "-Infinity", "1e999"]
NON_NUMERIC_STRINGS = [
    "",
    " ",
    "n/a",
    "nan",
    "inf",
    "１.5",
    '"2"',
    "1 2",
    "1e",
    ".",
    "$3",
    "\xa02",
]
EDGE_CASE_TOKENS = [
    *[
        "5",
        "005",
        "+05",
        "-3",
        "0",
        "-0",
        "x",
        "X",
        "O5",
        "９",
        "4.0",
        "+",
        "1-2",
        "++1",
        "3\x0b",
    ],
    *[
        "1\xa02",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 45,
        "0" * 30 + "2",
        "\U0001f3b1",
    ],
]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\f"]
EDGE_CASE_MEASURES = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -4.5,
    1e-5,
    2.675,
    0.005,
    2.5e7,
]
GAMES = [
    (1, 3, 9),
    (2, 2, 40),
    (3, 4, 4),
    (4, 1, 3),
    (5, 6, 8),
    (6, 2, 5),
    (7, 0, 0),
    (8, 5, 2),
]
START_TIME = datetime(2023, 12, 28)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "trip_lines": _add_duplicate_files(
            _generate_file_records(
                rng, _generate_trip_line, 14, fleets=[1, 1, 2, 3, None]
            )
        ),
        "fuel_lines": _generate_file_records(rng, _generate_fuel_line, 3),
        "draw_lines": _generate_file_records(rng, _generate_draw_line, 8),
        "archive_count_lines": _generate_file_records(rng, _generate_count_line, 5),
        "archive_total_lines": _generate_file_records(rng, _generate_total_line, 5),
        "trips": _add_duplicate_records(
            rng, [_generate_trip(rng, trip_id) for trip_id in range(900)]
        ),
        "trip_corrections": [
            _generate_correction(rng, correction_id)
            for correction_id in range(-20, 280)
        ],
        "cabs": [_generate_cab(rng, cab_id) for cab_id in range(1, 11)],
        "fuel_quotes": [_generate_quote(rng, quote_id) for quote_id in range(70)],
        "draws": _add_duplicate_records(
            rng, [_generate_draw(rng, draw_id) for draw_id in range(600)]
        ),
        "games": [
            {
                "game_id": game_id,
                "game_name": "game",
                "pick_count": pick_count,
                "max_number": max_number,
            }
            for game_id, pick_count, max_number in GAMES
        ],
    }
    lines_after_gap = ["t,5/1/2024,,,,,1,2", "t,2024-09-30,,,,,1,2"]
    tables["trip_lines"] += make_line_records(
        lines_after_gap, "late.txt", first_id=9000, fleet_id=1
    )
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _maybe_replace(rng, value, replacements, probability=0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_file_records(rng, make_line, file_count, fleets=(None,)):
    records = []
    for index in range(file_count):
        fault_rate = 0.0 if index % 2 else 0.15
        lines = [make_line(rng, fault_rate) for _ in range(rng.randint(15, 45))]
        lines += rng.sample(lines, 4)
        arrived_at = START_TIME + timedelta(days=rng.choice([0, 0, 5, 40, 70, 100]))
        fleet_id = rng.choice(fleets)
        records += make_line_records(
            lines, f"{index}.txt", arrived_at, 100 * index, fleet_id=fleet_id
        )
    return records


def _add_duplicate_files(records):
    lines = [record["line"] for record in records if record["file_name"] == "1.txt"]
    variants = [
        lines[::-1],
        lines,
        lines[1:],
        lines + lines[:1],
        ["", "a", "a"],
        ["", "", "a"],
    ]
    for index, variant in enumerate(variants, start=50):
        records += make_line_records(
            variant, f"again-{index}.txt", first_id=100 * index, fleet_id=2
        )
    return records


def _generate_numeric_string(rng, fault_rate):
    valid_value = _maybe_replace(rng, f"{rng.uniform(1, 30):.2f}", NUMERIC_STRINGS, 0.3)
    return _maybe_replace(
        rng,
        _maybe_replace(rng, valid_value, NON_FINITE_STRINGS, 0.004),
        NON_NUMERIC_STRINGS,
        fault_rate,
    )


def _build_line(rng, fields, fault_rate, separator=","):
    if rng.random() < fault_rate:
        fields = fields[: rng.randrange(len(fields))]
    return separator.join(
        fields + _maybe_replace(rng, [], [[""] * 9, ['"a', 'b"'], ["", "x"]], 0.25)
    )


def _generate_trip_line(rng, fault_rate):
    measures = [_generate_numeric_string(rng, fault_rate) for _ in range(2)]
    return _build_line(
        rng, ["t", rng.choice(DAY_KEYS), "", "p", "1", "2", *measures], fault_rate
    )


def _generate_fuel_line(rng, fault_rate):
    prices = [
        _maybe_replace(
            rng, _generate_numeric_string(rng, fault_rate), NON_FINITE_STRINGS
        )
        for _ in range(4)
    ]
    return _build_line(rng, [rng.choice(DAY_KEYS), *prices], fault_rate)


def _generate_total_line(rng, fault_rate):
    measures = [_generate_numeric_string(rng, fault_rate) for _ in range(2)]
    return _build_line(rng, [rng.choice(DAY_KEYS), *measures], fault_rate)


def _generate_token(rng):
    return _maybe_replace(rng, f"{rng.randint(1, 12):02d}", EDGE_CASE_TOKENS, 0.2)


def _generate_draw_line(rng, fault_rate):
    numbers = "".join(
        _generate_token(rng) + rng.choice(SEPARATORS) for _ in range(rng.randint(0, 5))
    )
    return _build_line(rng, [rng.choice(["day", ""]), numbers], fault_rate)


def _generate_count_line(rng, fault_rate):
    edge_case_counts = [
        "",
        " 3",
        "2.5",
        "+4",
        "-1",
        "3000000000",
        "9223372036854775808",
    ]
    count = _maybe_replace(rng, str(rng.randint(1, 6)), edge_case_counts, 0.25)
    return _build_line(
        rng,
        [_maybe_replace(rng, _generate_token(rng), ["", " 5", "a,b"]), count],
        fault_rate,
        "\t",
    )


def _generate_timestamp(rng):
    """Generate a timestamp around New Year, a leap day, a DST change, summer or a clock reset."""
    day_offset = rng.choice([0, 1, 3, 4, 8, 8, 8, 11, 63, 73, 186, 190, 194, -20_000])
    jitter = rng.choice([0, 0, 0, 1, -1])
    return START_TIME + timedelta(
        days=day_offset, minutes=15 * rng.randrange(96), microseconds=jitter
    )


def _generate_delay(rng):
    seconds = rng.choice(
        [-0.5, 0, 5, 5, 5, 3600, 3600.9, 3601, 86_400, 86_400.000001, 604_801]
    )
    return timedelta(seconds=seconds)


def _generate_trip(rng, trip_id):
    dropoff_at = _generate_timestamp(rng)
    minutes = _maybe_replace(rng, rng.choice([15, 30, 45]), [0, -15, 0.25, 600, 3000])
    distance = round(rng.uniform(0.5, 20), 2)
    earnings = round(3 + 2 * distance + 0.2 * min(minutes, 45) + rng.gauss(0, 1), 2)
    return {
        "trip_id": trip_id,
        "cab_id": rng.choice([1] * 5 + [*range(2, 13), None]),
        "pickup_at": _maybe_replace(
            rng, dropoff_at - timedelta(minutes=minutes), [None], 0.05
        ),
        "dropoff_at": _maybe_replace(rng, dropoff_at, [None], 0.05),
        "pickup_zone": rng.choice([1, 1, 2, 3, None]),
        "dropoff_zone": rng.choice([1, 2, 3, 4, None]),
        "distance": _maybe_replace(rng, distance, EDGE_CASE_MEASURES),
        "earnings": _maybe_replace(rng, earnings, EDGE_CASE_MEASURES),
        "sent_at": dropoff_at + _generate_delay(rng),
    }


def _add_duplicate_records(rng, records):
    return records + rng.sample(records, 60) + records[:1] * 300


def _generate_correction(rng, correction_id):
    trip_id = rng.choice([rng.randrange(120), rng.randrange(880, 930), 7, None])
    return _generate_trip(rng, trip_id) | {
        "correction_id": correction_id,
        "change_kind": rng.choice(
            ["put", "put", "put", "void", "void", "PUT", "review", None]
        ),
        "issued_at": START_TIME + timedelta(days=rng.randrange(3)),
    }


def _generate_cab(rng, cab_id):
    return {
        "cab_id": cab_id,
        "fleet_id": [1, 1, 2**60 + 1, 3, None][cab_id % 5],
        "station_id": rng.choice([1, 1, 2, 3, 9, None]),
        "distance_per_unit": rng.choice(
            [18.5, 30.0, None, 0.0, -2.0, math.nan, math.inf]
        ),
    }


def _generate_quote(rng, quote_id):
    day = date(2023, 12, 29) + timedelta(days=rng.choice([0, 3, 7, 7, 9, 62]))
    return {
        "quote_id": quote_id,
        "station_id": _maybe_replace(
            rng, rng.choice([1, 1, 2, 3]), [None, 4, 5, 6], 0.2
        ),
        "business_day": _maybe_replace(rng, day, [None]),
        "price": _maybe_replace(
            rng, round(rng.uniform(2, 4), 3), [None, 0.0, math.nan, math.inf], 0.3
        ),
        "sent_at": _generate_timestamp(rng),
    }


def _generate_draw(rng, draw_id):
    game_id, pick_count, max_number = rng.choice(
        [*GAMES[:5], GAMES[0], GAMES[0], (99, 2, 9), (None, 2, 9)]
    )
    values = rng.sample(range(1, min(max_number, 12) + 1), pick_count)
    tokens = [rng.choice(["{}", "{:02d}", "+{:03d}"]).format(value) for value in values]
    tokens = [_maybe_replace(rng, token, EDGE_CASE_TOKENS, 0.05) for token in tokens]
    tokens = _maybe_replace(rng, tokens, [tokens[1:], tokens + ["1"], ["1"] * 400])
    numbers = "".join(
        token + rng.choice([*SEPARATORS, "\n", "\r\n"]) for token in tokens
    )
    drawn_at = _maybe_replace(rng, _generate_timestamp(rng), [START_TIME], 0.3)
    return {
        "draw_id": draw_id,
        "game_id": _maybe_replace(rng, game_id, [8], 0.02),
        "drawn_at": _maybe_replace(rng, drawn_at, [None], 0.05),
        "numbers": _maybe_replace(rng, numbers, [None, "", " \t", "1,2"], 0.05),
        "sent_at": drawn_at + _generate_delay(rng),
    }
