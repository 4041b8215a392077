"""End-to-end job tests on text files: exact output, quarantine, strict mode and resume.

All input lines are synthetic, including the malformed ones.
"""

import math
from pathlib import Path

import pytest

from faretally.jobs import conversions, draws, trips
from faretally.jobs.landing import run_landing
from faretally.jobs.output import JobOutput
from faretally.jobs.validation import run_validation
from faretally.plans.jobs import TRIP_DAILY_NET_SQL
from faretally.session import configured
from faretally.sources.delimited import Field, Layout
from faretally.sources.tables import read_table, table_paths
from tests.support import (
    assert_matches_sql,
    read_part_file_lines,
    make_line_records,
    query_rows,
    collect_rows,
    write_tables,
    write_text,
)

DRAW_LINES = [
    "2024-01-03,05 09 12 23 45,2",
    "2024-01-06,05 09 12 23 31,3",
    "2024-01-10,05 09 12 45 50,2",
    "2024-01-13,05 09 12 23 07,4",
    "2024-01-17,05 09 18 27 36,2",
    "2024-01-20,05 11 22 33 44,5",
]
TRIP_LINES = [
    "t1,2024-01-04,x,x,x,x,10.65,30.0",
    "t2,2024-01-04,x,x,x,x,10.65,20.5",
    "t3,2024-01-05,x,x,x,x,42.6,100.0,extra",
    "t4,2024-01-06,x,x,x,x,5.0,12.25",
    "t5,2024-01-08,x,x,x,x,0.0,7.5",
    "t6,2024-01-09,x,x,x,x,21.3,1.0",
]
FUEL_LINES = [
    "2024-01-03,9,9,9,2.75",
    "2024-01-04,9,9,9,3.0",
    "2024-01-05,9,9,9,3.25",
    "2024-01-08,9,9,9,3.5",
    "2024-01-09,9,9,9,4.0",
]
TOTAL_LINES = [
    "2024-01-04,21.3,50.5",
    "2024-01-05,42.6,100.0",
    "2024-01-06,5.0,12.25",
    "2024-01-08,0.0,7.5",
    "2024-01-09,21.3,1.0",
]
NET_LINES = ["2024-01-04,47.5", "2024-01-05,93.5", "2024-01-08,7.5", "2024-01-09,-3.0"]


def to_tsv_lines(pairs: str) -> list[str]:
    return [pair.replace(":", "\t") for pair in pairs.split()]


def list_subfolders(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir()) if folder.exists() else []


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def text(tmp_path):
    return lambda name, lines: write_text(tmp_path / name, lines)


def read_quarantined_rows(spark, output_dir: Path, source: str) -> list[tuple]:
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine" / source))
    return sorted(collect_rows(quarantine_df.select("line", "reason")))


def test_top_numbers_writes_counter_sorted_and_top_outputs(spark, text, out):
    result = draws.run_top_numbers(spark, text("draws", DRAW_LINES), str(out))
    assert read_part_file_lines(out / "counter") == to_tsv_lines(
        "05:6 07:1 09:5 11:1 12:4 18:1 22:1 23:3 27:1 31:1 33:1 36:1 44:1 45:2 50:1"
    )
    assert read_part_file_lines(out / "sorted") == to_tsv_lines(
        "6:5 5:9 4:12 3:23 2:45"
    )
    assert read_part_file_lines(out / "top5") == to_tsv_lines("5:6 9:5 12:4 23:3 45:2")
    assert collect_rows(result) == [(5, 6), (9, 5), (12, 4), (23, 3), (45, 2)]


@pytest.mark.parametrize(
    ("line", "counter", "top"),
    [
        ("d,05 5 05", "05:2 5:1", "5:2 5:1"),
        ("d,10 9 8 7 6 5", "10:1 5:1 6:1 7:1 8:1 9:1", "5:1 6:1 7:1 8:1 9:1"),
        ("d, \t1  2\f1 ", "1:2 2:1", "1:2 2:1"),
        ('"a,b",05', 'b":1', ""),
        ("d,,x", "", ""),
    ],
)
def test_tokens_are_counted_as_strings_and_ranked_as_numbers(
    spark, text, out, line, counter, top
):
    draws.run_top_numbers(spark, text("draws", [line]), str(out))
    assert read_part_file_lines(out / "counter") == to_tsv_lines(counter)
    assert read_part_file_lines(out / "top5") == to_tsv_lines(top)
    assert read_quarantined_rows(spark, out, "draws") == []


def test_short_draw_lines_and_non_numeric_tokens_are_quarantined(spark, text, out):
    lines = ["day,winning numbers", "d,7 7", "d,", "d,,,", "", "d", "d"]
    assert collect_rows(
        draws.run_top_numbers(spark, text("draws", lines), str(out), k=2)
    ) == [(7, 2)]
    assert read_quarantined_rows(spark, out, "draws") == [
        (x, "too_few_fields") for x in sorted(lines[2:])
    ]
    assert [
        line for line, _ in read_quarantined_rows(spark, out, "tokens")
    ] == to_tsv_lines("numbers:1 winning:1")
    assert list_subfolders(out) == ["counter", "quarantine", "sorted2", "top2"]


def test_completed_run_can_resume_with_larger_k(spark, text, out):
    draws.run_top_numbers(spark, text("draws", DRAW_LINES), str(out))
    draws.run_top_numbers(spark, "/no/such/input", str(out), k=7, resume=True)
    assert read_part_file_lines(out / "top7") == to_tsv_lines(
        "5:6 9:5 12:4 23:3 45:2 7:1 11:1"
    )


def test_rare_non_numeric_token_fails_strict_ranking_but_not_counting(spark, text, out):
    path = text("draws", [*DRAW_LINES, "d,x"])
    with pytest.raises(Exception, match="malformed line"):
        draws.run_top_numbers(spark, path, str(out), strict=True)
    assert list_subfolders(out) == ["counter", "quarantine"]

    draws.run_top_numbers(spark, "/no/such/input", str(out), resume=True)
    assert read_part_file_lines(out / "top5") == to_tsv_lines("5:6 9:5 12:4 23:3 45:2")


def test_daily_totals_are_written_in_order(spark, text, out):
    trips.run_daily_totals(
        spark, text("trips", TRIP_LINES[::-1]), str(out), strict=True
    )
    assert read_part_file_lines(out / "aggregate") == TOTAL_LINES


def test_run_logs_quarantined_line_count(spark, text, out, caplog):
    with caplog.at_level("INFO", logger="faretally"):
        trips.run_daily_totals(spark, text("trips", [*TRIP_LINES, "", "cut"]), str(out))
    assert f"malformed lines kept in {out}/quarantine/trips: 2" in caplog.messages


def test_daily_net_writes_aggregate_and_join_outputs(spark, text, out):
    trips.run_daily_net(
        spark, text("trips", TRIP_LINES), text("fuel", FUEL_LINES), str(out)
    )
    assert read_part_file_lines(out / "aggregate") == [
        f"{line},0.0" for line in TOTAL_LINES
    ]
    assert read_part_file_lines(out / "join") == NET_LINES


def test_daily_net_joins_on_exact_day_key_and_uses_last_price(spark, text, out):
    trip_lines = [
        "t,a,,,,,21.3,1e7",
        "t,b,,,,, 1.5 ,NaN",
        "t,1/5/2024,,,,,1,1",
        "t,,,,,,0,1e3",
    ]
    fuel_paths = [
        text("fuel-2", ["a,,,,4.0", ",,,,1"]),
        text("fuel-1", ["a,,,,2.0", "a,,,,3.0", "b,,,,1", "01/05/2024,,,,1"]),
    ]
    trips.run_daily_net(spark, text("trips", trip_lines), fuel_paths, str(out))
    assert "a,21.3,1.0E7,0.0" in read_part_file_lines(out / "aggregate")
    assert read_part_file_lines(out / "join") == [",1000.0", "a,9999996.0", "b,NaN"]


def test_bom_prefixed_tokens_are_preserved(spark, text, out):
    path = text("draws", ["d,\ufeff05 \ufeff05 \ufeff\ufeff"])
    for resume in (False, True):
        counts = draws.run_draw_frequencies(spark, path, str(out), resume=resume)
        assert sorted(collect_rows(counts)) == [("\ufeff05", 2), ("\ufeff\ufeff", 1)]
    assert collect_rows(draws.run_top_numbers(spark, path, str(out), resume=True)) == []


def test_bom_prefixed_day_keys_stay_distinct_in_any_part_file(spark, text, out):
    trips_path = text(
        "trips", ["t,day,,,,,0,1", "t,\ufeffday,,,,,0,2", "t,\ufeffunpriced,,,,,0,4"]
    )
    fuel_path = text("fuel", ["day,,,,3", "\ufeffday,,,,3", "unpriced,,,,3"])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for resume in (False, True):
            net = trips.run_daily_net(
                spark, trips_path, fuel_path, str(out), resume=resume
            )
            assert sorted(collect_rows(net)) == [("day", 1.0), ("\ufeffday", 2.0)]
    totals = trips.run_daily_totals(spark, trips_path, str(out), resume=True)
    assert sorted(row[0] for row in collect_rows(totals)) == [
        "day",
        "\ufeffday",
        "\ufeffunpriced",
    ]


def test_landed_row_with_line_break_in_day_key_is_quarantined(spark, tmp_path, out):
    lines = ["t,day,,,,,0,1,a\rremark", "t,d\ray,,,,,0,2", "t,d\nay,,,,,0,4"]
    prices = make_line_records(["day,,,,3", "d\ray,,,,3"])
    data_dir = write_tables(
        tmp_path, trip_lines=make_line_records(lines), fuel_lines=prices
    )
    inputs = table_paths(data_dir, "trip_lines", "fuel_lines")
    assert collect_rows(trips.run_daily_net(spark, *inputs, str(out))) == [("day", 1.0)]
    assert read_quarantined_rows(spark, out, "trips") == [
        (line, "line_break") for line in sorted(lines[1:])
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "line", ["", "t,d,x,x,x,x,1", "t,d,x,x,x,x,abc,1", "t,d,,,,,miles,fare"]
)
def test_malformed_trip_fails_strict_run(spark, text, out, line, ansi):
    path = text("trips", [*TRIP_LINES, line])
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="malformed line in .*trips"):
            trips.run_daily_totals(spark, path, str(out), strict=True)
    assert list_subfolders(out) == []


def test_resume_reuses_totals_after_failed_join(spark, text, out):
    malformed_path = text("damaged", [*FUEL_LINES, "2024-01-10,9,9,9,n/a"])
    with pytest.raises(Exception, match="bad_number"):
        trips.run_daily_net(
            spark, text("trips", TRIP_LINES), malformed_path, str(out), strict=True
        )
    assert list_subfolders(out) == ["aggregate", "quarantine"]

    fuel_path = text("fuel", FUEL_LINES)
    trips.run_daily_net(
        spark, "/no/such/input", fuel_path, str(out), strict=True, resume=True
    )
    assert read_part_file_lines(out / "join") == NET_LINES


@pytest.mark.parametrize("stop_at", ["counter", "sorted", "top5"])
def test_run_interrupted_before_any_output_can_resume(
    spark, text, out, monkeypatch, stop_at
):
    path = text("draws", DRAW_LINES)
    original_write = JobOutput.write_text

    def write_or_interrupt(self, folder, *args):
        if folder == stop_at:
            raise InterruptedError
        original_write(self, folder, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JobOutput, "write_text", write_or_interrupt)
        draws.run_top_numbers(spark, path, str(out))
    assert "top5" not in list_subfolders(out)
    draws.run_top_numbers(spark, path, str(out), resume=True)
    assert read_part_file_lines(out / "top5") == to_tsv_lines("5:6 9:5 12:4 23:3 45:2")


@pytest.mark.parametrize(
    ("job", "inputs", "folder"),
    [
        (draws.run_draw_frequencies, 1, "counter"),
        (draws.run_top_numbers, 1, "top5"),
        (trips.run_daily_totals, 1, "aggregate"),
        (trips.run_daily_net, 2, "join"),
    ],
)
def test_fresh_run_fails_if_output_exists(spark, text, out, job, inputs, folder):
    (out / folder).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        job(spark, *[text("input", [])] * inputs, str(out))
    assert list_subfolders(out) == [folder]


def test_resume_fails_on_partial_output_without_deleting_it(spark, text, out):
    text("out/aggregate/part-0", TOTAL_LINES[:1])
    with pytest.raises(FileExistsError):
        trips.run_daily_totals(spark, text("trips", TRIP_LINES), str(out), resume=True)
    assert read_part_file_lines(out / "aggregate") == TOTAL_LINES[:1]


@pytest.mark.parametrize("distance_per_unit", [0, -21.3, math.nan, math.inf])
def test_fuel_economy_must_be_positive_and_finite(spark, out, distance_per_unit):
    with pytest.raises(ValueError, match="positive"):
        trips.run_daily_net(spark, "trips", "fuel", str(out), distance_per_unit)


def test_saved_counts_are_ranked_per_file(spark, text, out):
    files = [
        text("a", ["05\t3000000000", "5\t2\textra", "x\t9"]),
        text("b", ["7\t 1", "8\t1"]),
    ]
    draws.run_top_numbers_from_counts(spark, files, str(out))
    output_lines = sorted(
        line.rsplit("/", 1)[1] for line in read_part_file_lines(out / "top5")
    )
    assert output_lines == to_tsv_lines("a:1:5:3000000000 a:2:5:2 b:1:8:1")
    assert read_quarantined_rows(spark, out, "counts") == [
        ("7\t 1", "bad_number"),
        ("x\t9", "bad_number"),
    ]


def test_daily_net_from_totals_accepts_three_or_four_fields(spark, text, out):
    totals_path = text("run,1", ["d,1.0,1.0", "d,21.3,5.0,0.0", "e,42.6,9.0", "f,1.0"])
    trips.run_daily_net_from_totals(
        spark, totals_path, text("fuel", ["d,,,,2", "e,,,,3"]), str(out)
    )
    assert sorted(
        line.rsplit("/", 1)[1] for line in read_part_file_lines(out / "join")
    ) == [
        "run%2C1,d,21.3,5.0,2.0,3.0",
        "run%2C1,e,42.6,9.0,3.0,3.0",
    ]
    assert read_quarantined_rows(spark, out, "totals") == [("f,1.0", "too_few_fields")]


def test_malformed_line_rejects_whole_file(spark, text, out):
    contents = {"a": TRIP_LINES[:3], "b": TRIP_LINES[:1], "c": [*TRIP_LINES, "z", ""]}
    files = [text(name, lines) for name, lines in contents.items()]
    trips.run_whole_file_totals(spark, files, str(out))
    assert [line.split(",")[:3] for line in read_part_file_lines(out / "totals")] == [
        ["2024-01-04", "3", "2"],
        ["2024-01-05", "1", "1"],
    ]
    [rejected] = spark.read.parquet(str(out / "rejected_files")).collect()
    assert (rejected.file_name[-2:], rejected.line) == ("/c", "z")


def test_validation_reports_lines_read_and_rejected(spark, text, out):
    inputs = (
        text("t", [*TRIP_LINES, "", ""]),
        text("f", ["x"]),
        text("d", [*DRAW_LINES, "d,1 1e3"]),
    )
    assert run_validation(spark, *inputs, str(out)).count() == 4
    report = spark.read.parquet(str(out / "report")).drop("file_name")
    assert sorted(collect_rows(report)) == [
        ("draw", 7, 1),
        ("fuel", 1, 1),
        ("taxi", 8, 2),
    ]


def test_typed_import_supports_custom_layout_without_dropping_lines(spark, text, out):
    layout = Layout(
        [Field("amount", 2, "double"), Field("code", 0, "int")], separator="|"
    )
    path = text("lines", ["1|a,b|2.5|more", "2||1e3", "x|a|1", "3|a"])
    typed_df = conversions.run_typed_import(spark, path, str(out), layout)
    assert sorted(collect_rows(typed_df.drop("line_id"))) == [(2.5, 1), (1000.0, 2)]
    quarantine_df = spark.read.parquet(str(out / "quarantined=true"))
    assert sorted(
        collect_rows(quarantine_df.select("malformed.line", "malformed.reason"))
    ) == [
        ("3|a", "too_few_fields"),
        ("x|a|1", "bad_number"),
    ]
    with pytest.raises(Exception, match="malformed line"):
        conversions.run_typed_import(
            spark, path, str(out / "strict"), layout, strict=True
        )


def test_line_sort_is_globally_ordered_across_part_files(spark, text, out):
    keys = ["hot", "hot", "hot", "9", "10", "", "Z", "a", "～", "\U0001f695"]
    lines = [f"{number},{keys[number * 7 % len(keys)]}" for number in range(2000)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = conversions.run_line_sort(
            spark, text("lines", [*lines, "no key"]), str(out)
        )
    expected = sorted(lines, key=lambda line: line.split(",")[1].encode())
    assert len(list(out.glob("part-*"))) == 8
    assert read_part_file_lines(out) == expected
    assert sorted(collect_rows(sorted_df.select("pos", "key"))) == [
        (pos, line.split(",")[1]) for pos, line in enumerate(expected, 1)
    ]


def test_landing_assigns_line_ids_in_input_order_and_ingests_each_file_once(
    spark, text, tmp_path
):
    table_path = str(tmp_path / "trip_lines.parquet")
    input_dir = str(tmp_path / "inbox")
    lines = [f"line {number}" for number in range(900)]
    text("inbox/b", lines[100:600])
    text("inbox/a", lines[:100])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        run_landing(spark, input_dir, table_path, fleet_id=7)
        text("inbox/0", lines[600:])
        run_landing(spark, input_dir, table_path, fleet_id=7)
        run_landing(spark, input_dir, table_path)
    landed_df = read_table(spark, str(tmp_path), "trip_lines")
    assert sorted(collect_rows(landed_df.select("line_id", "line", "fleet_id"))) == [
        (line_id, line, 7) for line_id, line in enumerate(lines, 1)
    ]


def test_net_earnings_from_text_files_match_landed_tables(spark, sample_dir, text, out):
    for table in ("trip_lines", "fuel_lines"):
        query = (
            f"SELECT file_name, list(line ORDER BY line_id) FROM {table} GROUP BY ALL"
        )
        for name, lines in query_rows(sample_dir, query):
            text(f"{table}/{name}", lines)
    input_dirs = [str(out.parent / table) for table in ("trip_lines", "fuel_lines")]
    result = trips.run_daily_net(spark, *input_dirs, str(out))
    assert_matches_sql(result, sample_dir, TRIP_DAILY_NET_SQL)
