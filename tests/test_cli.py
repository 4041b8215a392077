"""Tests for the command-line interface. All input lines are synthetic."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from faretally.cli import main
from faretally.incremental.tallies import IncrementalTokenCounts
from faretally.plans.basics import TOP_K_SQL
from faretally.plans.merges import MERGE_TOKEN_COUNTS_SQL
from faretally.streaming.lines import DailyTotalStream, TokenCountStream
from tests.support import (
    assert_matches_sql,
    read_part_file_lines,
    collect_rows,
    write_tables,
    write_text,
)


def test_options_are_passed_to_job(spark, tmp_path):
    trips_path = write_text(tmp_path / "trips", ["t,day,,,,,20,50"])
    fuel_path = write_text(tmp_path / "fuel", ["day,,,,3"])
    command = [
        "daily-net",
        trips_path,
        fuel_path,
        str(tmp_path / "out"),
        "--distance-per-unit",
        "10",
    ]
    assert main(command) == 0
    assert read_part_file_lines(tmp_path / "out" / "join") == ["day,44.0"]
    assert main(command) == 1
    assert main([*command, "--resume"]) == 0


def test_strict_mode_exits_nonzero_on_malformed_input(tmp_path):
    draws_path = write_text(tmp_path / "draws", ["d,1 2", "cut"])
    command = ["draw-frequencies", draws_path, str(tmp_path / "out"), "--strict"]
    process = subprocess.run(
        [sys.executable, "-m", "faretally", *command],
        cwd=Path(__file__).parents[1],
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "(too_few_fields): cut" in process.stderr
    assert not (tmp_path / "out" / "counter").exists()


def test_import_parses_field_name_position_and_type(spark, tmp_path):
    input_path = write_text(tmp_path / "lines", ["a;7"])
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "import",
                input_path,
                output_dir,
                "--separator",
                ";",
                "--fields",
                "n:1:int",
                "key:0",
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(output_dir).select("n", "key")) == [(7, "a")]


def test_named_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert main(["query", "top_k", awkward_dir, "--output", output_dir]) == 0
    assert_matches_sql(spark.read.parquet(output_dir), awkward_dir, TOP_K_SQL)


def test_forecast_and_impute_respect_date_options(spark, awkward_dir, tmp_path):
    forecast_dir = str(tmp_path / "ahead")
    imputed_dir = str(tmp_path / "imputed")
    assert (
        main(
            [
                "forecast",
                awkward_dir,
                forecast_dir,
                "--start",
                "2024-01-09",
                "--days",
                "2",
            ]
        )
        == 0
    )
    days = spark.read.parquet(forecast_dir).select("forecast_day").distinct()
    assert sorted(collect_rows(days)) == [(date(2024, 1, 9),), (date(2024, 1, 10),)]
    assert (
        main(["impute", awkward_dir, imputed_dir, "--train-before", "2030-01-01"]) == 0
    )
    assert collect_rows(
        spark.read.parquet(imputed_dir).select("subset").distinct()
    ) == [("missing",)]


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        assert main(["merge", "token-counts", awkward_dir, str(tmp_path)]) == 0
    assert_matches_sql(
        IncrementalTokenCounts(spark, str(tmp_path)).read(),
        awkward_dir,
        MERGE_TOKEN_COUNTS_SQL,
    )


def test_merge_and_stream_process_ingested_text(spark, tmp_path):
    write_tables(tmp_path / "empty")
    archive_name = "archive_count_lines.parquet"
    (tmp_path / archive_name).write_bytes(
        (tmp_path / "empty" / archive_name).read_bytes()
    )
    table_dir, merge_dir, stream_dir = (
        str(tmp_path / x) for x in ("draw_lines.parquet", "tally", "live")
    )
    for name in ("monday", "tuesday"):
        write_text(tmp_path / "inbox" / name, [f"d,07 {name}"])
        assert main(["land", str(tmp_path / "inbox"), table_dir]) == 0
        assert main(["merge", "token-counts", str(tmp_path), merge_dir]) == 0
        assert main(["stream", "draw-frequencies", table_dir, stream_dir]) == 0
    for result in (
        IncrementalTokenCounts(spark, merge_dir).read(),
        TokenCountStream(spark, stream_dir).read(),
    ):
        assert dict(collect_rows(result.select("token", "freq"))) == {
            "07": 2,
            "monday": 1,
            "tuesday": 1,
        }


def test_stream_processes_new_text_files_in_directory(spark, tmp_path):
    command = ["stream", "daily-totals", str(tmp_path / "inbox"), str(tmp_path / "out")]
    for name in ("first", "second"):
        write_text(tmp_path / "inbox" / name, ["t,day,,,,,2,5", "cut"])
        assert main(command) == 0
    job = DailyTotalStream(spark, str(tmp_path / "out"))
    assert collect_rows(job.read().drop("last_arrived_at")) == [("day", 2, 4.0, 10.0)]
    assert collect_rows(job.read_quarantine().select("line")) == [("cut",), ("cut",)]


@pytest.mark.parametrize(
    "command", [[], ["daily-net", "trips"], ["query", "unknown", "folder"]]
)
def test_invalid_arguments_exit_with_code_two(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command)
    assert exc_info.value.code == 2
