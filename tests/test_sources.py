"""Tests for line readers, layout parsing, text sinks and scratch storage, using synthetic data."""

import gzip
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from faretally.session import configured
from faretally.sources import scratch
from faretally.sources.delimited import Field, Layout, parse_lines, read_delimited
from faretally.sources.folders import exists, list_names
from faretally.sources.layouts import FUEL, TRIPS
from faretally.sources.lines import read_lines
from faretally.sources.sinks import write_delimited
from faretally.trips.prices import get_daily_prices
from tests.support import read_part_file_lines, make_lines_df, collect_rows, write_text


def collect_lines(spark, paths) -> list[str]:
    return [row.line for row in read_lines(spark, paths).orderBy("line_id").collect()]


def test_only_lf_cr_and_crlf_are_line_terminators(spark, tmp_path):
    path = tmp_path / "mixed"
    path.write_bytes('head\n\n a\r"b,c"\r\nd\x0be\ff é \nhead'.encode())
    assert collect_lines(spark, str(path)) == [
        "head",
        "",
        " a",
        '"b,c"',
        "d\x0be\ff é ",
        "head",
    ]


def test_read_lines_accepts_file_directory_or_path_list(spark, tmp_path):
    first_path = write_text(tmp_path / "a", ["1", "2"])
    second_path = write_text(tmp_path / "b/c", ["3"])
    (tmp_path / "d.gz").write_bytes(gzip.compress(b"4\n"))
    assert collect_lines(spark, first_path) == ["1", "2"]
    assert collect_lines(spark, [second_path, first_path]) == ["1", "2", "3"]
    assert collect_lines(spark, str(tmp_path)) == ["1", "2", "3", "4"]


@pytest.mark.parametrize("paths", [[], ["text", "table.parquet"]])
def test_read_lines_rejects_empty_or_mixed_format_path_list(spark, paths):
    with pytest.raises(ValueError):
        read_lines(spark, paths)


def test_input_order_is_preserved_across_file_splits(spark, tmp_path):
    path = write_text(
        tmp_path / "fuel", [f"day,,,,{price}" for price in range(3000, 0, -1)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_rows(get_daily_prices(read_lines(spark, path))) == [("day", 1.0)]


@pytest.mark.parametrize("separator", [",", "\t", "|", ".", "\\", "::"])
def test_trailing_empty_fields_are_ignored(spark, separator):
    layout = Layout([Field("key", 0), Field("amount", 2, "double")], separator)
    expected_reasons = {
        "k,,1": None,
        ",,1,,,": None,
        "k,x": "too_few_fields",
        "k,x,": "too_few_fields",
        "k,x,,,,": "too_few_fields",
        "": "too_few_fields",
        "k,x,,,,y": "bad_number",
        "k,x, ": "bad_number",
    }
    lines = make_lines_df(
        spark, [line.replace(",", separator) for line in expected_reasons]
    )
    parsed = parse_lines(lines, layout).orderBy("line_id")
    assert [row.reason for row in parsed.collect()] == list(expected_reasons.values())


def test_strict_mode_fails_even_if_no_field_is_used(spark, tmp_path):
    path = write_text(tmp_path / "trips", ["t,d,,,,,1,2", "t,d,,,,,1,n/a"])
    assert read_delimited(spark, path, TRIPS, strict=False).count() == 1
    with pytest.raises(Exception, match="bad_number"):
        read_delimited(spark, path, TRIPS).count()


@pytest.mark.parametrize(
    "build",
    [
        lambda: Field("a", -1),
        lambda: Field("a", 0, "date"),
        lambda: Field("line", 0),
        lambda: Layout([]),
        lambda: Layout([Field("a", 0)], separator=""),
        lambda: Layout([Field("a", 0), Field("a", 1)]),
    ],
)
def test_invalid_layouts_are_rejected(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize("separator", [",", "\t"])
def test_text_is_written_without_quoting_or_trimming(spark, tmp_path, separator):
    df = spark.createDataFrame(
        [(' "a" ', 7, 1e7)], "key string, freq bigint, amount double"
    )
    write_delimited(df, str(tmp_path / "out"), separator)
    assert read_part_file_lines(tmp_path / "out") == [
        separator.join([' "a" ', "7", "1.0E7"])
    ]
    with pytest.raises(FileExistsError):
        write_delimited(df, str(tmp_path / "out"), separator)


@pytest.mark.parametrize("row", [(None, 1.0), ("a", None), ("a,b", 1.0), ("a\nb", 1.0)])
def test_write_rejects_nulls_and_embedded_delimiters_without_partial_output(
    spark, tmp_path, row
):
    df = spark.createDataFrame(
        [("fine", 2.0), row], "key string, amount double"
    ).coalesce(1)
    with pytest.raises(Exception, match="cannot write"):
        write_delimited(df, str(tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


def session_stub(master: str, shared_dir: str | None):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: shared_dir}
    )


def test_scratch_paths_are_unique_and_under_shared_directory():
    spark = session_stub("yarn", "hdfs:///shared")
    first_path, second_path = (scratch.new_scratch_path(spark, "job") for _ in range(2))
    assert first_path.startswith("hdfs:///shared/") and first_path != second_path


def test_scratch_path_requires_shared_directory_on_cluster():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(session_stub("yarn", None), "job")


def test_cleanup_scratch_removes_managed_data_and_preserves_external_checkpoints(spark):
    scratch_path = scratch.new_scratch_path(spark, "mine")
    spark.range(1).write.parquet(scratch_path)
    scratch.cleanup_scratch(spark)
    assert not exists(spark, scratch_path)

    external_df = spark.range(3).checkpoint()
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    initial_entries = set(list_names(spark, checkpoint_dir))
    managed_df = scratch.checkpoint(spark.range(4))
    assert (
        managed_df.count() == 4
        and set(list_names(spark, checkpoint_dir)) - initial_entries
    )
    scratch.cleanup_scratch(spark)
    assert not set(list_names(spark, checkpoint_dir)) - initial_entries
    assert external_df.count() == 3


def test_materialized_files_are_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        files = materialized_df.inputFiles()
        assert materialized_df.count() == 3
    assert files and not any(exists(spark, file) for file in files)


def test_scratch_scope_removes_only_data_created_in_scope(spark):
    existing_df = scratch.materialize(spark.range(1))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    initial_checkpoints = list_names(spark, checkpoint_dir, "rdd-*")
    with pytest.raises(TimeoutError), scratch.scratch_scope(
        spark
    ), ThreadPoolExecutor() as pool:
        files = scratch.materialize(scratch.checkpoint(spark.range(2))).inputFiles()
        other_thread_df = pool.submit(scratch.materialize, spark.range(3)).result()
        raise TimeoutError
    assert files and not any(exists(spark, file) for file in files)
    assert set(list_names(spark, checkpoint_dir, "rdd-*")) <= set(initial_checkpoints)
    assert (existing_df.count(), other_thread_df.count()) == (1, 3)


def test_fuel_layout_parses_day_and_price_fields(spark):
    valid_lines = [
        "2024-01-04,1,2,3,4.5",
        "1/5/2024,,n/a,, 3e0 ,more",
        ",1,2,3,-0.5",
        " x ,,,,Infinity",
    ]
    malformed_lines = [
        "day,a,b,c,local",
        "d,1,2,3,n/a",
        "d,1,2,3,,5",
        "d,1,2,3,",
        "d,1,2,3",
        "",
    ]
    parsed = collect_rows(
        parse_lines(make_lines_df(spark, valid_lines + malformed_lines), FUEL).select(
            *FUEL.names, "reason"
        )
    )
    assert parsed[:4] == [
        ("2024-01-04", 4.5, None),
        ("1/5/2024", 3.0, None),
        ("", -0.5, None),
        (" x ", float("inf"), None),
    ]
    assert [reason for *_, reason in parsed[4:]] == ["bad_number"] * 3 + [
        "too_few_fields"
    ] * 3
