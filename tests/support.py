"""Helpers for building small inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from faretally.sources.tables import LINE_SCHEMA, SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with a standard table's schema. Missing fields default to null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **records_by_table: list[dict]) -> str:
    """Write all standard tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records_by_table.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def make_table_df(spark, table_name: str, records: list[dict]):
    """Build a DataFrame from records using a standard table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def make_line_records(
    lines,
    file_name="a.txt",
    arrived_at=datetime(2024, 2, 1),
    first_id=0,
    **extra_fields,
):
    """Build the line records for a single ingested file."""
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "arrived_at": arrived_at,
            "line": line,
            **extra_fields,
        }
        for line_id, line in enumerate(lines, first_id)
    ]


def make_lines_df(spark, lines):
    """Build a DataFrame with LINE_SCHEMA from raw text lines."""
    return spark.createDataFrame(
        make_arrow_table("draw_lines", make_line_records(lines)), LINE_SCHEMA
    )


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_file_lines(folder: Path) -> list[str]:
    """Read all lines from a directory's part files, in file name order."""
    content = b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
    return content.decode().split("\n")[:-1]


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each standard table in data_dir."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def query_rows(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    """Assert that df has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, expected.types))
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, tolerating floating-point differences from summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def recorded_plans():
    """Yield a list that captures the query plan of each Parquet write within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df, "formatted"))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
