"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from faretally.sources.tables import table_path

_TEXT, _ID = pa.string(), pa.int64()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "anchor arc block bucket count data end group kind left origin piece pos rank root row size"
    " start text_key value _range _right_doc_id _row a.b"
).split()


def make_arrow_table(table_name: str, records) -> pa.Table:
    """Convert tuples to an Arrow table with a corpus schema. Missing trailing columns are null."""
    rows = [dict(zip(SCHEMAS[table_name], record)) for record in records]
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_corpus_df(spark, table_name: str, records):
    return spark.createDataFrame(make_arrow_table(table_name, records))


def make_documents_df(spark, records):
    return make_corpus_df(spark, "documents", records)


def write_corpus(folder: Path, **records) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(query).fetchall()


def with_conflicting_columns(df, *extra_names: str):
    """Add a map column and potentially conflicting columns, each holding its own name."""
    literal_columns = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    ]
    return df.select("*", *literal_columns, create_map(lit("k"), lit(1)).alias("tags"))


def assert_passes_columns_through(operator, df, added_columns: list[str]) -> None:
    """Assert that extra columns pass through unchanged and do not affect the result.

    Input columns named in ``added_columns`` must be overwritten by the operator.
    """
    conflicting_df = with_conflicting_columns(df, *added_columns)
    result = operator(conflicting_df)
    assert result.columns == conflicting_df.columns
    rows = result.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    baseline = operator(df)
    assert baseline.columns == df.columns + added_columns
    actual = sorted(repr([row[name] for name in baseline.columns]) for row in rows)
    assert actual == sorted(repr(list(row)) for row in baseline.collect())


def generate_words(seed, word_count: int) -> list[str]:
    """Generate seeded random words, so that repeated word sequences are unlikely."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 11) for _ in range(word_count))
    return ["".join(rng.choices("abcdefghé", k=length)) for length in lengths]


def generate_text(seed, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


def replace_random_words(text: str, seed, edit_count: int) -> str:
    """Replace ``edit_count`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index, word in zip(
        rng.sample(range(len(words)), edit_count),
        generate_words(f"e{seed}", edit_count),
    ):
        words[index] = word
    return " ".join(words)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
