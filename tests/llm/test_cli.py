"""Tests for the corpus CLI. All URLs and email addresses are fictitious."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faretally.llm.cli import main
from tests.llm.corpora import generate_text, write_corpus

pytestmark = pytest.mark.usefixtures("spark")


def run(base_dir, command: str, source: str, *options: str) -> list[dict]:
    """Run a command, writing to a subdirectory named after it, and return the output records."""
    main([command, str(base_dir / source), str(base_dir / command), *options])
    return pq.read_table(base_dir / command).to_pylist()


def test_extracts_and_fingerprints_text_from_allowed_pages(tmp_path):
    pages = [
        (1, "http://a.example/x", "<p>One<p>Two"),
        (2, "http://b.example/x", "<p>Three"),
    ]
    write_corpus(tmp_path, pages=pages)
    rules_path = tmp_path / "rules.parquet"
    pq.write_table(
        pa.table({"host": ["a.example"], "path": ["/"], "verdict": ["allow"]}),
        rules_path,
    )
    run(
        tmp_path,
        "filter-urls",
        "pages.parquet",
        "--rules",
        str(rules_path),
        "--default",
        "block",
    )
    run(tmp_path, "extract-text", "filter-urls")
    [page] = run(tmp_path, "fingerprint", "extract-text")
    assert (page["page_id"], page["text"].split()) == (1, ["One", "Two"])
    assert int(page["fingerprint"], 16)


def test_cleaning_commands_can_be_chained(tmp_path):
    duplicated = generate_text(1, 40)
    contaminated = generate_text(2, 12)
    unique = generate_text(3, 40)
    texts = [
        duplicated,
        duplicated.replace(" ", "  "),
        contaminated,
        f"{unique}|{duplicated}",
        "write to a@b.example",
    ]
    write_corpus(tmp_path, documents=enumerate(texts), benchmark=[(1, contaminated)])
    benchmark_path = str(tmp_path / "benchmark.parquet")
    run(tmp_path, "drop-near-duplicates", "documents.parquet", "--shingle-words", "3")
    run(
        tmp_path, "decontaminate", "drop-near-duplicates", "--benchmark", benchmark_path
    )
    run(tmp_path, "remove-repeats", "decontaminate", "--min-bytes", "100")
    cleaned = {
        doc["doc_id"]: doc["text"] for doc in run(tmp_path, "redact", "remove-repeats")
    }
    assert cleaned == {0: duplicated, 3: f"{unique}|", 4: "write to [EMAIL]"}


def test_shards_mixture_and_refuses_to_overwrite_output(tmp_path):
    docs = [
        (i, generate_text(i, 10), "aa", "web" if i % 2 else "books") for i in range(40)
    ]
    write_corpus(tmp_path, documents=docs)
    run(tmp_path, "identify-languages", "documents.parquet")
    mixed = run(tmp_path, "mix", "identify-languages", "--weights", "web=0,books=1")
    sharded = run(tmp_path, "shard", "mix", "--shards", "2")
    assert len(sharded) == len(mixed)
    combinations = {(doc["lang_pred"], doc["source"], doc["shard"]) for doc in sharded}
    assert combinations == {("aa", "books", 0), ("aa", "books", 1)}
    with pytest.raises(FileExistsError):
        run(tmp_path, "shard", "mix", "--shards", "3")


def test_malformed_weights_exit_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["mix", "in", "out", "--weights", "web"])
