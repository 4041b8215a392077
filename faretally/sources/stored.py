"""Parquet tables with exactly-once batch writes.

A batch is written to ``data/<sequence>.<kind>.<label>.<attempt>`` and committed by creating an
empty marker file of the same name in ``commits/<page>/``. The label identifies the input and makes
writes idempotent, so an interrupted job resumes from the first uncommitted label. Concurrent
writers are not supported.

Writing a batch lists only the last page of the commit log. Older labels are looked up by name in
``labels/``, where each is indexed before the next batch is committed.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from faretally.operators.aggregates import last_by_key, sums
from faretally.operators.joins import join_by_key, build_key_filter
from faretally.sources.folders import create_marker, exists, list_names

log = logging.getLogger(__name__)

COMMITS_PER_PAGE = 100

_LABEL = r"[A-Za-z0-9_-]+"
_NAME = re.compile(rf"(\d+)\.(rows|snapshot)\.({_LABEL})\.[0-9a-f]+")


class Batch(NamedTuple):
    """Metadata for a committed batch."""

    sequence: int
    is_snapshot: bool
    label: str
    path: str


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.schema = StructType.fromDDL(schema)
        self._spark = spark
        self._path = path
        self._last_page = max(
            map(int, list_names(spark, self._at("commits"), "[0-9]*")), default=0
        )

    def newest_first(self) -> Iterator[Batch]:
        """Yield committed batches, newest first. Older commit pages are listed lazily."""
        while exists(self._spark, self._at("commits", self._last_page + 1)):
            self._last_page += 1
        for page in range(self._last_page, -1, -1):
            for name in reversed(list_names(self._spark, self._at("commits", page))):
                if match := _NAME.fullmatch(name):
                    sequence, kind, label = match.groups()
                    yield Batch(
                        int(sequence), kind == "snapshot", label, self._at("data", name)
                    )

    def next_sequence(self) -> int:
        """Return the sequence number for the next batch."""
        return next((batch.sequence + 1 for batch in self.newest_first()), 0)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        is_latest = any(
            batch.label == label for batch in islice(self.newest_first(), 1)
        )
        return is_latest or exists(self._spark, self._at("labels", label))

    def append(self, label: str, df: DataFrame, is_snapshot: bool = False) -> None:
        """Append a batch, skipping the write if its label is already committed."""
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"a label consists of letters, digits, _ and -, got {label!r}"
            )
        if self.has(label):
            return
        sequence = 0
        if latest_batch := next(self.newest_first(), None):
            sequence = latest_batch.sequence + 1
            create_marker(
                self._spark, self._at("labels", latest_batch.label), exist_ok=True
            )
        kind = "snapshot" if is_snapshot else "rows"
        name = f"{sequence:08d}.{kind}.{label}.{uuid.uuid4().hex}"
        df.select(*self.schema.names).to(self.schema).write.parquet(
            self._at("data", name)
        )
        create_marker(
            self._spark, self._at("commits", sequence // COMMITS_PER_PAGE, name)
        )
        log.info("committed %s in %s", label, self._path)

    def read(self, batches: Iterable[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            batch.path
            for batch in (self.newest_first() if batches is None else batches)
        ]
        if not paths:
            return self._spark.range(0).drop("id").to(self.schema).limit(0)
        return self._spark.read.schema(self.schema).parquet(*paths)

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch with the given label."""
        return self.read(
            islice((b for b in self.newest_first() if b.label == label), 1)
        )

    def _at(self, *parts: str | int) -> str:
        return posixpath.join(self._path, *map(str, parts))


class _UpsertTable(ABC):
    """Base class for merge-on-read tables with one row per key.

    An upsert writes a delta without reading existing rows. Reads merge the deltas into the latest
    snapshot. To keep reads cheap, the table is compacted after every ``compact_every`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        self._history = AppendTable(
            spark, path, f"{schema}, _sequence bigint, _deleted boolean"
        )
        self._keys = list(keys)
        self._columns = self._history.schema.names[:-2]
        self._compact_every = compact_every

    def labels(self) -> Iterator[str]:
        """Return the labels of committed upserts, newest first."""
        return (
            batch.label
            for batch in self._history.newest_first()
            if not batch.is_snapshot
        )

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self._history.has(label)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot. This is a no-op if the table already has a batch."""
        if self._history.next_sequence() == 0:
            self._write("initial", df, lit(False), is_snapshot=True)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally limited to those matching ``only`` on its key columns.

        The key filter is applied before any shuffle.
        """
        snapshot, deltas = self._current_batches()
        dfs = [self._history.read(snapshot), self._history.read(deltas)]
        if only is not None and (snapshot or deltas):
            dfs = map(
                build_key_filter(
                    only, [key for key in self._keys if key in only.columns]
                ),
                dfs,
            )
        return self._overlay(*dfs, len(deltas)).select(*self._columns)

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows written by one upsert, including tombstones."""
        return self._history.read_batch(label).select(*self._columns)

    @abstractmethod
    def _overlay(
        self, snapshot: DataFrame, deltas: DataFrame, num_upserts: int
    ) -> DataFrame:
        """Merge a snapshot with the deltas from ``num_upserts`` subsequent upserts."""

    def _upsert(self, label: str, df: DataFrame, is_deleted: Column) -> None:
        self._write(label, df, is_deleted)
        _, deltas = self._current_batches()
        if len(deltas) >= self._compact_every:
            label = f"compacted_{deltas[0].sequence}"
            self._write(label, self.read(), lit(False), is_snapshot=True)

    def _current_batches(self) -> tuple[list[Batch], list[Batch]]:
        """Return the latest snapshot, if any, and the subsequent delta batches, newest first."""
        deltas = []
        for batch in self._history.newest_first():
            if batch.is_snapshot:
                return [batch], deltas
            deltas.append(batch)
        return [], deltas

    def _write(
        self, label: str, df: DataFrame, is_deleted: Column, is_snapshot: bool = False
    ) -> None:
        metadata_cols = {
            "_sequence": lit(self._history.next_sequence()),
            "_deleted": is_deleted,
        }
        self._history.append(label, df.withColumns(metadata_cols), is_snapshot)


class KeyedTable(_UpsertTable):
    """A table with one row per key and last-write-wins upserts."""

    def upsert(
        self, label: str, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert rows, which must be unique by key. Rows matching ``delete_where`` are deletes."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._upsert(label, df, is_deleted)

    def _overlay(
        self, snapshot: DataFrame, deltas: DataFrame, num_upserts: int
    ) -> DataFrame:
        unchanged = join_by_key(
            snapshot, deltas.select(*self._keys), self._keys, "anti"
        )
        if num_upserts > 1:
            deltas = last_by_key(deltas, self._keys, "_sequence")
        return unchanged.unionByName(deltas.filter(~col("_deleted")))


class TotalsTable(_UpsertTable):
    """A table of running aggregates with one row per key.

    Non-key columns are summed unless ``aggregates`` provides an expression for each, such as a max.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        aggregates: Sequence[Column] = (),
        compact_every: int = 20,
    ) -> None:
        super().__init__(spark, path, schema, keys, compact_every)
        self._aggregates = aggregates or sums(
            *(name for name in self._columns if name not in keys)
        )

    def upsert(self, label: str, increments: DataFrame) -> None:
        """Insert new keys and merge increments into the aggregates of existing keys."""
        self._upsert(label, increments, lit(False))

    def _overlay(
        self, snapshot: DataFrame, deltas: DataFrame, num_upserts: int
    ) -> DataFrame:
        if not num_upserts:
            return snapshot
        return snapshot.unionByName(deltas).groupBy(*self._keys).agg(*self._aggregates)
