"""Manage a job's output folder."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faretally.functions.text import percent_encode
from faretally.sources.delimited import Layout, parse_valid_lines
from faretally.sources.folders import has_success_marker, raise_if_exists
from faretally.sources.lines import read_written_lines
from faretally.sources.sinks import write_delimited, write_table

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"


class JobOutput:
    """A job's output subfolders, each committed atomically.

    A fresh run fails if any of them already exists. A resumed run keeps existing subfolders and
    writes the missing ones, so it must be given the same input as the original run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folders: Sequence[str],
        quarantine_sources: Sequence[str] = (),
        resume: bool = False,
    ) -> None:
        self._spark = spark
        self._root = root
        if not resume:
            for folder in (
                *folders,
                *(f"{QUARANTINE}/{source}" for source in quarantine_sources),
            ):
                raise_if_exists(spark, self.path(folder))

    def path(self, folder: str) -> str:
        """Return the path of a subfolder."""
        return posixpath.join(self._root, folder)

    def lacks(self, folder: str) -> bool:
        """Return whether a subfolder is missing. Raise if it exists but is incomplete."""
        if has_success_marker(self._spark, self.path(folder)):
            return False
        raise_if_exists(self._spark, self.path(folder))
        return True

    def write_text(self, folder: str, df: DataFrame, separator: str) -> None:
        """Write delimited text to a subfolder, percent-encoding separators in ``file_name``."""
        if "file_name" in df.columns:
            df = df.withColumn(
                "file_name", percent_encode("file_name", f"{separator}\n\r")
            )
        write_delimited(df, self.path(folder), separator)
        log.info("wrote %s", self.path(folder))

    def read_lines(self, folder: str) -> DataFrame:
        """Read a subfolder's lines exactly as they were written."""
        return read_written_lines(self._spark, self.path(folder))

    def read_text(self, folder: str, layout: Layout) -> DataFrame:
        """Parse a subfolder of delimited text, failing on any malformed line."""
        return parse_valid_lines(self.read_lines(folder), layout, strict=True).select(
            *layout.names
        )

    def quarantine(self, source: str, rejected: DataFrame) -> None:
        """Keep a source's malformed lines, unless an interrupted run got that far."""
        folder = f"{QUARANTINE}/{source}"
        if self.lacks(folder):
            written = write_table(rejected, self.path(folder))
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "malformed lines kept in %s: %d", self.path(folder), written.count()
                )
