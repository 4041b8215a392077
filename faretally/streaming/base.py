"""Base class for streaming jobs: output directory, checkpointing and query execution."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession


class StreamJob(ABC):
    """A streaming query that writes to ``folder`` and resumes from the checkpoint stored there.

    The tables and checkpoint must stay in sync. Use a new folder to reprocess from scratch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    @abstractmethod
    def _select(self, *inputs: DataFrame) -> DataFrame:
        """Build a streaming DataFrame with the rows and columns the job needs."""

    @abstractmethod
    def _add(self, label: str, batch_df: DataFrame, *static_dfs: DataFrame) -> None:
        """Write one micro-batch. A replayed batch has the same label."""

    def run(self, *inputs: DataFrame, interval: str | None = None) -> DataFrame:
        """Process all available data from the streaming inputs and return the stored result.

        With a trigger ``interval`` such as ``"1 minute"``, run until the query is stopped.
        """
        static_dfs = [df for df in inputs if not df.isStreaming]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            self._select(*(df for df in inputs if df.isStreaming))
            .writeStream.foreachBatch(
                lambda df, batch_id: self._add(f"batch_{batch_id}", df, *static_dfs)
            )
            .trigger(**trigger)
            .start(checkpointLocation=self._path("checkpoint"))
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, name)
