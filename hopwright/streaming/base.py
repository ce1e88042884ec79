"""Base classes for streaming jobs, covering query startup and fault-tolerant output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hopwright.sources.versions import VersionedTable


class StreamJob(ABC):
    """A job that writes each micro-batch to versioned tables under `folder`.

    Every table gets one version per batch id. After a failure, Spark retries the batch with the
    same id and committed versions are skipped, so no rows are lost or duplicated. The streaming
    checkpoint is stored in the same directory, so a new job on that directory resumes where the
    previous one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._output = self._versions("table")
        self._rejects = self._versions("quarantine")

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the streaming query. The default trigger processes available data and stops."""
        return (
            stream_df.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/offsets")
            .trigger(**(trigger_options or {"availableNow": True}))
            .start()
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Must be idempotent."""

    def table(self) -> DataFrame:
        """Return the result for all batches processed so far."""
        return self._output.read_all()

    def quarantine(self) -> DataFrame:
        """Return the rejected input rows, for jobs that quarantine rows."""
        return self._rejects.read_all()

    def _versions(self, table_name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{table_name}")


class UpsertJob(StreamJob):
    """A job that upserts each batch into a merge-on-read table with one row per key.

    Each batch writes only its delta, so its cost does not grow with the table. Readers merge the
    deltas with the latest compacted table, which is rewritten every `compact_every` batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 16
    ) -> None:
        super().__init__(spark, folder)
        self._compacted = self._versions("compacted")
        self._compact_every = compact_every

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge base and delta rows into one row per key, regardless of input order."""

    def table(self) -> DataFrame:
        base_version = self._compacted.latest()
        if base_version is None:
            return self.combine(self._output.read_all())
        base_df = self._compacted.read([base_version])
        delta_versions = [
            version for version in self._output.numbers() if version > base_version
        ]
        return (
            self.combine(base_df.unionByName(self._output.read(delta_versions)))
            if delta_versions
            else base_df
        )

    def _upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        self._output.write(changes_df, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._compacted.write(self.table(), batch_id)
