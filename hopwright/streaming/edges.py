"""Streaming jobs for edge ingestion, degree counting and enrichment with vertex attributes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from hopwright.operators.degrees import endpoint_degrees
from hopwright.operators.neighbours import join_endpoint_attributes
from hopwright.plans.skew import LookupTable
from hopwright.sources.graph_files import filter_malformed_lines, parse_edges
from hopwright.streaming.base import StreamJob, UpsertJob


class EdgeFileIngestJob(StreamJob):
    """Appends the lines of edge files to an edge table; lines without a tab are quarantined."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._rejects.write(filter_malformed_lines(batch), batch_id)
        self._output.write(parse_edges(batch), batch_id)


class DegreeCountJob(UpsertJob):
    """Maintains `out_degree` and `in_degree` for every `id` that appears as an edge endpoint."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._upsert(endpoint_degrees(batch), batch_id)

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in ("out_degree", "in_degree"))
        )


class TripletEnrichmentJob(StreamJob):
    """Appends edges enriched with both endpoints' attributes; unmatched edges are quarantined.

    `vertices` has one row per id and is read once, when the job is created.
    """

    def __init__(self, vertices: DataFrame, folder: str) -> None:
        super().__init__(vertices.sparkSession, folder)
        self._vertices = LookupTable(vertices.withColumn("_found", lit(True)))
        self._broadcasts = self._vertices.fits_broadcast(*self._vertices.table.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._broadcasts:
            self._append(batch, batch_id)
            return
        # The joins sample each endpoint for hot keys; persist so that they don't re-read the source.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            self._append(batch, batch_id)
        finally:
            batch.unpersist()

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        marker_columns = ["src__found", "dst__found"]
        is_matched = isnotnull(marker_columns[0]) & isnotnull(marker_columns[1])
        joined = join_endpoint_attributes(batch, self._vertices, how="left").persist()
        try:
            self._rejects.write(
                joined.filter(~is_matched).select(*batch.columns), batch_id
            )
            self._output.write(
                joined.filter(is_matched).drop(*marker_columns), batch_id
            )
        finally:
            joined.unpersist()
