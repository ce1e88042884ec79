"""A persistent edge table maintained by merging batches of edge change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopwright.operators.link_changes import (
    to_link_updates,
    is_valid_event,
    get_latest_updates,
)
from hopwright.sources.versions import VersionedTable


class EdgeStore:
    """A versioned store of a graph's distinct edges and the latest event applied to each.

    Each merge writes a new version, so the previous one stays readable until the write completes.
    Deleted edges are kept as tombstones, so that a late-arriving older event cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(spark, f"{folder}/table")
        self._rejects = VersionedTable(spark, f"{folder}/quarantine")

    def load(self, edges: DataFrame) -> None:
        """Replace the stored edges with the distinct (`src`, `dst`) pairs of `edges`."""
        self._table.publish(
            edges.select("src", "dst")
            .distinct()
            .withColumns(
                {
                    "last_event_ts": lit(None).cast("timestamp_ntz"),
                    "last_event_id": lit(None).cast("long"),
                    "present": lit(True),
                }
            )
        )

    def merge(self, events: DataFrame) -> None:
        """Apply a batch of events and quarantine the invalid ones. Edge updates are idempotent."""
        current_df = self._table.read_latest()
        self._rejects.publish(events.filter(~is_valid_event()))
        self._table.publish(
            get_latest_updates(current_df.unionByName(to_link_updates(events)))
        )

    def edges(self) -> DataFrame:
        """Return the current edges: `src`, `dst` and `last_event_id` (null if never updated)."""
        return (
            self._table.read_latest()
            .filter("present")
            .select("src", "dst", "last_event_id")
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct invalid events from all batches."""
        return self._rejects.read_all().distinct()
