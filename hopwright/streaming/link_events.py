"""Streaming jobs for link change events, which may be late, duplicated or out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit, when

from hopwright.operators.link_changes import (
    ADD,
    REMOVE,
    to_link_updates,
    is_valid_event,
    get_latest_updates,
)
from hopwright.plans.lineage import checkpoint, checkpoint_and_measure
from hopwright.streaming.base import UpsertJob

MAX_DELAY = timedelta(hours=24)


class LinkStateJob(UpsertJob):
    """Maintains the latest valid event for each changed link; invalid events are quarantined."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._rejects.write(batch.filter(~is_valid_event()), batch_id)
        self._upsert(self.combine(to_link_updates(batch)), batch_id)

    def combine(self, rows: DataFrame) -> DataFrame:
        return get_latest_updates(rows)


class DailyLinkActivityJob(UpsertJob):
    """Counts added and removed links per `dst` and event-time `day`.

    Invalid events, and those received more than `MAX_DELAY` after their event time, are quarantined
    with a `reason`. Lateness is computed from the event's own timestamps rather than a watermark, so
    the counts are independent of batch boundaries. Timestamps have no time zone and represent UTC.
    """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = col("received_ts") > col("event_ts") + MAX_DELAY
        reason = when(~is_valid_event(), "invalid").when(is_late, "late")
        events = checkpoint(
            self._first_arrivals(batch, batch_id).withColumn("reason", reason)
        )
        increments = events.filter(isnull("reason")).select(
            col("event_ts").cast("date").alias("day"),
            "dst",
            (col("op") == ADD).cast("long").alias("n_added"),
            (col("op") == REMOVE).cast("long").alias("n_removed"),
        )
        self._rejects.write(events.filter(isnotnull("reason")), batch_id)
        self._upsert(self.combine(increments), batch_id)

    def combine(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("day", "dst")
            .agg(
                F.sum("n_added").alias("n_added"), F.sum("n_removed").alias("n_removed")
            )
            .withColumn("net", col("n_added") - col("n_removed"))
        )

    def _first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate events within the batch and against all earlier batches, with no time limit.

        Seen event ids are partitioned by `received_ts` date. Duplicates are exact copies, so only
        the partitions for this batch's dates are read. Replaying a batch does not change the result.
        """
        seen_ids_path = f"{self.folder}/seen"
        events, metrics = checkpoint_and_measure(
            batch.distinct().withColumn("filed", col("received_ts").cast("date")),
            days=collect_set("filed"),
        )
        if metrics["days"]:
            event_ids = events.select("filed", "event_id", lit(batch_id).alias("batch"))
            event_ids.hint("rebalance", "filed").write.parquet(
                seen_ids_path, "append", partitionBy="filed"
            )
            seen_ids = self.spark.read.parquet(
                *(f"{seen_ids_path}/filed={day}" for day in metrics["days"])
            )
            events = events.join(
                seen_ids.filter(col("batch") < batch_id), "event_id", "anti"
            )
        return events.drop("filed")
