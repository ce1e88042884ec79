"""Reliable checkpoints that truncate the lineage of iterative plans and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from hopwright.plans.settings import (
    rebind_to_session,
    derive_session,
    get_shared_dir,
    get_shuffle_partitions,
)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = checkpoint(rows.observe(observation, *metric_cols))
    return checkpointed, observation.get


def checkpoint_edges(edges: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame from which a loop's cached edges are derived.

    Runs with adaptive query execution so that the checkpoint records no output partitioning.
    Otherwise, Spark would match the cache only on its first use in a plan.
    """
    spark = edges.sparkSession
    aqe_session = derive_session(spark, {"spark.sql.adaptive.enabled": "true"})
    return rebind_to_session(spark, checkpoint(rebind_to_session(aqe_session, edges)))


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` with accurate size statistics, and return the result and its row count.

    A plain checkpoint inherits its plan's size estimate. In a loop with a self-join, that estimate
    is squared in each iteration until it is large enough to stall query planning.
    """
    rows.persist()
    try:
        n_rows = rows.count()
        return checkpoint(rows.select("*")), n_rows
    finally:
        rows.unpersist()


@contextmanager
def cached_by_key(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Checkpoint `rows` and cache them until exit, partitioned and sorted for joins on `keys`."""
    partitions = get_shuffle_partitions(rows.sparkSession)
    # The coalesce moves no data here, but clears the partitioning metadata; see `checkpoint_edges`.
    checkpointed = checkpoint(rows.coalesce(2 * partitions))
    cached = (
        checkpointed.repartition(partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
