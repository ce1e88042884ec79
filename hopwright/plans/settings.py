"""Helpers for reading Spark configuration and creating isolated sessions for iterative jobs."""

from __future__ import annotations

import math
import posixpath
import re
from collections.abc import Mapping
from contextlib import suppress
from functools import lru_cache
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

MIN_ROWS_PER_PARTITION = 8_000
MAX_ROWS_PER_PARTITION = 8_000_000
ROWS_PER_SMALL_TASK = 1_000_000

_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}

_LOOP_SETTINGS = {
    # Adaptive coalescing would break the co-partitioning of edges and vertex states.
    "spark.sql.adaptive.enabled": "false",
    # Nearly every state row has edges, so a runtime filter costs a scan and removes nothing.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Constraint propagation is slow on long join chains and finds no useful constraints here.
    "spark.sql.constraintPropagation.enabled": "false",
    # Keep the generated code identical across iterations so that it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # The small first-level hash map only adds misses when there is one group per vertex.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

# With artifact isolation, executors would reload and recompile generated code for each session.
_NO_ARTIFACT_ISOLATION_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session with the SQL configuration of `spark`, overridden by `settings`.

    Existing sessions are never mutated, so jobs can run concurrently with each other and with the
    caller's queries.
    """
    if all(spark.conf.get(key) == value for key, value in settings.items()):
        return spark
    merged_settings = {
        **spark.conf.getAll,
        **_NO_ARTIFACT_ISOLATION_SETTINGS,
        **settings,
    }
    return _create_isolated_session(spark, frozenset(merged_settings.items()))


def create_loop_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a session with fixed partitioning, so iterations shuffle messages but not edges."""
    return derive_session(
        spark, {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    )


def create_small_task_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Create a session whose task count scales with `n_rows`, for hash- and sort-heavy plans.

    Spark sizes tasks by compressed bytes, which underestimates the work for narrow numeric rows.
    """
    partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_SMALL_TASK)
    )
    return derive_session(
        spark, {**_SMALL_TASK_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    )


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind `rows` to `spark`, so that they are computed with that session's configuration."""
    if rows.sparkSession is spark:
        return rows
    # A union uses the session of its first input, which is empty here and gets optimized away.
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return spark.range(0).select(*null_cols).filter("false").union(rows)


def choose_partition_count(spark: SparkSession, n_rows: float) -> int:
    """Choose a partition count that uses the cluster's cores and fits each partition in memory."""
    cores = spark.sparkContext.defaultParallelism
    full_wave_partitions = cores * math.ceil(n_rows / MAX_ROWS_PER_PARTITION / cores)
    return max(2, min(full_wave_partitions, math.ceil(n_rows / MIN_ROWS_PER_PARTITION)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Without that setting it lies in the session's warehouse. On a cluster, a warehouse on a local
    disk would be private to one machine, and is refused.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        is_local_disk = urlparse(warehouse).scheme in ("", "file")
        if is_local_disk and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(f"{warehouse}/_checkpoints")
    return context.getCheckpointDir()


@lru_cache(maxsize=32)
def _create_isolated_session(
    parent: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = parent.newSession()
    for key, value in settings - set(session.conf.getAll.items()):
        # Application-wide settings cannot be set per session, and already apply to the new one.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session
