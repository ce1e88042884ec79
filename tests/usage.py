"""Test helper for measuring the shuffle writes of a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from types import SimpleNamespace
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield shuffle write metrics (`rows`, `bytes`) for the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = SimpleNamespace(rows=0, bytes=0)
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stages = []
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session, the status store evicts skipped stages first. The assertion below
        # checks that no completed stage is missing.
        with suppress(Py4JJavaError):
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
    n_completed_stages = sum(
        jvm_sc.statusStore().job(job_id).numCompletedStages() for job_id in job_ids
    )
    assert (
        sum(stage.status().name() == "COMPLETE" for stage in stages)
        >= n_completed_stages
    )
    for stage in stages:
        metrics.rows += stage.shuffleWriteRecords()
        metrics.bytes += stage.shuffleWriteBytes()
