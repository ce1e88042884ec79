"""Helpers for simulating executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_ACTIONS = {
    DataFrame: ("checkpoint", "collect", "count", "isEmpty", "toArrow"),
    DataFrameWriter: ("parquet", "save", "saveAsTable"),
}


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop executor-local state: all cached blocks and shuffle outputs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate the loss of all executors after every action inside the `with` block."""

    def with_executor_loss(action: Callable[..., Any]) -> Callable[..., Any]:
        def wrapper(*args: Any, **kwargs: Any) -> Any:
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in _ACTIONS.items():
            for name in method_names:
                patch.setattr(cls, name, with_executor_loss(getattr(cls, name)))
        yield
