"""Writers for result tables and text reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit

from hopwright.functions.text import format_plain_decimal
from hopwright.plans.settings import get_shared_dir

_LOG = logging.getLogger(__name__)

SWEEP_REPORT_SCHEMA = (
    "reset_prob STRING, iter INT, max_iter INT, elapsed_ms BIGINT,"
    " delta_iter DOUBLE, delta_reset DOUBLE"
)


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path under the cluster's shared directory."""
    output_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _LOG.info("Writing to %s", output_dir)
    return output_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return `output_dir` if provided, otherwise a new unique output path."""
    return output_dir or new_output_dir(spark, prefix)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous result, and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_summary(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Log a short job summary and write it as a single text file in the directory `path`."""
    for line in lines:
        _LOG.info("%s", line)
    summary_df = spark.range(1, numPartitions=1).select(lit("\n".join(lines)))
    summary_df.write.mode("overwrite").text(path)


def write_report(df: DataFrame, path: str, order: str) -> None:
    """Write non-null `line` values as text, sorted by `order` across files in filename order."""
    lines = df.filter(col("line").isNotNull()).orderBy(order).select("line")
    lines.write.mode("overwrite").text(path)


def write_sweep_report(sweep_log: DataFrame, path: str) -> None:
    """Write a sweep log as a single tab-separated file in the directory `path`, in sweep order.

    The log has one row per reset probability and iteration count, regardless of graph size.
    """
    line = concat_ws(
        "\t",
        format_plain_decimal(col("reset_prob")),
        "iter",
        "max_iter",
        "elapsed_ms",
        format_plain_decimal(col("delta_iter")),
        format_plain_decimal(col("delta_reset")),
    )
    sorted_log = sweep_log.repartition(1).sortWithinPartitions(
        desc("reset_prob"), "iter"
    )
    sorted_log.select(line).write.mode("overwrite").text(path)


def read_sweep_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a sweep report, keeping `reset_prob` as the exact string that was written."""
    return spark.read.csv(path, schema=SWEEP_REPORT_SCHEMA, sep="\t", mode="FAILFAST")
