"""SparkSession setup, tuned for long-running iterative jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts. They are not required for correctness.
RECOMMENDED_SETTINGS = {
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each expression makes building long plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Share generated classes across sessions instead of recompiling them in each one.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master and resources via `spark-submit` or `settings`."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
