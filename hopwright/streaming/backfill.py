"""Backfill a streaming job's tables by replaying a stored table through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hopwright.sources.graph_files import prepare_lines_for_write
from hopwright.sources.versions import VersionedTable
from hopwright.streaming.base import StreamJob

DEFAULT_NUM_DELIVERIES = 3


def backfill(
    job: StreamJob,
    source_df: DataFrame,
    n_deliveries: int = DEFAULT_NUM_DELIVERIES,
    as_text: bool = False,
) -> DataFrame:
    """Split `source_df` into deliveries, stream them through `job` and return its final table.

    For each delivery, the job restarts from its checkpoint and stops when done, as it would under
    a scheduler. Each delivery is written once, as a version in the job's landing directory, so the
    backfill is idempotent: an interrupted run can be resumed with the same source and directory,
    and rerunning a completed one changes nothing.

    Args:
        job: a job whose directory is new or comes from a previous backfill of the same source.
        source_df: a plain Parquet scan. Rows are assigned round-robin by row index within a file.
        n_deliveries: the number of micro-batches.
        as_text: deliver the `line` column as text files instead of Parquet.
    """
    file_format = "text" if as_text else "parquet"
    landing_table = VersionedTable(job.spark, f"{job.folder}/landing")
    reader = job.spark.readStream.format(file_format).schema(source_df.schema)
    # A partially written delivery is rewritten before the job starts and can discover its files.
    for delivery_id in range(
        min(landing_table.count(), n_deliveries - 1), n_deliveries
    ):
        batch_df = source_df.filter(
            col("_metadata.row_index") % n_deliveries == delivery_id
        )
        landing_table.write(
            prepare_lines_for_write(batch_df) if as_text else batch_df,
            delivery_id,
            file_format,
        )
        job.start(reader.load(f"{job.folder}/landing/v*")).awaitTermination()
    return job.table()
