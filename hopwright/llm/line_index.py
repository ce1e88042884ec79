"""An incremental index of line hashes, stored as LSM-style levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash. Each batch is partitioned the same way and
sort-merge anti-joined against the runs, which are never shuffled. The remaining hashes are new and
are written as a level 0 run, so every hash is in exactly one run. When a level reaches `fan_in`
runs, they are compacted into one run at the next level, which keeps the run count logarithmic.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, zeroifnull

from hopwright.plans.settings import get_shuffle_partitions
from hopwright.sources.versions import VersionedTable

FAN_IN = 3

_RUN_SCHEMA = "line BINARY, n_docs BIGINT, keeper BIGINT"


class LineIndex:
    """Tracks the document count and the largest `doc_id` for each line hash.

    `buckets` and `fan_in` are fixed when `folder` is first opened. Concurrent writers are not
    supported. Compacted runs are no longer read, but their files are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = FAN_IN,
    ) -> None:
        if fan_in < 2:
            raise ValueError("A compaction needs at least two runs")
        self._spark = spark
        self._folder = folder
        self._repeats = VersionedTable(spark, f"{folder}/repeats")
        layout_table = VersionedTable(spark, f"{folder}/layout")
        requested_layout = {
            "buckets": lit(buckets or get_shuffle_partitions(spark)),
            "fan_in": lit(fan_in),
        }
        layout_table.write(
            spark.range(1, numPartitions=1).withColumns(requested_layout).drop("id"), 0
        )
        self._buckets, self._fan_in = layout_table.read([0]).first()

    @property
    def n_batches(self) -> int:
        """The number of committed batches."""
        return self._repeats.count()

    def runs(self) -> list[tuple[int, int]]:
        """Return (level, run id) for each active run, from the base-`fan_in` digits of `n_batches`."""
        active_runs, level, n_runs = [], 0, self.n_batches
        while n_runs:
            active_runs += [
                (level, run_id)
                for run_id in range(n_runs - n_runs % self._fan_in, n_runs)
            ]
            level, n_runs = level + 1, n_runs // self._fan_in
        return active_runs

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `line` hash is not yet in the index."""
        for run in self.runs():
            df = df.join(self._read(*run).hint("merge"), "line", "anti")
        return df

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of `doc` and `line` rows. Its documents must not appear in any other batch.

        `batch_id` is zero-based. A committed batch is skipped, and an interrupted one is reprocessed.
        """
        if batch_id < self.n_batches:
            return
        if batch_id > self.n_batches:
            raise ValueError(
                f"Batch {self.n_batches} must be added before batch {batch_id}"
            )
        line_counts = (
            lines.groupBy("line")
            .agg(
                count_distinct("doc").alias("n_docs"),
                F.max("doc.doc_id").alias("keeper"),
            )
            .persist()
        )
        try:
            self._write(self.unseen(line_counts), 0, batch_id)
            self._compact(batch_id + 1)
            already_indexed = line_counts.join(
                self._read(0, batch_id).hint("merge"), "line", "anti"
            )
            self._repeats.write(already_indexed, batch_id)
        finally:
            line_counts.unpersist()

    def frequent(self, min_docs: int) -> DataFrame:
        """Return `line`, `n_docs` and `keeper` for hashes found in at least `min_docs` documents."""
        if not self.n_batches:
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        repeat_counts = (
            self._repeats.read_all()
            .groupBy("line")
            .agg(
                F.sum("n_docs").alias("n_later"), F.max("keeper").alias("later_keeper")
            )
        )
        runs = [
            self._read(*run).hint("merge").join(repeat_counts, "line", "left")
            for run in self.runs()
        ]
        totals = reduce(DataFrame.unionByName, runs).select(
            "line",
            (col("n_docs") + zeroifnull("n_later")).alias("n_docs"),
            greatest("keeper", "later_keeper").alias("keeper"),
        )
        return totals.filter(col("n_docs") >= min_docs)

    def _compact(self, n_runs: int) -> None:
        level = 0
        while n_runs % self._fan_in == 0:
            input_runs = [
                self._read(level, run_id)
                for run_id in range(n_runs - self._fan_in, n_runs)
            ]
            level, n_runs = level + 1, n_runs // self._fan_in
            self._write(reduce(DataFrame.unionByName, input_runs), level, n_runs - 1)

    def _write(self, df: DataFrame, level: int, run_id: int) -> None:
        writer = df.repartition(self._buckets, "line").write.bucketBy(
            self._buckets, "line"
        )
        with self._table_name() as name:
            writer.sortBy("line").saveAsTable(
                name, "parquet", "overwrite", path=self._path(level, run_id)
            )

    def _read(self, level: int, run_id: int) -> DataFrame:
        location = self._path(level, run_id).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line) SORTED BY (line)"
                f" INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)

    def _path(self, level: int, run_id: int) -> str:
        return f"{self._folder}/level{level}/run{run_id}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
