"""Versioned Parquet directories that become visible to readers only once committed.

Used for the progress of long-running jobs, micro-batch output and merge results. Committed
versions are immutable, so an interrupted write never affects readers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedTable:
    """A table stored as directories `v0`, `v1`, ... under `path`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def folder(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self._path}/v{version}"

    def numbers(self) -> list[int]:
        """List the committed versions, oldest first."""
        return self._complete("[0-9]*")

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.numbers(), default=None)

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return bool(self._complete(str(version)))

    def count(self) -> int:
        """Count committed versions without a directory listing. Assumes no gaps in numbering."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, key=lambda v: not self.has(v)
        )

    def write(self, df: DataFrame, version: int, file_format: str = "parquet") -> None:
        """Write a version unless it is already committed, overwriting any partial write."""
        if not self.has(version):
            writer = df.write.option(_MARK_SUCCESS_KEY, "true")
            writer.save(self.folder(version), file_format, "overwrite")

    def publish(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next version and return the stored table."""
        latest_version = self.latest()
        next_version = 0 if latest_version is None else latest_version + 1
        self.write(df, next_version)
        return self.read([next_version])

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self._path} yet.")
        return self._spark.read.parquet(*map(self.folder, versions))

    def read_latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.numbers()[-1:])

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions."""
        return self.read(self.numbers())

    def _complete(self, pattern: str) -> list[int]:
        """List committed versions whose number matches a glob, on any Hadoop file system."""
        sc = self._spark.sparkContext
        marker_glob = sc._jvm.org.apache.hadoop.fs.Path(
            f"{self._path}/v{pattern}/_SUCCESS"
        )
        markers = marker_glob.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(
            marker_glob
        )
        return sorted(
            int(marker.getPath().getParent().getName()[1:]) for marker in markers or ()
        )
