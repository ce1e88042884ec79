"""An LSM-style table of sorted runs, appended to per batch and optimised for vertex lookups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod

from hopwright.plans.skew import LookupTable
from hopwright.sources.versions import VersionedTable

COMPACTION_FAN_IN = 4
N_BUCKETS = 4096

_BUCKET_COLUMN = "_bucket"


class TooManyVerticesError(Exception):
    """Raised when the requested vertices are too many to broadcast."""


class BroadcastVertices:
    """A materialised, broadcastable table with one row per `id`, and its hash buckets."""

    def __init__(self, rows: DataFrame) -> None:
        lookup = LookupTable(rows, buckets=collect_set(_hash_bucket("id")))
        if not lookup.fits_broadcast(*rows.columns):
            raise TooManyVerticesError(
                f"{lookup.n_rows} vertices do not fit a broadcast"
            )
        self.rows = lookup.table
        self.buckets: list[int] = list(lookup.measures["buckets"])

    def __bool__(self) -> bool:
        return bool(self.buckets)


class SortedRunStore:
    """Stores one version per batch, sorted by the hash bucket of the vertex id in column `key`.

    Compaction is tiered: every fourth batch is merged with the three preceding runs, every
    sixteenth also with the larger runs before those, and so on. The number of directories read
    and the number of rewrites per row are therefore both logarithmic in the number of batches.
    `combine` reduces the rows merged by a compaction.
    """

    def __init__(
        self,
        versions: VersionedTable,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.versions = versions
        self._key = key
        self._combine = combine

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the checkpointed rows of the 0-based `batch_id`, unless already committed."""
        runs_to_compact = sorted(
            set(get_live_run_versions(batch_id))
            - set(get_live_run_versions(batch_id + 1))
        )
        if runs_to_compact:
            rows = self._combine(
                rows.unionByName(
                    self.versions.read(runs_to_compact).drop(_BUCKET_COLUMN)
                )
            )
        sort_cols = [
            _BUCKET_COLUMN,
            self._key,
            *(name for name in rows.columns if name != self._key),
        ]
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, _hash_bucket(self._key))
        self.versions.write(bucketed_df.orderBy(*sort_cols), batch_id)

    def read(self, n_batches: int | None = None) -> Snapshot:
        """Return the current snapshot, or the snapshot as of the first `n_batches` batches."""
        run_versions = get_live_run_versions(
            self.versions.count() if n_batches is None else n_batches
        )
        return Snapshot(self.versions.read(run_versions), self._key)


class Snapshot:
    """A point-in-time view that exposes the contents of the live runs as `rows`."""

    def __init__(self, bucketed_df: DataFrame, key: str) -> None:
        self.rows = bucketed_df.drop(_BUCKET_COLUMN)
        self._bucketed = bucketed_df
        self._key = key

    def of(self, vertices: BroadcastVertices) -> DataFrame:
        """Look up the rows for `vertices`. The scan prunes other buckets and needs no shuffle."""
        join_keys = broadcast(vertices.rows.select(col("id").alias(self._key)))
        pruned_df = self._bucketed.filter(
            f"{_BUCKET_COLUMN} IN ({str(vertices.buckets)[1:-1] or 'NULL'})"
        )
        return pruned_df.drop(_BUCKET_COLUMN).join(join_keys, self._key, "semi")


def get_live_run_versions(n_batches: int) -> list[int]:
    """Return the versions that together cover the first `n_batches` batches, newest first."""
    run_versions, batches_per_run = [], 1
    while n_batches:
        while n_batches % (batches_per_run * COMPACTION_FAN_IN) == 0:
            batches_per_run *= COMPACTION_FAN_IN
        run_versions.append(n_batches - 1)
        n_batches -= batches_per_run
    return run_versions


def _hash_bucket(column: str) -> Column:
    return pmod(F.hash(column), lit(N_BUCKETS))
