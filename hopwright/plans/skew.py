"""Joins for skewed data, where a single key may account for a large share of the rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from hopwright.plans.lineage import checkpoint_and_measure, checkpoint_edges
from hopwright.plans.settings import get_broadcast_threshold, get_shuffle_partitions

SALT_COLUMN = "_shard"

# Up to this many rows, processing a key in one task is faster than the extra stage for salting.
MIN_HOT_ROWS = 50_000

PROBE_FRACTION = 0.01

# Hot keys are broadcast. If their total size exceeds this, only the most frequent are salted.
MAX_HOT_KEY_BYTES = 8 << 20

# Salt buckets are hash-partitioned, so they must be small to keep partitions balanced.
_SALTS_PER_LIMIT = 4

# Coalescing also clears the checkpointed keys' partitioning metadata; see `checkpoint_edges`.
_HOT_KEY_FILES = 64

# Exclude floating-point columns from the salt: a recomputed sum can differ in its last bits.
_HASHED_TYPES = (IntegralType, StringType)


class KeyCounts:
    """Row counts per key, estimated from a sample. They affect load balancing, never results.

    Attributes:
        table: `_hot_key`, a struct of the key columns, and its estimated number of `rows`.
        total: the estimated total row count.
        largest: the estimated row count of the most frequent key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        sample_counts = (
            rows.select(*keys).sample(PROBE_FRACTION, seed=0).groupBy(*keys).count()
        )
        estimates = sample_counts.select(
            struct(*keys).alias("_hot_key"),
            (col("count") / PROBE_FRACTION).alias("rows"),
        )
        self.table, metrics = checkpoint_and_measure(
            estimates, total=F.sum("rows"), largest=F.max("rows")
        )
        self.total: float = metrics["total"] or 0
        self.largest: float = metrics["largest"] or 0

    def over(self, limit: float) -> HotKeys | None:
        """Return the keys with more than `limit` rows, or None if there are none."""
        total_bytes = F.sum(
            _estimate_bytes(col("_hot_key"), self.table.schema["_hot_key"].dataType)
        )
        while self.largest > limit:
            n_salts = ceil(col("rows") / limit * _SALTS_PER_LIMIT).alias("_shards")
            hot_keys = self.table.filter(col("rows") > limit).select(
                "_hot_key", n_salts
            )
            checkpointed, metrics = checkpoint_and_measure(
                hot_keys.coalesce(_HOT_KEY_FILES), size=total_bytes
            )
            if metrics["size"] <= MAX_HOT_KEY_BYTES:
                return HotKeys(checkpointed)
            limit *= 2
        return None


class HotKeys:
    """Skewed keys and their salt bucket counts (`_shards`), in a table small enough to broadcast."""

    def __init__(self, table: DataFrame) -> None:
        self._table = broadcast(table)

    @staticmethod
    def probe(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect the keys that would fill more than half a partition in the next shuffle, if any."""
        counts = KeyCounts(rows, keys)
        half_partition_rows = (
            counts.total / get_shuffle_partitions(rows.sparkSession) / 2
        )
        return counts.over(max(half_partition_rows, MIN_HOT_ROWS))

    def select(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._join(rows, keys, "semi")

    def scatter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row to one salt bucket of its key.

        The salt combines a hash of the row's values with its partition id. This also spreads
        duplicate rows, and a retried task assigns the same salts regardless of row order.
        """
        hash_cols = [
            f.name for f in rows.schema if isinstance(f.dataType, _HASHED_TYPES)
        ]
        salt = pmod(
            F.hash(lit(0), *hash_cols).cast("long") + spark_partition_id(), "_shards"
        )
        return self._join(rows, keys).select(
            *rows.columns, zeroifnull(salt).alias(SALT_COLUMN)
        )

    def replicate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._join(rows, keys).selectExpr(
            "* EXCEPT (_hot_key, _shards)",
            f"explode(sequence(0, coalesce(_shards, 1) - 1)) AS {SALT_COLUMN}",
        )

    def _join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        # Struct comparison is null-safe for its fields, so a null key can be hot too.
        return rows.join(self._table, struct(*keys) == col("_hot_key"), how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` across several tasks."""
    if hot_keys is None:
        return rows.join(table, list(keys), how)
    return (
        hot_keys.scatter(rows, keys)
        .join(hot_keys.replicate(table, keys), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def skewed_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Detect the hot keys of `rows` and run a `salted_join`.

    This reads `rows` twice. Set `costly` to checkpoint them first if they are expensive to
    recompute, for example after a shuffle.
    """
    rows = checkpoint_edges(rows) if costly else rows
    return salted_join(rows, table, keys, how, HotKeys.probe(rows, keys))


class LookupTable:
    """A table with one row per key that can be joined to arbitrarily skewed data.

    The table's size is estimated, and it is checkpointed unless `stored` marks it as already
    materialized. Joins broadcast the required columns if they fit the session's broadcast
    threshold, and fall back to a `skewed_join` otherwise. Additional aggregates passed as keyword
    arguments are also computed and exposed in `measures`.
    """

    def __init__(
        self, table: DataFrame, stored: bool = False, **metrics: Column
    ) -> None:
        metrics["n_rows"] = count("*")
        for field in table.schema:
            metrics[f"bytes_{field.name}"] = F.sum(
                _estimate_bytes(col(field.name), field.dataType)
            )
        if stored:
            metrics_row = table.agg(*metrics.values()).first()
            self.table = table
            self.measures = dict(zip(metrics, metrics_row))
        else:
            self.table, self.measures = checkpoint_and_measure(table, **metrics)
        self.n_rows: int = self.measures["n_rows"]

    def attach(
        self,
        rows: DataFrame,
        on: Mapping[str, str],
        how: str = "inner",
        costly: bool = False,
        **columns: str,
    ) -> DataFrame:
        """Join the lookup table to `rows`.

        `on` maps columns of `rows` to the table's key columns. Each keyword argument maps an output
        column to its source column in the table: `attach(edges, {"dst": "id"}, dst_age="age")`.
        """
        lookup = self._renamed({**on, **columns})
        if self.fits_broadcast(*on.values(), *columns.values()):
            return rows.join(broadcast(lookup), list(on), how)
        return skewed_join(rows, lookup.hint("merge"), list(on), how, costly)

    def attach_to_ends(
        self, edges: DataFrame, *columns: str, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join the table on `id` to both edge endpoints, adding `src_<name>` and `dst_<name>`."""
        can_broadcast = self.fits_broadcast("id", *columns)
        joined = edges = (
            checkpoint_edges(edges) if costly and not can_broadcast else edges
        )
        for endpoint in ("dst", "src"):
            lookup = self._renamed(
                {
                    endpoint: "id",
                    **{f"{endpoint}_{column}": column for column in columns},
                }
            )
            if can_broadcast:
                joined = joined.join(broadcast(lookup), endpoint, how)
            else:
                hot_keys = HotKeys.probe(edges, [endpoint])
                joined = salted_join(
                    joined, lookup.hint("merge"), [endpoint], how, hot_keys
                )
        added_cols = [name for name in joined.columns if name not in edges.columns]
        return joined.select(*edges.columns, *added_cols)

    def fits_broadcast(self, *columns: str) -> bool:
        """Return whether the given columns fit within the session's broadcast threshold."""
        total_bytes = sum(self.measures[f"bytes_{column}"] or 0 for column in columns)
        return total_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def _renamed(self, columns: Mapping[str, str]) -> DataFrame:
        return self.table.select(*(col(old).alias(new) for new, old in columns.items()))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: one 8-byte word plus any variable-length content."""
    word_size = lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        content_sizes = [octet_length(value)]
    elif isinstance(data_type, StructType):
        content_sizes = [
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, MapType):
        content_sizes = [
            _estimate_bytes(map_keys(value), ArrayType(data_type.keyType)),
            _estimate_bytes(map_values(value), ArrayType(data_type.valueType)),
        ]
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        content_sizes = [
            aggregate(
                value, word_size, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        ]
    else:
        return word_size
    return coalesce(reduce(operator.add, content_sizes, word_size), word_size)
