"""Batch multiple runs of an algorithm, with one column (lane) per run.

For example, shortest paths from ten sources can share every edge traversal and shuffled row if
each vertex holds ten values instead of one. Runs beyond `MAX_LANES` use additional blocks of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from hopwright.plans.lineage import checkpoint_and_measure
from hopwright.plans.settings import MAX_ROWS_PER_PARTITION
from hopwright.plans.skew import LookupTable

MAX_LANES = 16


class LaneAssignment:
    """Assigns each distinct value of `rows[key]` to a block and a lane column in that block.

    Attributes:
        columns: the names of the lane columns.
        by: the extra key columns of a packed table; empty if all runs fit in one block.
        n_runs: the number of distinct keys.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        keys, metrics = checkpoint_and_measure(
            rows.select(key).distinct(), n_runs=count("*")
        )
        self.n_runs: int = metrics["n_runs"]
        self.columns = [
            f"lane_{lane}" for lane in range(min(max(self.n_runs, 1), MAX_LANES))
        ]
        self.by = ["block"] if self.n_runs > MAX_LANES else []
        self._key = key
        # Generated ids are consecutive within a partition, so only its last block has unused lanes.
        self._slots = LookupTable(
            keys.coalesce(math.ceil(self.load / MAX_ROWS_PER_PARTITION))
            .sortWithinPartitions(key)
            .withColumn("serial", monotonically_increasing_id())
            .selectExpr(
                key, f"serial DIV {MAX_LANES} AS block", f"serial % {MAX_LANES} AS lane"
            )
        )

    @property
    def load(self) -> int:
        """The number of values sent along an edge when every run traverses it."""
        return max(self.n_runs, 1)

    def pack(self, rows: DataFrame, value_col: str) -> DataFrame:
        """Pivot rows of key, `id` and `value_col` into rows of block, `id` and the lane columns."""
        with_lanes = self._slots.attach(
            rows, {self._key: self._key}, block="block", lane="lane"
        )
        lane_aggs = [
            F.max(when(col("lane") == lane, col(value_col))).alias(column)
            for lane, column in enumerate(self.columns)
        ]
        return with_lanes.groupBy(*self.by, "id").agg(*lane_aggs)

    def unpack(self, packed: DataFrame, value_col: str) -> DataFrame:
        """Unpivot the output of `pack`, dropping null values and preserving other columns."""
        other_cols = [
            name for name in packed.columns if name not in (*self.by, *self.columns)
        ]
        block = col("block") if self.by else lit(0).alias("block")
        exploded_lanes = posexplode(array(*self.columns)).alias("lane", value_col)
        unpivoted = packed.select(*other_cols, block, exploded_lanes).filter(
            col(value_col).isNotNull()
        )
        join_keys = {"block": "block", "lane": "lane"}
        with_keys = self._slots.attach(unpivoted, join_keys, **{self._key: self._key})
        return with_keys.select(self._key, *other_cols, value_col)
