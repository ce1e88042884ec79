"""Top-k, running counts and ranks that never move a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from hopwright.plans.lineage import checkpoint
from hopwright.plans.skew import LookupTable


def top_k(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by `order_by`, with a 1-based `position` column."""
    position = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).withColumn("position", position)


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, with a 1-based `position` column.

    Spark also applies the limit on the map side, so each task shuffles at most `k` rows per group.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= k)


def with_preceding_count(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add `n_before`, the number of preceding rows in the group under the total order `order_by`.

    If given, `size` names a column with the number of rows that each row represents. The data is
    range-partitioned; each partition computes a local running count and adds the group's total
    from earlier partitions.
    """
    weight = col(size) if size else lit(1)
    partitioned = checkpoint(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*by, "_range"]
    range_cumsum = F.sum("_amount").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_amount"))
        .select(*range_keys, (range_cumsum - col("_amount")).alias("_offset"))
    )
    row_cumsum = F.sum(weight).over(Window.partitionBy(*range_keys).orderBy(*order_by))
    n_before = col("_offset") + row_cumsum - weight
    return partitioned.join(offsets, range_keys).select(
        *rows.columns, n_before.alias("n_before")
    )


def with_rank(rows: DataFrame, score: Column, rank_col: str) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a higher score. Ties get the same rank."""
    scored = rows.withColumn("_score", score)
    score_counts = with_preceding_count(
        scored.groupBy("_score").count(), [desc("_score")], size="count"
    )
    lookup = LookupTable(
        score_counts.select("_score", (col("n_before") + 1).alias(rank_col))
    )
    return lookup.attach(scored, {"_score": "_score"}, **{rank_col: rank_col}).drop(
        "_score"
    )
