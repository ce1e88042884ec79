"""Degree and size statistics over raw edge rows, including duplicates and unknown endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    zeroifnull,
)

from hopwright.functions.aggregates import distinct_sketch, sketch_size
from hopwright.graph import Graph, add_reverse_edges


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return `id` and `out_degree` for every id with an outgoing edge."""
    return edges.groupBy(col("src").alias("id")).agg(count("*").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return `id` and `in_degree` for every id with an incoming edge."""
    return edges.groupBy(col("dst").alias("id")).agg(count("*").alias("in_degree"))


def undirected_degrees(edges: DataFrame) -> DataFrame:
    """Return `id` and `degree` for undirected edges that are listed once in each direction."""
    return out_degrees(edges).withColumnRenamed("out_degree", "degree")


def endpoint_degrees(edges: DataFrame) -> DataFrame:
    """Return `id`, `out_degree` and `in_degree` for every endpoint, in one scan and one shuffle."""
    return (
        add_reverse_edges(edges.select("src", "dst"), flag="incoming")
        .groupBy(col("src").alias("id"))
        .agg(
            count_if(~col("incoming")).alias("out_degree"),
            count_if("incoming").alias("in_degree"),
        )
    )


def vertex_degrees(graph: Graph) -> DataFrame:
    """Return the vertices with their `out_degree` and `in_degree`, including zero degrees."""
    joined = graph.vertices.join(endpoint_degrees(graph.edges), "id", "left")
    return joined.fillna(0, ["out_degree", "in_degree"])


def size_stats(graph: Graph) -> DataFrame:
    """Return one row with `vertex_count`, `edge_count` and `max_out_degree` (null if no edges)."""
    vertex_count_df = graph.vertices.agg(count("*").alias("vertex_count"))
    return vertex_count_df.unionByName(
        out_degrees(graph.edges), allowMissingColumns=True
    ).agg(
        F.max("vertex_count").alias("vertex_count"),
        zeroifnull(F.sum("out_degree")).alias("edge_count"),
        F.max("out_degree").alias("max_out_degree"),
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Count vertices per `direction` with exactly (`n_vertices`) or at least (`n_at_least`) a `degree`."""
    # E edges allow fewer than sqrt(2 * E) + 1 distinct degrees, so the window partitions stay small.
    degree_desc_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return (
        _degrees_by_direction(graph)
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_vertices"))
        .withColumn("n_at_least", F.sum("n_vertices").over(degree_desc_window))
    )


def degree_quantiles(
    graph: Graph,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the approximate `degree` at each `per_mille` quantile for each `direction`.

    The relative rank error is at most 1 / `accuracy`.
    """
    quantiles = percentile_approx("degree", [q / 1000 for q in per_mille], accuracy)
    return (
        _degrees_by_direction(graph)
        .groupBy("direction")
        .agg(quantiles.alias("degree"), lit(list(per_mille)).alias("per_mille"))
        .select("direction", inline(arrays_zip("per_mille", "degree")))
    )


def approx_distinct_in_neighbours(edges: DataFrame, precision: int = 14) -> DataFrame:
    """Return `id` and `n_linkers`, the approximate distinct source count, for every edge target.

    The standard error is 1.04 / sqrt(2 ** `precision`); small counts are practically exact.
    """
    return (
        edges.groupBy(col("dst").alias("id"))
        .agg(distinct_sketch("src", precision).alias("linkers"))
        .select("id", sketch_size(col("linkers")).alias("n_linkers"))
    )


def _degrees_by_direction(graph: Graph) -> DataFrame:
    degrees = vertex_degrees(graph).selectExpr(
        "in_degree AS `in`", "out_degree AS `out`"
    )
    return degrees.unpivot([], ["in", "out"], "direction", "degree")
