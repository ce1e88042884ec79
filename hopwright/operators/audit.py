"""Data quality and referential integrity checks for a graph's vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from hopwright.graph import Graph
from hopwright.operators.degrees import endpoint_degrees
from hopwright.plans.skew import LookupTable


def audit_graph(graph: Graph) -> DataFrame:
    """Return a row of `problem`, `id` and `n_rows` per violation; empty if the graph is valid.

    Vertex problems are `null_id`, `repeated_id` (exact duplicate rows) and `conflicting_id` (rows
    that differ). Edge problems are `null_src`, `null_dst`, `unknown_src` and `unknown_dst`.
    """
    vertex_counts = (
        graph.vertices.groupBy(*graph.vertices.columns)
        .agg(count("*").alias("_copies"))
        .groupBy("id")
        .agg(F.sum("_copies").alias("n_listed"), count("*").alias("n_variants"))
    )
    is_null = col("id").isNull()
    n_listed = col("n_listed")
    n_variants = col("n_variants")
    is_unknown = ~is_null & n_listed.isNull()
    problem_counts = {
        "null_id": when(is_null, n_listed),
        "repeated_id": when(~is_null & (n_listed > 1) & (n_variants == 1), n_listed),
        "conflicting_id": when(~is_null & (n_variants > 1), n_listed),
        "null_src": when(is_null, col("out_degree")),
        "null_dst": when(is_null, col("in_degree")),
        "unknown_src": when(is_unknown, col("out_degree")),
        "unknown_dst": when(is_unknown, col("in_degree")),
    }
    return (
        vertex_counts.join(endpoint_degrees(graph.edges), "id", "full")
        .withColumns(problem_counts)
        .unpivot("id", list(problem_counts), "problem", "n_rows")
        .filter(col("n_rows") > 0)
        .select("problem", "id", "n_rows")
    )


def find_missing_targets(graph: Graph) -> DataFrame:
    """Return each dangling edge target's `id`, edge count `n_links` and distinct `n_sources`."""
    targets = graph.edges.select(col("dst").alias("id")).distinct()
    # Wrap the join key in a struct so that the join is null-safe.
    missing = targets.join(graph.vertices, "id", "anti").select(
        struct("id").alias("target")
    )
    links = graph.edges.select("src", struct(col("dst").alias("id")).alias("target"))
    return (
        LookupTable(missing)
        .attach(links, {"target": "target"}, "semi")
        .groupBy(col("target.id").alias("id"))
        .agg(count("*").alias("n_links"), count_distinct("src").alias("n_sources"))
    )
