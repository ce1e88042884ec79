"""Minimum spanning forest using Borůvka's algorithm."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct

from hopwright.graph import Graph, add_reverse_edges
from hopwright.operators.components import component_labels
from hopwright.operators.negative_cycles import filter_weighted_arcs
from hopwright.plans.lineage import checkpoint, checkpoint_and_count, checkpoint_edges
from hopwright.plans.skew import LookupTable


def spanning_forest(graph: Graph) -> DataFrame:
    """Compute the minimum spanning tree of each connected component of a graph with 64-bit ids.

    Direction, self-loops and unweighted arcs are ignored, and ties are broken by the smaller
    endpoint ids. In each round every tree selects its minimum-weight outgoing edge, which at least
    halves the number of trees.

    Returns:
        `src` (the smaller endpoint), `dst`, `weight`, `component` (the smallest id in the tree)
        and `tree_weight`.
    """
    arcs = filter_weighted_arcs(graph.known_edges)
    edges = checkpoint_edges(_min_weight_per_pair(arcs, "src", "dst", "weight"))
    crossing_edges = edges.select(
        "src", "dst", struct("weight", "src", "dst").alias("original")
    )
    forest_edges, merges = edges.limit(0), []
    while not crossing_edges.isEmpty():
        min_out_edge = F.min(struct("original", "dst")).alias("way_out")
        selected_edges = checkpoint_edges(
            add_reverse_edges(crossing_edges).groupBy("src").agg(min_out_edge)
        )
        forest_edges = forest_edges.unionByName(
            selected_edges.select("way_out.original.*")
        )
        tree_labels = LookupTable(
            component_labels(selected_edges.select("src", "way_out.dst"))
        )
        merges.append(tree_labels.table)
        labelled = tree_labels.attach_to_ends(crossing_edges, "label")
        crossing_edges, _ = checkpoint_and_count(
            _min_weight_per_pair(labelled, "src_label", "dst_label", "original")
        )

    final_labels = _resolve_tree_labels(graph.spark, merges)
    forest = checkpoint(
        final_labels.attach(
            forest_edges.distinct(), {"src": "id"}, costly=True, tree="tree"
        )
    )
    tree_stats = LookupTable(
        forest.groupBy("tree").agg(
            F.min("src").alias("least"), F.sum("weight").alias("total")
        )
    )
    with_stats = tree_stats.attach(
        forest, {"tree": "tree"}, component="least", tree_weight="total"
    )
    return with_stats.select("src", "dst", "weight", "component", "tree_weight")


def _resolve_tree_labels(
    spark: SparkSession, merges: Sequence[DataFrame]
) -> LookupTable:
    """Map each `id` to its final `tree`. Each merge relabels the labels of the previous one."""
    empty_df = spark.range(0).selectExpr(
        "id", "struct(0 AS depth, id AS label) AS tree"
    )
    resolved = LookupTable(empty_df, stored=True)
    for depth, labels in reversed(list(enumerate(merges))):
        merged = resolved.attach(labels, {"label": "id"}, "left", tree="tree")
        tree_expr = f"coalesce(tree, struct({depth} AS depth, label)) AS tree"
        resolved = LookupTable(merged.selectExpr("id", tree_expr))
    return resolved


def _min_weight_per_pair(
    edges: DataFrame, src_col: str, dst_col: str, weight_col: str
) -> DataFrame:
    """Keep the minimum weight per undirected edge, dropping self-loops. `src` is the smaller id."""
    return (
        edges.filter(col(src_col) != col(dst_col))
        .groupBy(
            least(src_col, dst_col).alias("src"),
            greatest(src_col, dst_col).alias("dst"),
        )
        .agg(F.min(weight_col).alias(weight_col))
    )
