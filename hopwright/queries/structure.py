"""Structural queries on the three graphs: sizes, degrees, triplets and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopwright.jobs.property_graph import write_graph
from hopwright.operators import audit, degrees, neighbours
from hopwright.operators.motifs import Edge, find_motifs
from hopwright.sources.outputs import resolve_output_dir, write_table
from hopwright.sources.tables import (
    FOLLOW,
    FRIEND,
    is_relationship,
    read_link_graph,
    read_links,
    read_raw_social_graph,
    read_social_graph,
    read_table,
    read_weighted_graph,
)


def graph_default_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertices, adding missing arc endpoints with the default value."""
    return read_weighted_graph(spark, data_dir).vertices


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation between two persons, with the name and age of both."""
    return neighbours.build_flat_triplets(
        read_social_graph(spark, data_dir, attributes=True)
    )


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outgoing links of each id."""
    return degrees.out_degrees(read_links(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming links of each id."""
    return degrees.in_degrees(read_links(spark, data_dir))


def graph_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and maximum out-degree of the raw social graph."""
    return degrees.size_stats(read_raw_social_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree distributions of the weighted graph."""
    return degrees.degree_distribution(read_weighted_graph(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the weighted graph's degrees."""
    return degrees.degree_quantiles(read_weighted_graph(spark, data_dir))


def approx_distinct_linkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles that link to each target."""
    return degrees.approx_distinct_in_neighbours(read_links(spark, data_dir))


def property_graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate, conflicting and unknown ids in the social graph."""
    return audit.audit_graph(read_raw_social_graph(spark, data_dir))


def missing_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets that are not articles, and count the links to each that ranking drops."""
    return audit.find_missing_targets(read_link_graph(spark, data_dir))


def collapse_parallel_arcs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weighted graph as a simple graph, keeping the minimum-weight arc of each pair."""
    simple_arcs = neighbours.collapse_parallel(read_table(spark, data_dir, "arcs"))
    return write_table(
        simple_arcs, f"{resolve_output_dir(spark, output_dir, 'simple-graph')}/arcs"
    )


def filtered_subgraph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the friendship subgraph of persons over 30 and return its vertices with degrees."""
    graph = read_social_graph(spark, data_dir, attributes=True)
    subgraph = graph.subgraph(col("age") > 30, is_relationship(FRIEND))
    stored_graph = write_graph(
        subgraph, resolve_output_dir(spark, output_dir, "subgraph")
    )
    return degrees.vertex_degrees(stored_graph)


def neighbour_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's follower count and follower age statistics."""
    graph = read_social_graph(spark, data_dir, attributes=True)
    stats = neighbours.in_neighbour_stats(
        graph.where_edges(is_relationship(FOLLOW)), "age"
    )
    return stats.withColumnRenamed("n_neighbours", "n_followers")


def relation_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reciprocity of each relationship type."""
    return neighbours.reciprocity(read_table(spark, data_dir, "relations"))


def motif_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a custom motif: `a`'s friend `b` follows an older `c`, and `a` has no edge to `c`."""
    matches = find_motifs(
        read_social_graph(spark, data_dir, attributes=True),
        required=[
            Edge("a", "b", is_relationship(FRIEND)),
            Edge("b", "c", is_relationship(FOLLOW)),
        ],
        forbidden=[Edge("a", "c")],
        condition="c.age > a.age",
    )
    id_exprs = (f"{alias}.id AS {alias}" for alias in "abc")
    return matches.selectExpr(*id_exprs, "a.age AS a_age", "c.age AS c_age")
