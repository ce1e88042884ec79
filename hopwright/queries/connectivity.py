"""Connectivity queries: components, distances, communities and friend suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwright.operators import (
    betweenness,
    communities,
    components,
    costs,
    reach,
    suggestions,
)
from hopwright.sources.tables import (
    FRIEND,
    is_relationship,
    read_link_graph,
    read_social_graph,
    read_table,
    read_weighted_graph,
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the weighted graph, ignoring edge direction."""
    return components.connected_components(read_weighted_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the link graph and flag the rank sinks."""
    return components.strongly_connected_components(read_link_graph(spark, data_dir))


def link_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each article by its bow-tie region in the link graph: core, in, out or other."""
    return components.bow_tie_regions(read_link_graph(spark, data_dir))


def link_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's hop distance from the nearest source article."""
    sources = read_table(spark, data_dir, "rank_sources")
    return costs.hop_distances(read_link_graph(spark, data_dir), sources)


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of articles within four hops of each article."""
    return reach.reach_counts(read_link_graph(spark, data_dir), max_hops=4)


def approx_hop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of article pairs within each distance from 1 to 10 hops."""
    return reach.hop_profile(read_link_graph(spark, data_dir), max_hops=10)


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's normalized betweenness centrality."""
    return betweenness.betweenness(read_link_graph(spark, data_dir))


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friend graph with five iterations of label propagation."""
    friends = read_social_graph(spark, data_dir).where_edges(is_relationship(FRIEND))
    return communities.detect_communities(friends)


def community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conductance and modularity of each community in the friend graph."""
    friends = read_social_graph(spark, data_dir).where_edges(is_relationship(FRIEND))
    return communities.community_quality(
        friends, communities.detect_communities(friends)
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's k-core number, which many low-degree followers do not inflate."""
    return communities.core_numbers(read_social_graph(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    return communities.triangle_counts(read_social_graph(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's top ten non-friends by mutual friend count."""
    friends = read_social_graph(spark, data_dir).where_edges(is_relationship(FRIEND))
    return suggestions.suggest_neighbours(friends)
