"""Compare each exact-result query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from hopwright.jobs import property_graph, property_graph_sql, weighted, weighted_sql
from hopwright.queries import (
    connectivity,
    connectivity_sql,
    loading,
    loading_sql,
    propagation,
    propagation_sql,
    ranking,
    ranking_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
)
from tests.build import LARGE_GRAPH_SPARK_CONF, as_if_large, write_data_dir
from tests.compare import assert_matches_sql
from tests.odd_rows import EDGE_CASE_TABLES

REFERENCE_SQL = {
    weighted.max_value_job: weighted_sql.MAX_PROPAGATION_SQL,
    weighted.shortest_cost_report: weighted_sql.COST_REPORT_SQL,
    weighted.shortest_path_report: weighted_sql.ROUTE_REPORT_SQL,
    property_graph.property_graph_build: property_graph_sql.VERTEX_AND_EDGE_VIEWS_SQL,
    loading.vertex_file_load: loading_sql.VERTEX_TABLE,
    loading.edge_file_load: loading_sql.EDGE_TABLE,
    loading.link_files_validation: loading_sql.FILE_FINDINGS,
    loading.link_rank_study: loading_sql.TOP_ARTICLES_WITH_GRAPH_SIZE,
    loading.link_events_merge: loading_sql.MERGED_LINKS,
    structure.graph_default_vertices: structure_sql.COMPLETED_VERTICES,
    structure.triplets: structure_sql.TRIPLETS,
    structure.out_degrees: structure_sql.OUT_DEGREES,
    structure.in_degrees: structure_sql.IN_DEGREES,
    structure.graph_size_stats: structure_sql.GRAPH_SIZE,
    structure.degree_distribution: structure_sql.DEGREE_DISTRIBUTION,
    structure.property_graph_audit: structure_sql.ID_PROBLEMS,
    structure.missing_link_targets: structure_sql.MISSING_TARGETS,
    structure.collapse_parallel_arcs: structure_sql.SIMPLE_ARCS,
    structure.filtered_subgraph: structure_sql.FRIENDS_OVER_THIRTY,
    structure.neighbour_age_stats: structure_sql.FOLLOWER_AGES,
    structure.relation_reciprocity: structure_sql.RECIPROCITY,
    propagation.graph_max_value: propagation_sql.GRAPH_MAXIMUM,
    propagation.aggregate_messages: propagation_sql.LARGER_VALUE_MESSAGES,
    propagation.custom_propagation: propagation_sql.SMALLEST_ID_WITHIN_THREE_ARCS,
    propagation.max_value_origins: propagation_sql.MAXIMUM_ORIGINS,
    ranking.pagerank: ranking_sql.ARTICLE_RANKS,
    ranking.pagerank_top_k: ranking_sql.TOP_ARTICLES,
    ranking.pagerank_edge_weights: ranking_sql.TRANSITION_WEIGHTS,
    ranking.pagerank_by_relationship: ranking_sql.RANKS_BY_RELATIONSHIP,
    ranking.pagerank_resume: ranking_sql.ARC_GRAPH_RANKS,
    ranking.rank_change_after_merge: ranking_sql.RANKS_BEFORE_AND_AFTER,
    ranking.hub_authority_scores: ranking_sql.HUBS_AND_AUTHORITIES,
    ranking.personalized_pagerank: ranking_sql.RELEVANCE_TO_SOURCES,
    ranking.topic_pagerank: ranking_sql.RELEVANCE_TO_TOPICS,
    ranking.top_articles_per_topic: ranking_sql.TOP_ARTICLES_PER_TOPIC,
    ranking.top_rank_contributors: ranking_sql.TOP_CONTRIBUTORS,
    ranking.rank_vs_in_degree: ranking_sql.RANK_AND_DEGREE_PLACES,
    ranking.topic_rank_flow: ranking_sql.RANK_FLOW_BETWEEN_TOPICS,
    ranking.rank_l2_distance: ranking_sql.RANK_DISTANCE,
    ranking.pagerank_convergence: ranking_sql.CONVERGENCE_TRACE,
    ranking.pagerank_sweep: ranking_sql.LINK_GRAPH_SWEEP,
    ranking.sweep_top_stability: ranking_sql.TOP_STABILITY,
    ranking.sweep_report_file: ranking_sql.SOCIAL_GRAPH_SWEEP_REPORT,
    connectivity.connected_components: connectivity_sql.CONNECTED_COMPONENTS,
    connectivity.link_hop_distances: connectivity_sql.HOP_DISTANCES,
    connectivity.label_communities: connectivity_sql.LABEL_COMMUNITIES,
    connectivity.community_quality: connectivity_sql.COMMUNITY_QUALITY,
    connectivity.triangle_counts: connectivity_sql.TRIANGLE_COUNTS,
    connectivity.friend_suggestions: connectivity_sql.FRIEND_SUGGESTIONS,
    streams.stream_edge_file_ingest: loading_sql.EDGE_TABLE,
    streams.stream_degrees: streams_sql.ARC_END_DEGREES,
    streams.stream_triplets: structure_sql.TRIPLETS,
    streams.stream_link_state: streams_sql.LINK_STATES,
    streams.stream_daily_link_activity: streams_sql.DAILY_LINK_ACTIVITY,
    streams.stream_shortest_costs: streams_sql.REACHED_COSTS,
    streams.stream_max_propagation: weighted_sql.MAX_PROPAGATION_SQL,
}

# These queries subtract nearly equal ranks, so their results inherit the ranks' rounding error.
RANK_DIFFERENCE_QUERIES = {
    ranking.rank_l2_distance,
    ranking.pagerank_convergence,
    ranking.pagerank_sweep,
    ranking.sweep_report_file,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, small_data, tmp_path_factory):
    """Run the selected comparisons concurrently, each in its own Spark session.

    The edge-case ("odd") dataset exercises the large-data code paths: salted joins and hub sharding.
    """
    dataset = request.param
    is_edge_case = request.param == "odd"
    data_dir = small_data
    if dataset != "sample":
        data_dir = write_data_dir(
            tmp_path_factory.mktemp(dataset), EDGE_CASE_TABLES if is_edge_case else {}
        )

    def run_comparison(query):
        session = spark.newSession()
        for key, value in LARGE_GRAPH_SPARK_CONF.items() if is_edge_case else ():
            session.conf.set(key, value)
        tolerance = 1e-10 if query in RANK_DIFFERENCE_QUERIES else 0.0
        result = query(session, data_dir)
        assert result.sparkSession is session
        assert_matches_sql(result, REFERENCE_SQL[query], data_dir, tolerance)

    items = request.session.items
    cases = [item.callspec.params for item in items if item.module is request.module]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == dataset
    ]
    with as_if_large(spark) if is_edge_case else nullcontext(), ThreadPoolExecutor(
        6
    ) as pool:
        yield {query: pool.submit(run_comparison, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
