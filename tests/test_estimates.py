"""Tests that approximate operators stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from hopwright.operators.betweenness import betweenness
from hopwright.operators.degrees import approx_distinct_in_neighbours, vertex_degrees
from hopwright.queries import connectivity, structure
from hopwright.sources.tables import read_weighted_graph
from hopwright.sources.tables_sql import LINK_GRAPH
from tests import brute_force
from tests.build import make_graph
from tests.compare import collect_by_key, run_sql


@pytest.fixture(scope="module")
def distance_counts(medium_data):
    """Return, for each article, the number of articles at each hop distance from it."""
    ids, links = brute_force.load_link_graph(medium_data)
    adjacency = brute_force.build_adjacency_list(links)
    return {v: Counter(brute_force.bfs_distances(adjacency, v).values()) for v in ids}


def count_within_hops(counts, hops):
    return sum(n for distance, n in counts.items() if distance <= hops)


def fraction_within_tolerance(estimates, exact, tolerance):
    assert estimates.keys() == exact.keys()
    return sum(
        abs(estimates[v] - n) <= max(1, tolerance * n) for v, n in exact.items()
    ) / len(exact)


def test_approx_distinct_linkers_within_tolerance(spark, medium_data):
    sql = (
        f"WITH {LINK_GRAPH} SELECT dst, count(DISTINCT src) FROM link_rows GROUP BY dst"
    )
    estimates = collect_by_key(structure.approx_distinct_linkers(spark, medium_data))
    assert (
        fraction_within_tolerance(estimates, dict(run_sql(sql, medium_data)[1]), 0.05)
        == 1
    )


def test_approx_distinct_in_neighbours_ignores_duplicates_and_row_order(spark):
    edges_df = spark.range(50_000, numPartitions=1).selectExpr(
        "string(id) AS src", "'hub' AS dst"
    )
    baseline = collect_by_key(approx_distinct_in_neighbours(edges_df))
    assert baseline["hub"] == pytest.approx(50_000, rel=0.05)
    assert (
        collect_by_key(
            approx_distinct_in_neighbours(edges_df.union(edges_df).repartition(5))
        )
        == baseline
    )
    assert collect_by_key(
        approx_distinct_in_neighbours(edges_df.selectExpr("'' AS src", "dst"))
    ) == {"hub": 1}


def test_approx_degree_quantiles_within_rank_error(spark, medium_data):
    degrees = vertex_degrees(read_weighted_graph(spark, medium_data)).collect()
    quantiles = collect_by_key(
        structure.approx_degree_quantiles(spark, medium_data), "direction", "per_mille"
    )
    assert len(quantiles) == 8
    for (direction, per_mille), degree in quantiles.items():
        sorted_degrees = sorted(row[f"{direction}_degree"] for row in degrees)
        assert degree in sorted_degrees
        assert (
            bisect_left(sorted_degrees, degree)
            <= (per_mille + 0.5) / 1000 * len(sorted_degrees) + 1
        )
        assert (
            bisect_right(sorted_degrees, degree)
            >= (per_mille - 0.5) / 1000 * len(sorted_degrees) - 1
        )


def test_approx_reach_counts_within_tolerance(spark, medium_data, distance_counts):
    exact = {
        vertex: count_within_hops(counts, 4)
        for vertex, counts in distance_counts.items()
    }
    estimates = collect_by_key(connectivity.approx_reach_counts(spark, medium_data))
    assert fraction_within_tolerance(estimates, exact, 0.15) >= 0.99
    assert all(estimates[vertex] == 1 for vertex, reach in exact.items() if reach == 1)


def test_approx_hop_profile_is_monotonic_and_within_tolerance(
    spark, medium_data, distance_counts
):
    exact = {
        h: sum(count_within_hops(counts, h) for counts in distance_counts.values())
        for h in range(1, 11)
    }
    estimates = collect_by_key(
        connectivity.approx_hop_profile(spark, medium_data), "hops"
    )
    assert estimates == pytest.approx(exact, rel=0.15)
    assert all(estimates[hops] <= estimates[hops + 1] for hops in range(1, 10))


def assert_betweenness_close(scores_df, ids, edges):
    estimates = collect_by_key(scores_df)
    exact = brute_force.betweenness_centrality(ids, edges)
    assert estimates.keys() == exact.keys()
    for vertex, score in exact.items():
        assert abs(estimates[vertex] - score) <= (
            0.01 + 0.1 * score if score else 0
        ), vertex


def test_approx_betweenness_on_sample_graph(spark, small_data):
    scores_df = connectivity.approx_betweenness(spark, small_data)
    assert_betweenness_close(scores_df, *brute_force.load_link_graph(small_data))


def test_betweenness_weights_branches_by_shortest_path_count(spark, large):
    multi_path_edges = (
        [(0, n) for n in range(1, 6)] + [(n, 6) for n in range(1, 6)] + [(6, 9)]
    )
    single_path_edges = [(0, 7), (7, 8), (8, 9), (8, 9), (8, 9), (8, 8)]
    edges = (
        multi_path_edges
        + single_path_edges
        + [(n, 0) for n in range(10, 40)]
        + [(9, n) for n in range(40, 70)]
    )
    assert_betweenness_close(betweenness(make_graph(spark, edges)), range(70), edges)
