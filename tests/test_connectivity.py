"""Tests for connected components and friend suggestions against brute-force references."""

import random

import pytest

from hopwright import Graph
from hopwright.operators import suggestions
from hopwright.operators.communities import core_numbers
from hopwright.operators.components import (
    connected_components,
    strongly_connected_components,
)
from hopwright.plans.lineage import checkpoint
from hopwright.queries import connectivity
from tests import brute_force
from tests.build import make_graph, random_edges
from tests.compare import assert_rows_equal, collect_by_key


def test_connected_components_contracts_long_chains(spark):
    graph = make_graph(
        spark, [(n + 1, n) for n in range(3000) if n != 999], isolated=[-1]
    )
    expected = {n: (0, 1000) if n < 1000 else (1000, 2001) for n in range(3001)}
    assert collect_by_key(connected_components(graph)) == {-1: (-1, 1), **expected}


def test_connected_components_supports_string_ids(spark):
    components_df = connected_components(
        make_graph(spark, ["cb", "db", "xx"], isolated="a")
    )
    assert_rows_equal(
        components_df, [("a", "a", 1), ("x", "x", 1), *((v, "b", 3) for v in "bcd")]
    )


def test_strongly_connected_components_on_random_graphs(spark, large):
    edges = [
        edge for n in range(40) for edge in random_edges(n, 9, 12, first_id=10 * n)
    ]
    ids = [*brute_force.get_endpoints(edges), 999]
    actual_df = strongly_connected_components(make_graph(spark, edges, isolated=ids))
    assert collect_by_key(actual_df) == brute_force.strong_components(ids, edges)


def test_strongly_connected_components_on_sample_graph(spark, small_data):
    expected = brute_force.strong_components(*brute_force.load_link_graph(small_data))
    assert collect_by_key(connectivity.strong_components(spark, small_data)) == expected


def test_bow_tie_regions_match_brute_force(spark, small_data):
    ids, links = brute_force.load_link_graph(small_data)
    components = brute_force.strong_components(ids, links)
    core_vertex = max(ids, key=lambda vertex: components[vertex][1])
    descendants = brute_force.bfs_distances(
        brute_force.build_adjacency_list(links), core_vertex
    )
    ancestors = brute_force.bfs_distances(
        brute_force.build_adjacency_list(link[::-1] for link in links), core_vertex
    )
    region_names = {(True, True): "core", (True, False): "in", (False, True): "out"}
    expected = {
        v: region_names.get((v in ancestors, v in descendants), "apart") for v in ids
    }
    assert collect_by_key(connectivity.link_bow_tie(spark, small_data)) == expected


def test_core_numbers_match_peeling_algorithm(spark, large):
    edges = (
        random_edges(4, 80, 120)
        + random_edges(5, 12, 50)
        + [(0, n) for n in range(40, 140)]
    )
    actual_df = core_numbers(make_graph(spark, edges, isolated=range(141)))
    assert collect_by_key(actual_df) == brute_force.core_numbers(range(141), edges)


@pytest.mark.parametrize("max_listed_hubs", [1, 2, 6])
def test_suggestions_are_exact_around_hubs(spark, large, monkeypatch, max_listed_hubs):
    monkeypatch.setattr(suggestions, "HUB_DEGREE", 12)
    monkeypatch.setattr(suggestions, "MAX_LISTED_HUBS", max_listed_hubs)
    next_random = random.Random(11).random
    edges = random_edges(11, 150, 250)
    edges += [
        (hub, n) for hub in (3, 40, 77, 149) for n in range(150) if next_random() < 0.45
    ]
    actual_df = suggestions.suggest_neighbours(make_graph(spark, edges), k=5)
    assert_rows_equal(actual_df, brute_force.recommend_by_common_neighbours(edges, k=5))


def test_suggestions_avoid_pairwise_join_of_neighbours_with_distinct_hub_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(
        suggestions, "_circle_overlaps", lambda *_: pytest.fail("paired")
    )
    sample = random.Random(2).sample
    edges = [
        (hub, neighbour, 1)
        for neighbour in range(700)
        for hub in sample(range(-16, 0), 7)
    ]
    actual_df = suggestions.suggest_neighbours(make_graph(spark, edges), k=2)
    assert_rows_equal(actual_df, brute_force.recommend_by_common_neighbours(edges, k=2))


@pytest.mark.parametrize("n_hubs", [1, 7, 12])
def test_suggestions_avoid_pairwise_join_of_hub_neighbours(spark, monkeypatch, n_hubs):
    n_neighbours = 50_000
    join_row_counts = []
    original_join = suggestions.skewed_join

    def join_and_record_count(*args, **kwargs):
        joined_df = checkpoint(original_join(*args, **kwargs))
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(suggestions, "skewed_join", join_and_record_count)
    hub_edges_df = spark.range(n_hubs * n_neighbours).selectExpr(
        f"-1 - id % {n_hubs} AS src", f"id DIV {n_hubs} AS dst"
    )
    actual_df = suggestions.suggest_neighbours(Graph.from_edges(hub_edges_df), k=2)
    assert actual_df.filter("id >= 0").count() == 2 * n_neighbours
    assert_rows_equal(
        actual_df.filter("id = 1"), [(1, 1, 0, n_hubs), (1, 2, 2, n_hubs)]
    )
    assert_rows_equal(
        actual_df.filter("id = 999"), [(999, 1, 0, n_hubs), (999, 2, 1, n_hubs)]
    )
    assert max(join_row_counts) <= 2 * (n_hubs + 3) * n_neighbours
