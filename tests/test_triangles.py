"""Tests that triangle counts match brute force and shuffle undirected edges in one direction."""

from itertools import combinations

import pytest

from hopwright.operators.communities import triangle_counts
from hopwright.queries import connectivity
from tests.build import (
    LARGE_GRAPH_SPARK_CONF,
    write_data_dir,
    make_graph,
    held_settings,
    random_edges,
)
from tests.compare import collect_by_key
from tests.usage import shuffled

CLIQUE_EDGES = list(combinations(range(100), 2))


def brute_force_triangle_counts(ids, edges):
    adjacency = {vertex: set() for vertex in ids if vertex is not None}
    for src, dst, _ in edges:
        if src != dst and src in adjacency and dst in adjacency:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return {
        vertex: (
            len(neighbors),
            sum(b in adjacency[a] for a, b in combinations(neighbors, 2)),
        )
        for vertex, neighbors in adjacency.items()
    }


@pytest.mark.parametrize("n_edges", [0, 200])
def test_counts_match_brute_force_with_hubs_and_edge_case_rows(
    spark, large, tmp_path, n_edges
):
    ids = [*map(str, range(40)), "0", "", "alone", None]
    edges = [
        (str(src), str(dst), "friend") for src, dst, _ in random_edges(1, 40, n_edges)
    ]
    edges += [(src, hub, None) for src, _, _ in edges for hub in ("", "7")]
    edges += [(None, "1", None), ("1", None, None), ("1", "1", None)]
    edges += [("1", "unknown", "friend"), ("unknown", "2", "friend")]
    tables = {"people": [(vertex, None, None) for vertex in ids], "relations": edges}
    result_df = connectivity.triangle_counts(spark, write_data_dir(tmp_path, tables))
    assert collect_by_key(result_df.drop("clustering")) == brute_force_triangle_counts(
        ids, edges
    )


def test_undirected_edges_are_deduplicated_before_symmetrizing(spark):
    graph = make_graph(spark, CLIQUE_EDGES)
    with shuffled(spark) as metrics:
        assert graph.ties.count() == 2 * len(CLIQUE_EDGES)
    assert metrics.rows < 1.5 * len(CLIQUE_EDGES)


def test_triangle_counting_shuffles_each_undirected_edge_four_times(spark):
    with held_settings(spark, LARGE_GRAPH_SPARK_CONF):
        graph = make_graph(spark, CLIQUE_EDGES)
        assert graph.ties.count() == 2 * len(CLIQUE_EDGES)
        with shuffled(spark) as metrics:
            actual = collect_by_key(triangle_counts(graph))
    assert actual == dict.fromkeys(range(100), (99, 99 * 98 // 2, 1.0))
    assert metrics.rows < 5 * len(CLIQUE_EDGES)
