"""Costs, routes and negative cycles."""

import random
from itertools import pairwise

import pytest

from hopwright import Graph
from hopwright.operators import costs
from hopwright.operators.negative_cycles import (
    NegativeCycleError,
    flag_unbounded_vertices,
)
from hopwright.operators.routes import (
    format_cost_report,
    format_route_report,
    shortest_paths,
)
from tests import brute_force
from tests.build import make_graph, random_edges, table
from tests.compare import collect_by_key

ROAD_EDGES = [
    (1, 2, 4),
    (1, 3, 2),
    (2, 3, 5),
    (2, 4, 10),
    (3, 5, 3),
    (5, 4, 4),
    (4, 6, 11),
]


def reweight_with_potentials(edges, seed):
    """Shift edge weights by random vertex potentials, preserving the total weight of every cycle."""
    potentials = {
        v: random.Random(seed + v).randrange(6)
        for v in brute_force.get_endpoints(edges)
    }
    return [
        (src, dst, weight + potentials[src] - potentials[dst])
        for src, dst, weight in edges
    ]


def test_reports_format_costs_and_routes(spark):
    graph = make_graph(spark, ROAD_EDGES, isolated=[7])
    labels = table(spark, "node_labels", enumerate("ABCDEF", 1))
    routes = graph.per_vertex(shortest_paths(graph, 1))
    cost_lines = collect_by_key(
        format_cost_report(routes, labels, 1).select("id", "line")
    )
    route_lines = collect_by_key(
        format_route_report(routes, labels, 1).select("id", "line")
    )
    assert collect_by_key(routes.select("id", "cost")) == {
        1: 0,
        2: 4,
        3: 2,
        4: 9,
        5: 5,
        6: 20,
        7: None,
    }
    assert cost_lines[4] == "Minimum cost to get from A to D is 9"
    assert route_lines[1] == "Shortest path to get from A to A is [A] with cost 0"
    assert (
        route_lines[6]
        == "Shortest path to get from A to F is [A, C, E, D, F] with cost 20"
    )
    assert cost_lines[7] is None and route_lines[7] is None


def test_shortest_paths_breaks_ties_by_hops_then_ids(spark, large):
    hub_edges = [(0, vertex, 3) for vertex in range(0, 120, 2)]
    edges = reweight_with_potentials(
        random_edges(3, 120, 400, [0, 1, 1, 2]) + hub_edges, seed=3
    )
    assert collect_by_key(
        shortest_paths(make_graph(spark, edges), 0)
    ) == brute_force.routes(edges, 0)


def test_shortest_paths_supports_string_ids_and_fractional_weights(spark):
    edges = [("a", "b", 0.25), ("b", "c", 0.5), ("a", "c", 1.0)]
    graph = Graph.from_edges(
        table(spark, "src STRING, dst STRING, weight DOUBLE", edges)
    )
    assert collect_by_key(shortest_paths(graph, "a"))["c"] == (0.75, 2, ["a", "b", "c"])


def test_long_negative_path_and_unreachable_negative_cycle_do_not_raise(spark):
    edges = [(n, n + 1, -1) for n in range(25)] + [(25, 0, 25)]
    edges += [(90, 91, -5), (91, 90, 1), (91, 3, 1)]
    assert collect_by_key(costs.shortest_costs(make_graph(spark, edges), 0)) == {
        n: -n for n in range(26)
    }


@pytest.mark.parametrize(
    "search",
    [
        lambda graph: costs.shortest_costs(graph, 1),
        lambda graph: costs.nearest_source(graph, graph.id_table(1)),
        lambda graph: costs.cost_matrix(graph, graph.vertices),
        lambda graph: costs.round_trip_costs(graph, 5),
    ],
    ids=["one source", "nearest source", "all sources", "way back"],
)
def test_search_raises_on_negative_cycle(spark, search):
    graph = make_graph(
        spark, [(1, 2, 10**9), (2, 3, 4), (3, 4, -6), (4, 2, 1), (4, 5, 10**9)]
    )
    with pytest.raises(NegativeCycleError, match="near [234]$"):
        search(graph)


def test_cycle_detection_is_skipped_without_negative_weights(spark, monkeypatch):
    monkeypatch.setattr(
        costs, "refuse_negative_cycles", lambda *_: pytest.fail("searched")
    )
    chain = make_graph(spark, [(n, n + 1, 1) for n in range(25)])
    assert collect_by_key(costs.shortest_costs(chain, 0)) == {n: n for n in range(26)}


def make_uneven_chains():
    """Return the edges of chains of length 17, 22 and 27 from vertex 0. The longest ends at vertex 127."""
    lengths = enumerate([27, 22, 22, *[17] * 4], 1)
    chains = [[0, *range(100 * n + 1, 100 * n + length + 1)] for n, length in lengths]
    return [(src, dst, -1) for chain in chains for src, dst in pairwise(chain)]


def test_cycle_detection_is_skipped_while_frontier_shrinks(spark, monkeypatch):
    monkeypatch.setattr(
        costs, "refuse_negative_cycles", lambda *_: pytest.fail("searched")
    )
    edges = make_uneven_chains()
    expected = {vertex: -(vertex % 100) for vertex in brute_force.get_endpoints(edges)}
    assert collect_by_key(costs.shortest_costs(make_graph(spark, edges), 0)) == expected


def test_negative_cycle_is_detected_after_frontier_shrinks(spark):
    graph = make_graph(spark, [*make_uneven_chains(), (127, 126, 0)])
    with pytest.raises(NegativeCycleError, match="near 12[67]$"):
        costs.shortest_costs(graph, 0)


def test_hop_distances_on_long_chain(spark, large):
    graph = make_graph(
        spark, [(n, n + 1, -1) for n in range(33)] + [(33, 0, None)], isolated=[50]
    )
    distances = costs.hop_distances(graph, table(spark, "depots", [(0,), (404,)]))
    assert collect_by_key(distances) == {
        50: (None, None),
        **{n: (n, 0) for n in range(34)},
    }


def test_hop_limited_costs_allows_negative_cycle(spark):
    graph = make_graph(spark, [(1, 2, 1), (2, 1, -2), (2, 3, 0)])
    assert collect_by_key(costs.hop_limited_costs(graph, 1, 4)) == {
        1: (-2, 4),
        2: (0, 3),
        3: (0, 4),
    }


def test_unbounded_vertices_match_brute_force_on_random_graphs(spark, large):
    edges = [
        edge
        for n in range(60)
        for edge in random_edges(n, 8, 11, range(-3, 7), first_id=10 * n)
    ]
    edges += [(1000 + n, 1000 + (n + 1) % 19, 1 if n else -19) for n in range(19)]
    edges += [(2000 + n, 2000 + (n + 1) % 19, 1 if n else -18) for n in range(19)]
    expected = brute_force.find_negative_cycle_reachable(edges)
    assert 1000 in expected and 2000 not in expected
    assert collect_by_key(flag_unbounded_vertices(make_graph(spark, edges))) == {
        vertex: vertex in expected for vertex in brute_force.get_endpoints(edges)
    }
