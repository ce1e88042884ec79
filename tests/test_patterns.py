"""Spanning forests, negative cycles, motifs and routes from depots, against brute force."""

import random
from itertools import permutations

import pytest

from hopwright.operators.motifs import Edge, find_motifs
from hopwright.operators.spanning import spanning_forest
from hopwright.queries import propagation, structure
from tests import brute_force
from tests.build import write_data_dir, make_graph, random_edges
from tests.compare import assert_rows_equal, collect_by_key


def test_spanning_forest_matches_kruskal(spark):
    edges = random_edges(1, 70, 110, [-2, 0, 1, 1, 2**31 - 1, None])
    candidates = [
        (weight, *sorted(endpoints))
        for *endpoints, weight in edges
        if weight is not None
    ]
    roots, forest_edges = {vertex: vertex for vertex in range(70)}, []
    for weight, src, dst in sorted(candidates):
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                vertex: min_root if root == max_root else root
                for vertex, root in roots.items()
            }
            forest_edges.append((src, dst, weight))
    expected = [
        (
            src,
            dst,
            weight,
            roots[src],
            sum(w for u, _, w in forest_edges if roots[u] == roots[src]),
        )
        for src, dst, weight in forest_edges
    ]
    assert_rows_equal(spanning_forest(make_graph(spark, edges)), expected)


def test_motif_search_with_negated_edge_matches_brute_force(spark, large, tmp_path):
    choice = random.Random(2).choice
    ages = {f"p{i}": choice([None, 20, 30, 40]) for i in range(12)}
    endpoints = [*ages, None, "unknown"]
    relations = [
        (choice(endpoints), choice(endpoints), choice(["friend", "follow", None]))
        for _ in range(170)
    ]
    expected = [
        (a, b, c, ages[a], ages[c])
        for a, b, c in permutations(ages, 3)
        if {(a, b, "friend"), (b, c, "follow")} <= set(relations)
        and (a, c) not in {relation[:2] for relation in relations}
        and (ages[a] or 99) < (ages[c] or 0)
    ]
    people = [(person, None, age) for person, age in ages.items()]
    data_dir = write_data_dir(tmp_path, {"people": people, "relations": relations})
    assert expected
    assert_rows_equal(structure.motif_search(spark, data_dir), expected)


def test_find_motifs_allows_cycles_and_rejects_disconnected_patterns(spark):
    graph = make_graph(spark, [(1, 2), (2, 1), (2, 1), (2, 2), (2, 3), (3, 3)])
    matches = find_motifs(graph, [Edge("x", "y"), Edge("y", "x"), Edge("y", "y")])
    assert_rows_equal(matches.select("x.id", "y.id"), [(1, 2)])
    with pytest.raises(ValueError, match="not connected"):
        find_motifs(graph, [Edge("a", "b"), Edge("c", "d")])


def test_compound_state_propagation_finds_shortest_path_from_any_depot(spark, tmp_path):
    edges = random_edges(3, 25, 70, [0, 1, 2])
    depots = [2, 11, 404]
    expected = dict.fromkeys([*brute_force.get_endpoints(edges), 99], (None, None))
    routes = [
        route for depot in depots for route in brute_force.routes(edges, depot).values()
    ]
    for cost, _, path in sorted(routes, reverse=True):
        expected[path[-1]] = (cost, ",".join(map(str, path)))
    data_dir = write_data_dir(
        tmp_path, {"arcs": [*edges, (2, 99, None)], "depots": zip(depots * 2)}
    )
    assert (
        collect_by_key(propagation.compound_state_propagation(spark, data_dir))
        == expected
    )


def test_compound_state_propagation_raises_on_negative_cycle(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, {"arcs": [(1, 2, 1), (2, 1, -2)], "depots": [(1,)]}
    )
    with pytest.raises(Exception, match="Negative cycle through vertex 1"):
        propagation.compound_state_propagation(spark, data_dir)
