"""Test that the spanning forest assigns tree IDs without an extra pass over all edges."""

from hopwright.operators import components
from hopwright.operators.spanning import spanning_forest
from tests.build import make_graph
from tests.compare import assert_rows_equal


def test_tree_ids_are_computed_from_component_merges_only(spark, monkeypatch):
    light_edges = [(1, 2, 1), (3, 4, 1), (2, 3, 2)]
    heavy_edges = [(1, 3, 9), (1, 4, 9), (2, 4, 9)]
    original_adjacency_of = components.adjacency_of
    edge_counts = []

    def spy_adjacency_of(edges):
        edge_counts.append(edges.count())
        return original_adjacency_of(edges)

    monkeypatch.setattr(components, "adjacency_of", spy_adjacency_of)
    forest = spanning_forest(make_graph(spark, [*light_edges, *heavy_edges, (8, 7, 5)]))
    assert_rows_equal(
        forest, [*((*edge, 1, 4) for edge in light_edges), (7, 8, 5, 7, 5)]
    )
    assert edge_counts == [12, 4]
