"""Tests for the Graph data model."""

import pytest

from hopwright import Graph, GraphSchemaError
from tests.build import make_graph, table
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    ("vertices", "edges", "message"),
    [
        ("key STRING", "src STRING, dst STRING", "missing"),
        ("id STRING", "src STRING, target STRING", "missing"),
        ("id BIGINT", "src STRING, dst STRING", "one type"),
        ("id BIGINT", "src BIGINT, dst INT", "one type"),
    ],
)
def test_rejects_invalid_schemas(spark, vertices, edges, message):
    with pytest.raises(GraphSchemaError, match=message):
        Graph(table(spark, vertices, []), table(spark, edges, []))


def test_defaults_apply_only_to_endpoints_missing_from_vertices(spark):
    graph = Graph(
        table(
            spark, "id BIGINT, value INT, note STRING", [(1, None, "x"), (9, 5, "y")]
        ),
        table(spark, "src BIGINT, dst BIGINT", [(1, 2), (3, 1), (None, 1)]),
    ).with_default_vertices(value=1)
    assert_rows_equal(
        graph.vertices,
        [
            (1, None, "x", False),
            (9, 5, "y", False),
            (2, 1, None, True),
            (3, 1, None, True),
        ],
    )
    assert_rows_equal(graph.edges, [(1, 2), (3, 1)])


def test_rejects_default_for_unknown_attribute(spark):
    with pytest.raises(GraphSchemaError, match="colour"):
        make_graph(spark, [(1, 2)]).with_default_vertices(colour="red")


def test_known_edges_excludes_dangling_edges(spark, large):
    rows = [("a", "b"), ("a", "b"), ("a", "x"), (None, "a")]
    edges_df = table(spark, "src STRING, dst STRING", rows)
    graph = Graph(table(spark, "id STRING", [("a",), ("b",)]), edges_df)
    assert_rows_equal(graph.known_edges, [("a", "b"), ("a", "b")])
    assert_rows_equal(graph.reversed().known_edges, [("b", "a"), ("b", "a")])
    assert_rows_equal(graph.links, [(0, 1, 2)])
    assert_rows_equal(graph.ties, [(0, 1), (1, 0)])


def test_triplets_include_edge_and_both_endpoints(spark):
    graph = Graph(
        table(spark, "nodes", [(1, 10), (2, None)]), table(spark, "arcs", [(1, 2, 7)])
    )
    assert_rows_equal(
        graph.triplets().select("src.value", "edge.weight", "dst.id"), [(10, 7, 2)]
    )
