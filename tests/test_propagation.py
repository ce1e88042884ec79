"""Tests for maximum propagation and message passing with user-defined functions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from hopwright import Graph
from hopwright.operators.maximum import (
    graph_maximum,
    maximum_origins,
    maximum_with_default,
    propagate_maximum,
)
from hopwright.operators.messages import aggregate_messages, propagate
from hopwright.sources.tables import build_weighted_graph
from tests.build import make_graph, table
from tests.compare import assert_rows_equal, collect_by_key


def make_valued_graph(spark, values, edges):
    edges_df = table(spark, "arcs", [(*edge, None) for edge in edges])
    return build_weighted_graph(table(spark, "nodes", values.items()), edges_df)


def test_maximum_propagates_through_cycle(spark):
    graph = make_valued_graph(
        spark, {1: 9, 2: 1, 3: 6, 4: 8}, [(1, 2), (2, 3), (2, 4), (3, 4), (3, 1)]
    )
    values = propagate_maximum(graph)
    assert collect_by_key(values) == {1: 9, 2: 9, 3: 9, 4: 9}
    assert_rows_equal(
        graph_maximum(values), [(9, "9 is the maximum value in the graph")]
    )


def test_maximum_at_sink_is_reported_but_not_propagated(spark):
    values = propagate_maximum(
        make_valued_graph(spark, {1: -4, 2: 2**31 - 1, 3: None}, [(1, 2), (3, 1)])
    )
    assert collect_by_key(values) == {1: -4, 2: 2**31 - 1, 3: None}
    assert graph_maximum(values).first()["max_value"] == 2**31 - 1


@pytest.mark.parametrize(
    "value, end, expected",
    [(5, 9, 5), (-3, 9, 1), (-3, 1, -3), (None, 9, 1), (None, 1, None)],
)
def test_default_applies_only_when_endpoint_is_missing_from_vertices(
    spark, value, end, expected
):
    graph = Graph(table(spark, "nodes", [(1, value)]), table(spark, "arcs", [(1, end)]))
    assert maximum_with_default(graph, 1).first()["max_value"] == expected


def test_maximum_origins_breaks_ties_by_distance_then_id(spark):
    graph = make_valued_graph(
        spark, {1: 5, 2: 5, 3: 5, 4: 0, 5: 0}, [(1, 4), (4, 5), (3, 5), (2, 5), (1, 2)]
    )
    origins = collect_by_key(maximum_origins(graph))
    assert (origins[5], origins[4], origins[2]) == ((5, 2, 1), (5, 1, 1), (5, 2, 0))


def test_aggregate_messages_supports_edge_attributes_and_custom_aggregate(spark):
    graph = make_graph(
        spark, [("a", "b", 2), ("a", "b", 2), ("c", "b", 5), ("b", "c", None)]
    )
    received = aggregate_messages(graph, lambda src, edge, dst: edge["weight"], F.sum)
    assert_rows_equal(received, [("b", 9, 3)])


def test_propagation_stops_when_no_messages_are_sent(spark):
    depths = propagate(
        make_graph(spark, [(n, n + 1) for n in range(9)]),
        start=when(col("id") == 0, 0),
        send=lambda src, edge, dst: when(
            dst["state"].isNull(), src["state"] + edge["weight"]
        ),
        merge=F.min,
        update=lambda state, message: message,
    )
    assert collect_by_key(depths) == {n: n for n in range(10)}


@pytest.mark.parametrize("reads_receiver", [True, False])
def test_only_receivers_stay_active_and_each_parallel_edge_sends(
    spark, large, reads_receiver
):
    graph = make_graph(spark, [(1, 2)] * 4 + [(2, 3), (3, 3)], isolated=[4])

    def run_propagation(max_iterations):
        return propagate(
            graph,
            start=lit(1),
            send=lambda src, edge, dst: src["state"],
            merge=F.sum,
            update=lambda state, message: state + message,
            max_iterations=max_iterations,
            reads_receiver=reads_receiver,
        )

    assert collect_by_key(run_propagation(0)) == {1: 1, 2: 1, 3: 1, 4: 1}
    assert collect_by_key(run_propagation(2)) == {1: 1, 2: 5, 3: 11, 4: 1}


def test_propagate_supports_edge_id_column(spark):
    edges = table(
        spark, "id STRING, src INT, dst INT", [("x", 1, 2), ("y", 1, 2), ("z", 2, 3)]
    )
    max_edge_ids = propagate(
        Graph.from_edges(edges),
        lit(""),
        lambda src, edge, dst: edge["id"],
        F.max,
        greatest,
        1,
    )
    assert collect_by_key(max_edge_ids) == {1: "", 2: "y", 3: "z"}


def test_propagate_supports_struct_state(spark):
    def extend_path(src, edge, dst):
        cost = src["state"]["cost"] + edge["weight"]
        path = array_append(src["state"]["path"], dst["id"])
        is_cheaper = dst["state"].isNull() | (cost < dst["state"]["cost"])
        candidate = struct(cost.alias("cost"), path.alias("path"))
        return when(cost.isNotNull() & is_cheaper, candidate)

    edges = [
        (1, 2, 4),
        (1, 3, 2),
        (2, 3, 5),
        (2, 4, 10),
        (3, 5, 3),
        (5, 4, 4),
        (4, 6, 11),
    ]
    initial_state = expr("if(id = 1, struct(0L AS cost, array(id) AS path), NULL)")
    routes = propagate(
        make_graph(spark, edges), initial_state, extend_path, F.min, least
    )
    assert collect_by_key(routes.select("id", "state.*")) == {
        1: (0, [1]),
        2: (4, [1, 2]),
        3: (2, [1, 3]),
        4: (9, [1, 3, 5, 4]),
        5: (5, [1, 3, 5]),
        6: (20, [1, 3, 5, 4, 6]),
    }
