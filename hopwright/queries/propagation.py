"""Message-passing queries that propagate values along the edges of the weighted graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    format_string,
    least,
    raise_error,
    struct,
    when,
)

from hopwright.functions.text import join_with_commas
from hopwright.graph import Graph
from hopwright.operators import maximum, messages
from hopwright.sources.tables import DEFAULT_VALUE, read_table, read_weighted_graph


def graph_max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum vertex value, as a number and as a formatted message."""
    raw_graph = Graph(
        read_table(spark, data_dir, "nodes"), read_table(spark, data_dir, "arcs")
    )
    return maximum.maximum_with_default(raw_graph, DEFAULT_VALUE)


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one superstep in which each vertex receives the largest incoming value above its own."""

    def send_if_larger(src: Column, edge: Column, dst: Column) -> Column:
        return when(dst["value"].isNull() | (src["value"] > dst["value"]), src["value"])

    return messages.aggregate_messages(
        read_weighted_graph(spark, data_dir), send_if_larger, F.max
    )


def custom_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest id within three hops upstream of each vertex, using custom callbacks."""

    def send_if_smaller(src: Column, edge: Column, dst: Column) -> Column:
        return when(src["state"] < dst["state"], src["state"])

    return messages.propagate(
        read_weighted_graph(spark, data_dir),
        start=col("id"),
        send=send_if_smaller,
        merge=F.min,
        update=least,
        max_iterations=3,
    )


def compound_state_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's shortest path from any depot, using custom callbacks on a struct state."""

    def send_if_better(src: Column, edge: Column, dst: Column) -> Column:
        route = src["state"]
        candidate = struct(
            (route["cost"] + edge["weight"]).alias("cost"),
            (route["hops"] + 1).alias("hops"),
            array_append(route["path"], dst["id"]).alias("path"),
        )
        # Improving the cost of a vertex that is already on the path implies a negative cycle.
        cycle_error = raise_error(
            format_string("Negative cycle through vertex %s", dst["id"])
        )
        message = when(array_contains(route["path"], dst["id"]), cycle_error).otherwise(
            candidate
        )
        return when(
            route.isNotNull() & (dst["state"].isNull() | (candidate < dst["state"])),
            message,
        )

    graph = read_weighted_graph(spark, data_dir)
    depots = read_table(spark, data_dir, "depots").distinct()
    initial_states = depots.selectExpr(
        "id", "struct(0L AS cost, 0 AS hops, array(id) AS path) AS start"
    )
    vertices = graph.vertices.select("id").join(initial_states, "id", "full")
    routes = messages.propagate(
        Graph(vertices, graph.edges.dropna(subset="weight"), closed=True),
        start=col("start"),
        send=send_if_better,
        merge=F.min,
        update=least,
    )
    return routes.select(
        "id", "state.cost", join_with_commas(col("state.path")).alias("path")
    )


def max_value_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's propagated maximum, with its origin vertex and hop count."""
    return maximum.maximum_origins(read_weighted_graph(spark, data_dir))
