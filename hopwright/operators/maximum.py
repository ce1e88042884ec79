"""Propagate the maximum vertex `value` along the edges."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from hopwright.functions.text import MAX_VALUE_TEMPLATE, format_message
from hopwright.graph import Graph
from hopwright.operators.relaxation import RelaxationStep, relax
from hopwright.plans.adjacency import Adjacency, adjacency_of
from hopwright.plans.lineage import checkpoint_and_measure


def graph_maximum(vertices: DataFrame) -> DataFrame:
    """Return one row with the maximum `value` as `max_value` and as a formatted `line`.

    Both are null if there are no values.
    """
    max_value = col("max_value")
    return vertices.agg(F.max("value").alias("max_value")).withColumn(
        "line", format_message(MAX_VALUE_TEMPLATE, max_value, about=max_value)
    )


def maximum_with_default(graph: Graph, default: Any) -> DataFrame:
    """Compute `graph_maximum`, using `default` for edge endpoints missing from the vertex table.

    The edges are scanned only if no vertex has a value of at least `default`.
    """
    candidates, metrics = checkpoint_and_measure(
        graph.vertices.agg(F.max("value").alias("value")), value=F.max("value")
    )
    if metrics["value"] is None or metrics["value"] < default:
        missing_vertices = Graph.from_edges(graph.edges).vertices.join(
            graph.vertices, "id", "anti"
        )
        candidates = candidates.union(missing_vertices.select(lit(default)))
    return graph_maximum(candidates)


def propagate_maximum(graph: Graph) -> DataFrame:
    """Return `id` and the maximum `value` over the vertex and all vertices that can reach it."""
    return _propagate_from_seeds(
        graph, graph.vertices.select("id", "value"), keep_largest_value
    )


def keep_largest_value(adjacency: Adjacency) -> RelaxationStep:
    """Build the relaxation step in which each vertex sends its value and keeps the maximum."""
    return RelaxationStep(adjacency, {"value": col("value")}, largest=True)


def maximum_origins(graph: Graph) -> DataFrame:
    """Like `propagate_maximum`, but also return each value's `origin` and its distance in `hops`.

    Ties between origins are broken by the fewest hops, then by the smallest id.
    """
    value_type = graph.vertices.schema["value"].dataType
    # Negate the value, widened to at least 64 bits, so that the minimum struct is the best candidate.
    candidate = struct(
        (lit(0).cast("long") - col("value")).alias("negated"),
        lit(0).alias("hops"),
        col("id").alias("origin"),
    )
    seeds = graph.vertices.select(
        "id", when(isnotnull("value"), candidate).alias("claim")
    )
    message = col("claim").withField("hops", col("claim.hops") + 1)
    states = _propagate_from_seeds(
        graph, seeds, lambda adjacency: RelaxationStep(adjacency, {"claim": message})
    )
    value = (-col("claim.negated")).cast(value_type)
    return states.select("id", value.alias("value"), "claim.origin", "claim.hops")


def _propagate_from_seeds(
    graph: Graph, seeds: DataFrame, step_factory: Callable[[Adjacency], RelaxationStep]
) -> DataFrame:
    """Relax from one seed per vertex, with enough partitions for both the seeds and the edges."""
    seeds, metrics = checkpoint_and_measure(seeds, n_vertices=count("*"))
    with adjacency_of(graph.known_edges.select("src", "dst"), **metrics) as adjacency:
        return relax(step_factory(adjacency), seeds)
