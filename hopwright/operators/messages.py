"""Pregel-style message passing with user-defined functions that build column expressions.

A send function takes the structs `src`, `edge` and `dst` and returns the message for `dst`, or null
to send nothing. A merge function is an aggregate such as `F.min` or `F.sum`. To send messages in
the reverse direction, pass `graph.reversed()`.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from hopwright.graph import Graph
from hopwright.operators.relaxation import mark_active
from hopwright.plans.adjacency import adjacency_of
from hopwright.plans.lineage import checkpoint_and_count, checkpoint_and_measure
from hopwright.plans.skew import HotKeys, salted_join

SendFn = Callable[[Column, Column, Column], Column]
MergeFn = Callable[[Column], Column]
UpdateFn = Callable[[Column, Column], Column]

# Each iteration self-joins the states, which inflates their size estimate.
_ITERATIONS_PER_RESIZING = 4


def aggregate_messages(graph: Graph, send: SendFn, merge: MergeFn) -> DataFrame:
    """Send once along every edge and return `id`, the merged `msg` and `n_messages` per receiver."""
    return _send_and_merge(graph.triplets(), send, merge)


def propagate(
    graph: Graph,
    start: Column,
    send: SendFn,
    merge: MergeFn,
    update: UpdateFn,
    max_iterations: int | None = None,
    reads_receiver: bool = True,
) -> DataFrame:
    """Repeat send, merge and update until no messages are sent or `max_iterations` is reached.

    Iterations are synchronous. The first processes every edge; later ones process only edges whose
    source received a message in the previous iteration. Algorithms that only keep a minimum or
    maximum value run faster with `hopwright.operators.relaxation`.

    Args:
        graph: the input graph.
        start: the initial vertex state, as an expression over the vertex columns.
        send: the send function; `src` and `dst` have the fields `id` and `state`.
        merge: the aggregate function that combines a receiver's messages.
        update: computes a receiver's new state from its current state and merged message.
        max_iterations: the iteration limit, or None to run until no messages are sent.
        reads_receiver: pass False if `send` does not use the `state` of `dst`. This avoids
            shuffling edges to their receivers, so only merged messages are shuffled.

    Returns:
        The `id` and final `state` of every vertex.
    """
    has_message = col("n_messages").isNotNull()
    new_state = when(has_message, update(col("state"), col("msg"))).otherwise(
        col("state")
    )

    edges = graph.known_edges.selectExpr("src", "dst", "struct(*) AS row")
    seeds, seed_metrics = checkpoint_and_measure(
        mark_active(graph.vertices.select("id", start.alias("state"))),
        n_vertices=count("*"),
    )
    with adjacency_of(edges, **seed_metrics) as adjacency:
        hot_receivers = HotKeys.probe(edges, ["dst"]) if reads_receiver else None
        states = adjacency.adopt(seeds)
        for iteration in itertools.islice(itertools.count(1), max_iterations):
            active_edges = adjacency.follow(states.filter("active")).selectExpr(
                "edge.dst AS id", "struct(id, state) AS src", "edge.row AS edge"
            )
            if reads_receiver:
                receivers = states.selectExpr("id", "struct(id, state) AS dst").hint(
                    "merge"
                )
                triplets = salted_join(
                    active_edges, receivers, ["id"], "inner", hot_receivers
                )
            else:
                triplets = active_edges.selectExpr("src", "edge", "struct(id) AS dst")
            states_with_messages = states.join(
                _send_and_merge(triplets, send, merge), "id", "left"
            )
            states, metrics = checkpoint_and_measure(
                states_with_messages.select(
                    "id", new_state.alias("state"), has_message.alias("active")
                ),
                n_active=count_if("active"),
            )
            if metrics["n_active"] == 0:
                break
            if iteration % _ITERATIONS_PER_RESIZING == 0:
                states, _ = checkpoint_and_count(states)
    return adjacency.hand_back(states.select("id", "state"))


def _send_and_merge(triplets: DataFrame, send: SendFn, merge: MergeFn) -> DataFrame:
    message = send(col("src"), col("edge"), col("dst"))
    return (
        triplets.select("dst.id", message.alias("msg"))
        .filter(col("msg").isNotNull())
        .groupBy("id")
        .agg(merge(col("msg")).alias("msg"), count("*").alias("n_messages"))
    )
