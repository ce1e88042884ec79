"""Finding negative cycles without waiting for as many iterations as there are vertices.

Every vertex starts a walk at cost 0, and only walks that stay below 0 go on. Each negative cycle
has a start from which that holds, and few other walks last, so the search is small.

A walk remembers an anchor, which is renewed at doubling intervals as in Brent's cycle detection.
A walk that returns to its anchor with a better cost has gone through a negative cycle. That vertex
becomes unbounded, and so does everything it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from hopwright.graph import Graph
from hopwright.operators.relaxation import RelaxationStep, mark_active
from hopwright.plans.adjacency import Adjacency, adjacency_of
from hopwright.plans.lineage import checkpoint_and_measure
from hopwright.plans.loops import chain_steps

_CHECKPOINT_INTERVAL = 8


class NegativeCycleError(ValueError):
    """Minimum costs are undefined, because a source reaches a negative cycle."""


def filter_weighted_arcs(edges: DataFrame) -> DataFrame:
    """Return `src`, `dst` and `weight` for the arcs with a non-null weight."""
    return edges.filter(col("weight").isNotNull()).select("src", "dst", "weight")


def flag_unbounded_vertices(graph: Graph) -> DataFrame:
    """`id` and `unbounded`: whether the vertex is on a negative cycle or reachable from one."""
    arcs = filter_weighted_arcs(graph.known_edges)
    start_ids = arcs.filter(col("weight") < 0).select(col("src").alias("id"))
    with adjacency_of(arcs, least="weight") as adjacency:
        flagged = find_unbounded_ids(adjacency, start_ids).withColumn(
            "unbounded", lit(True)
        )
    return graph.per_vertex(flagged).fillna({"unbounded": False})


def find_unbounded_ids(adjacency: Adjacency, start_ids: DataFrame) -> DataFrame:
    """The `id` of every vertex that a negative cycle among the `starts` reaches."""
    *_, (walks, _) = _search_negative_cycles(adjacency, start_ids)
    return adjacency.hand_back(walks).filter("NOT walk.bounded").select("id")


def refuse_negative_cycles(adjacency: Adjacency, reached: DataFrame) -> None:
    """Raise `NegativeCycleError` if there is a negative cycle among the `reached` vertices."""
    for _, witness in _search_negative_cycles(adjacency, reached):
        if witness is not None:
            raise NegativeCycleError(
                f"Costs have no minimum: negative cycle near {witness!r}"
            )


def _build_walk_struct(
    bounded: bool, cost: Column, hops: Column, anchor: Column
) -> Column:
    """Build a walk struct that sorts best first. `hops` breaks cost ties in favour of the earlier walk."""
    fields = {"bounded": lit(bounded), "cost": cost, "hops": hops, "anchor": anchor}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _search_negative_cycles(
    adjacency: Adjacency, start_ids: DataFrame
) -> Iterator[tuple[DataFrame, object]]:
    """Yield the walks at each checkpoint, with a vertex where a cycle was detected, or None."""
    bounded, cost, hops, anchor = (
        col(f"walk.{name}") for name in ("bounded", "cost", "hops", "anchor")
    )
    zero = lit(0).cast("long")
    null_anchor = when(lit(False), col("id"))
    unbounded_walk = _build_walk_struct(False, zero, zero, coalesce(anchor, "id"))
    cycle_detected = ~bounded | anchor.eqNullSafe(col("id"))
    extended_walk = _build_walk_struct(
        True, cost + col("edge.weight"), hops + 1, coalesce(anchor, "id")
    )
    step = RelaxationStep(
        adjacency,
        {"walk": when(cycle_detected, unbounded_walk).otherwise(extended_walk)},
        only_if=cycle_detected | (cost + zeroifnull("edge.weight") < 0),
    )

    walks = mark_active(
        start_ids.select(*adjacency.keys)
        .distinct()
        .withColumn("walk", _build_walk_struct(True, zero, zero, null_anchor))
    )
    iterations = 0
    next_anchor_reset = 2 * _CHECKPOINT_INTERVAL
    while True:
        walks, metrics = checkpoint_and_measure(
            chain_steps(step, walks, _CHECKPOINT_INTERVAL),
            n_rows=count("*"),
            n_active=count_if("active"),
            witness=F.min(when(cycle_detected, anchor)),
        )
        iterations += _CHECKPOINT_INTERVAL
        yield walks, metrics["witness"]
        if metrics["n_active"] == 0:
            return
        if iterations == next_anchor_reset:
            next_anchor_reset *= 2
            # A walk with more hops than there are rows contains a cycle, even if it missed its anchor.
            has_cycle = cycle_detected | (hops > metrics["n_rows"])
            reset_walk = when(has_cycle, unbounded_walk).otherwise(
                _build_walk_struct(True, cost, hops, null_anchor)
            )
            walks = walks.withColumns(
                {"walk": reset_walk, "active": col("active") | (has_cycle & bounded)}
            )
