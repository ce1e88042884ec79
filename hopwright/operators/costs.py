"""Shortest-path costs over the edge attribute `weight`.

Arcs with a null weight are ignored. Zero and negative weights are supported, and integer costs are
64-bit. Unless documented otherwise, operators return rows for reachable vertices only (use
`Graph.per_vertex` to add the rest) and raise `NegativeCycleError` if a source reaches a negative
cycle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, struct, when

from hopwright.graph import Graph, add_reverse_edges, duplicate_with_direction_flag
from hopwright.operators.block_relaxation import least_sums, suits_blocks
from hopwright.operators.degrees import in_degrees
from hopwright.operators.negative_cycles import (
    refuse_negative_cycles,
    filter_weighted_arcs,
)
from hopwright.operators.relaxation import (
    RelaxationStep,
    RelaxationProgress,
    mark_active,
    run_to_completion,
    relax,
    iterate_relaxation,
)
from hopwright.plans.adjacency import adjacency_of
from hopwright.plans.lanes import LaneAssignment
from hopwright.plans.lineage import checkpoint

# Check for negative cycles after this many iterations, and again each time the count doubles.
FIRST_CYCLE_CHECK_ITERATION = 20


def with_zero_cost(sources: DataFrame) -> DataFrame:
    """Add an initial `cost` of zero to the sources."""
    return sources.withColumn("cost", lit(0).cast("long"))


def cost_messages(*columns: str) -> dict[str, Column]:
    """Build a message expression per cost column: the sender's cost plus the arc weight."""
    return {column: col(column) + col("edge.weight") for column in columns}


def init_walks(sources: DataFrame) -> DataFrame:
    """Return each source's `id` and initial `walk`, a struct of `cost` and `hops` (the tiebreaker)."""
    walk = struct("cost", lit(0).alias("hops"))
    return with_zero_cost(sources).select("id", walk.alias("walk"))


def extend_walk() -> Column:
    """Build the message expression that extends a `walk` by one arc."""
    return struct(
        (col("walk.cost") + col("edge.weight")).alias("cost"),
        (col("walk.hops") + 1).alias("hops"),
    )


def relax_with_cycle_check(
    step: RelaxationStep, states: DataFrame, warm: bool = False
) -> Iterator[RelaxationProgress]:
    """A relaxation that raises on a negative cycle instead of circling it forever.

    The search waits while the run is dying out: a run that ends has met no such cycle.
    """
    has_negative_weight = cache(
        partial(step.adjacency.has_edge, col("edge.weight") < 0)
    )
    next_check = FIRST_CYCLE_CHECK_ITERATION
    for progress in iterate_relaxation(step, states, warm=warm):
        if (
            not progress.dying_out
            and progress.iterations >= next_check
            and has_negative_weight()
        ):
            refuse_negative_cycles(step.adjacency, progress.states)
            next_check = 2 * progress.iterations
        yield progress


def settle_costs(
    arcs: DataFrame,
    seeds: DataFrame,
    offers: Mapping[str, Column],
    by: Sequence[str] = (),
    load: int = 1,
    layers: Sequence[str] = (),
) -> DataFrame:
    """Relax the materialized `arcs`, starting from `seeds`, until the costs converge."""
    with adjacency_of(arcs, layers, load, least="weight") as adjacency:
        progress_iter = relax_with_cycle_check(
            RelaxationStep(adjacency, offers, by=by), mark_active(seeds)
        )
        return run_to_completion(progress_iter).states.drop("active")


def shortest_costs(graph: Graph, source: Any) -> DataFrame:
    """Return `id` and the shortest-path `cost` from `source`."""
    seeds = with_zero_cost(graph.id_table(source))
    return settle_costs(
        filter_weighted_arcs(graph.known_edges), seeds, cost_messages("cost")
    )


def cost_matrix(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return `source`, `id` and the shortest-path `cost` from every vertex in `sources`."""
    lanes, costs = multi_source_costs(graph, sources)
    return lanes.unpack(costs, "cost")


def multi_source_costs(
    graph: Graph, sources: DataFrame, two_way: bool = False
) -> tuple[LaneAssignment, DataFrame]:
    """Return the sources' lane assignment and their shortest-path costs, one column per lane.

    With `two_way`, additional rows flagged `backward` hold the costs to the sources.
    """
    seeds = _source_seeds(sources)
    lanes = LaneAssignment(seeds, "source")
    packed_seeds = lanes.pack(seeds, "cost")
    messages = cost_messages(*lanes.columns)
    arcs = filter_weighted_arcs(graph.known_edges)
    if lanes.by or not suits_blocks(arcs) or dict(seeds.dtypes)["id"] != "bigint":
        compute_costs = _compute_bidirectional_costs if two_way else settle_costs
        return lanes, compute_costs(arcs, packed_seeds, messages, lanes.by, lanes.load)
    with closing(least_sums(arcs, checkpoint(packed_seeds), two_way)) as progress_iter:
        for progress in progress_iter:
            if (
                not progress.dying_out
                and progress.iterations >= FIRST_CYCLE_CHECK_ITERATION
            ):
                break
    if progress.n_active == 0:
        return lanes, progress.states
    # A negative cycle may be preventing convergence. Fall back to row-based relaxation to check.
    layered_arcs, layers = (
        (add_reverse_edges(arcs, flag="backward"), ["backward"])
        if two_way
        else (arcs, [])
    )
    return lanes, settle_costs(
        layered_arcs, progress.states, messages, load=lanes.load, layers=layers
    )


def round_trip_costs(graph: Graph, source: Any) -> DataFrame:
    """Return `id`, `cost_out` from `source`, `cost_back` to it, and `cost_total` if both exist."""
    seeds = with_zero_cost(graph.id_table(source))
    is_backward = col("backward")
    return (
        _compute_bidirectional_costs(
            filter_weighted_arcs(graph.known_edges), seeds, cost_messages("cost")
        )
        .groupBy("id")
        .agg(
            F.min(when(~is_backward, col("cost"))).alias("cost_out"),
            F.min(when(is_backward, col("cost"))).alias("cost_back"),
        )
        .withColumn("cost_total", col("cost_out") + col("cost_back"))
    )


def nearest_source(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return `id`, its lowest-cost `source` (ties broken by the smallest id) and the `cost`."""
    return _find_nearest_source(filter_weighted_arcs(graph.known_edges), sources)


def hop_distances(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return every vertex with the minimum `hops` from any of the `sources`, and that `source`.

    Edge weights and sources that are not in the graph are ignored.
    """
    numbering = graph.numbering
    unit_weight_arcs = graph.links.selectExpr("src", "dst", "1 AS weight")
    nearest = _find_nearest_source(unit_weight_arcs, numbering.encode(sources))
    hops = nearest.select("id", col("cost").cast("int").alias("hops"), "source")
    return numbering.restore(numbering.decode(hops, "source"))


def hop_limited_costs(graph: Graph, source: Any, max_hops: int) -> DataFrame:
    """Return `id`, the minimum `cost` within `max_hops` arcs, and the fewest `hops` at that cost.

    Negative cycles are allowed, since the hop limit guarantees termination.
    """
    seeds = init_walks(graph.id_table(source))
    with adjacency_of(filter_weighted_arcs(graph.known_edges)) as adjacency:
        walks = relax(
            RelaxationStep(adjacency, {"walk": extend_walk()}), seeds, max_hops
        )
    return walks.select("id", "walk.*")


def bottleneck_costs(graph: Graph, source: Any) -> DataFrame:
    """Return `id` and `bottleneck`, the minimax arc weight over all paths from `source`.

    Cycles of any sign are allowed. The source itself is excluded from the result.
    """
    seeds = graph.id_table(source).withColumn(
        "bottleneck", lit(None).cast(graph.edges.schema["weight"].dataType)
    )
    max_weight = greatest("bottleneck", "edge.weight")
    arcs = filter_weighted_arcs(graph.known_edges).filter(col("dst") != source)
    with adjacency_of(arcs, least="weight") as adjacency:
        bottlenecks = relax(
            RelaxationStep(adjacency, {"bottleneck": max_weight}), seeds
        )
    return bottlenecks.filter(col("id") != source)


def find_max_in_degree_vertex(graph: Graph, exclude_id: Any) -> Any:
    """Return the id with the highest in-degree, excluding `exclude_id`.

    Ties are broken by the smallest id. Returns None if no other id has an incoming edge.
    """
    degrees = in_degrees(graph.edges.filter(col("dst") != exclude_id))
    top_row = degrees.orderBy(desc("in_degree"), "id").first()
    return top_row["id"] if top_row else None


def hub_removal_impact(graph: Graph, source: Any, hub: Any) -> DataFrame:
    """Find the vertices that become costlier or unreachable from `source` when `hub` is removed.

    Returns `id`, `hub`, `cost_before` and `cost_after`. Both costs are computed in a single run.
    """
    hub_id = lit(hub).cast(graph.edges.schema["dst"].dataType)
    cost_before = col("cost_before")
    cost_after = col("cost_after")
    seeds = with_zero_cost(graph.id_table(source)).selectExpr(
        "id", "cost AS cost_before", "cost AS cost_after"
    )
    messages = cost_messages("cost_before", "cost_after")
    messages["cost_after"] = when(col("edge.dst") != hub_id, messages["cost_after"])
    return (
        settle_costs(filter_weighted_arcs(graph.known_edges), seeds, messages)
        .filter((col("id") != hub_id) & ~cost_after.eqNullSafe(cost_before))
        .select("id", hub_id.alias("hub"), cost_before, cost_after)
    )


def _source_seeds(sources: DataFrame) -> DataFrame:
    return with_zero_cost(sources.selectExpr("id AS source", "id").dropna().distinct())


def _compute_bidirectional_costs(
    arcs: DataFrame,
    seeds: DataFrame,
    offers: Mapping[str, Column],
    by: Sequence[str] = (),
    load: int = 1,
) -> DataFrame:
    layered_arcs = add_reverse_edges(arcs, flag="backward")
    return settle_costs(
        layered_arcs,
        duplicate_with_direction_flag(seeds),
        offers,
        by,
        load,
        ["backward"],
    )


def _find_nearest_source(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    seeds = _source_seeds(sources).select("id", struct("cost", "source").alias("claim"))
    message = col("claim").withField("cost", col("claim.cost") + col("edge.weight"))
    return settle_costs(arcs, seeds, {"claim": message}).select(
        "id", "claim.source", "claim.cost"
    )
