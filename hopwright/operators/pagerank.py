"""PageRank.

Ranks are initialized to 1. Each iteration sets a rank to `p + (1 - p) * inflow`, where `p` is the
reset probability and the inflow is the sum of source rank / source out-degree over incoming edges.
Parallel edges and self-loops are included. Rank that reaches a dangling vertex (one with no
out-edges) is not redistributed; a final rescaling restores the mean to 1.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from hopwright.graph import Graph
from hopwright.operators.degrees import out_degrees
from hopwright.plans.adjacency import Adjacency, adjacency_of
from hopwright.plans.blocks import LinkMatrix, Vectors, link_matrix, select_vectors
from hopwright.plans.lineage import checkpoint
from hopwright.plans.loops import MAX_CHECKPOINT_INTERVAL, split_iterations
from hopwright.plans.numbering import count_parallel_edges
from hopwright.plans.skew import LookupTable

# Default PageRank parameters.
RESET_PROB = 0.1
ITERATIONS = 35

RANK_COLUMN = "pagerank"


class MultiResetRanks:
    """Computes unscaled ranks for several reset probabilities at the shuffle cost of one.

    Iteration `k` changes the ranks by `(1 - p) ** k` times a delta vector that is independent of
    `p`: the inflow of the previous delta. Only that vector needs to be propagated along the links.

    Attributes:
        ranks: one rank vector per reset probability that has not been stopped.
    """

    def __init__(self, matrix: LinkMatrix, reset_probs: Mapping[str, float]) -> None:
        validate_reset_probs(*reset_probs.values())
        self.ranks = matrix.constant(dict.fromkeys(reset_probs, 1.0))
        self._matrix = matrix
        self._resets = dict(reset_probs)
        self._change: DataFrame | None = None
        self._done = 0

    def stop(self, name: str) -> None:
        """Exclude the named reset probability from further iterations."""
        del self._resets[name]
        self.ranks = select_vectors(self.ranks, list(self._resets))

    def advance(self, iterations: int) -> DataFrame:
        """Run additional iterations and return the updated `ranks`."""
        for interval in split_iterations(iterations):
            if len(self._resets) == 1:
                self.ranks = iterate_ranks(
                    self._matrix, self.ranks, *self._resets.values(), interval
                )
            else:
                self._add_changes(range(self._done + 1, self._done + interval + 1))
            self._done += interval
        return self.ranks

    def _add_changes(self, iterations: range) -> None:
        matrix = self._matrix
        reset_probs = self._resets
        deltas = []
        for k in iterations:
            if self._change is None:
                self._change = matrix.spread(
                    matrix.constant({"change": 1.0}), 1, offset=-1.0
                )
            else:
                self._change = matrix.spread(self._change, 1)
            deltas.append(select_vectors(self._change, ["change"], f" {k}"))

        def apply_deltas(vectors: Vectors) -> Vectors:
            ranks = {}
            for name, p in reset_probs.items():
                delta = sum((1 - p) ** k * vectors[f"change {k}"] for k in iterations)
                # Clip so that rounding error cannot push a rank below its lower bound `p`.
                ranks[name] = (vectors[name] + delta).clip(min=p)
            return ranks

        self.ranks = matrix.combine(apply_deltas, self.ranks, *deltas)


def pagerank(
    graph: Graph, reset_prob: float = RESET_PROB, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the vertices with a `pagerank` column."""
    return graph.numbering.restore(
        compute_indexed_ranks(graph, {RANK_COLUMN: reset_prob}, iterations)
    )


def compute_indexed_ranks(
    graph: Graph, reset_probs: Mapping[str, float], iterations: int = ITERATIONS
) -> DataFrame:
    """Compute ranks by vertex index in a single loop, with one column per entry of `reset_probs`."""
    return compute_ranks_from_links(
        graph.links, graph.numbering.n_vertices, reset_probs, iterations
    )


def compute_ranks_from_links(
    links: DataFrame,
    n_vertices: int,
    reset_probs: Mapping[str, float],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Like `compute_indexed_ranks`, but over stored `links`: indexed `src` and `dst`, and `copies`."""
    with link_matrix(links, n_vertices, len(reset_probs)) as matrix:
        ranks = MultiResetRanks(matrix, reset_probs).advance(iterations)
    return rescale_ranks(matrix.unpack(list(reset_probs), ranks), list(reset_probs))


def pagerank_snapshots(
    graph: Graph, reset_prob: float, iteration_counts: Sequence[int]
) -> list[DataFrame]:
    """Return the `pagerank` result at each of the ascending `iteration_counts`, from a single run."""
    reset_probs = {RANK_COLUMN: reset_prob}
    ranks = init_ranks(graph.numbering.ids, reset_probs)
    snapshots = []
    with link_adjacency(graph) as adjacency:
        for completed, target in zip([0, *iteration_counts], iteration_counts):
            ranks = run(adjacency, ranks, reset_probs, target - completed)
            snapshots.append(ranks)
    return [graph.numbering.restore(rescale_ranks(snapshot)) for snapshot in snapshots]


def pagerank_per_layer(
    graph: Graph,
    layer_col: str,
    values: Sequence[Any],
    reset_prob: float = RESET_PROB,
    iterations: int = ITERATIONS,
    count_col: str | None = None,
) -> DataFrame:
    """Rank all vertices once per value of the edge column `layer_col`, using only that value's edges.

    If `count_col` is given, that edge column holds the number of parallel edges each row represents.
    """
    numbering = graph.numbering
    reset_probs = {RANK_COLUMN: reset_prob}
    edges = numbering.encode_edges(graph.edges.filter(col(layer_col).isin(*values)))
    links = count_parallel_edges(edges, [layer_col], count_col)

    def compute_layer_ranks(value: Any) -> DataFrame:
        layer_links = links.filter(col(layer_col) == value)
        ranks = compute_ranks_from_links(
            layer_links, numbering.n_vertices, reset_probs, iterations
        )
        return ranks.select("id", lit(value).alias(layer_col), RANK_COLUMN)

    return numbering.restore(
        reduce(DataFrame.unionByName, map(compute_layer_ranks, dict.fromkeys(values)))
    )


def pagerank_to_tolerance(
    graph: Graph, tolerance: float, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Return the vertices with a `pagerank` within the relative `tolerance` of its converged value."""
    if tolerance <= 0:
        raise ValueError(f"The tolerance must be positive, not {tolerance}")
    rank = col(RANK_COLUMN)
    baseline = col("yardstick")
    delta = F.abs(rank - col(f"{RANK_COLUMN}_before"))
    metric_exprs = {
        "largest_change": F.max(delta / baseline),
        "beyond_yardstick": F.max(1 - baseline / rank),
        "total_change": F.sum(delta) / F.sum(rank),
    }
    with link_matrix(graph.links, graph.numbering.n_vertices) as matrix:
        # The baseline (`yardstick`) is the ranks after one checkpoint interval, starting from zero.
        zeros, ranks = matrix.constant({"yardstick": 0.0}), matrix.constant(
            {RANK_COLUMN: 1.0}
        )
        baseline_ranks = iterate_ranks(
            matrix, zeros, reset_prob, MAX_CHECKPOINT_INTERVAL
        )
        while True:
            previous_ranks = select_vectors(ranks, [RANK_COLUMN], "_before")
            ranks = iterate_ranks(matrix, ranks, reset_prob, MAX_CHECKPOINT_INTERVAL)
            rows = matrix.unpack(
                [RANK_COLUMN, f"{RANK_COLUMN}_before", "yardstick"],
                ranks,
                previous_ranks,
                baseline_ranks,
            )
            metrics = dict(zip(metric_exprs, rows.agg(*metric_exprs.values()).first()))
            is_empty = metrics["total_change"] is None
            if is_empty or _error_bound(reset_prob, **metrics) <= tolerance:
                return graph.numbering.restore(
                    rescale_ranks(matrix.unpack([RANK_COLUMN], ranks))
                )


def transition_weights(graph: Graph) -> DataFrame:
    """Return the known edges with `weight` set to the transition probability, 1 / source out-degree."""
    edges = graph.known_edges
    joined = LookupTable(out_degrees(edges)).attach(
        edges, {"src": "id"}, _degree="out_degree"
    )
    return joined.withColumn("weight", 1 / col("_degree")).drop("_degree")


def iterate_ranks(
    matrix: LinkMatrix, ranks: DataFrame, reset_prob: float, iterations: int
) -> DataFrame:
    """Run `iterations` PageRank iterations on the unscaled rank vectors in `ranks`."""
    validate_reset_probs(reset_prob)
    return matrix.spread(ranks, iterations, 1 - reset_prob, reset_prob)


def link_adjacency(graph: Graph) -> AbstractContextManager[Adjacency]:
    """Build the adjacency of a graph's indexed links, for loops that keep one row per vertex."""
    return adjacency_of(graph.links, n_vertices=graph.numbering.n_vertices)


def init_ranks(
    ids: DataFrame, columns: Sequence[str] | Mapping[str, float]
) -> DataFrame:
    """Initialize each rank column to 1."""
    return ids.withColumns({column: lit(1.0) for column in columns})


def advance(
    adjacency: Adjacency,
    ranks: DataFrame,
    reset_probs: Mapping[str, float],
    iterations: int,
) -> DataFrame:
    """Build the query plan for `iterations` iterations on unscaled `ranks` (one row per vertex).

    `reset_probs` maps each rank column to its reset probability. Use this for runs that are too
    short to amortize the cost of building a `LinkMatrix`.
    """
    validate_reset_probs(*reset_probs.values())
    dst_id = expr("edge.dst AS id")
    update_aggs, final_aggs = [], []
    for name, p in reset_probs.items():
        # A vertex with no in-edges has no row between iterations, so default its rank to `p`.
        inflow = f"sum(coalesce({name}, {p}D) * (edge.copies / degree))"
        update_aggs.append(expr(f"{p}D + (1 - {p}D) * {inflow} AS {name}"))
        final_aggs.append(expr(f"coalesce(max({name}), {p}D) AS {name}"))

    current_ranks = ranks.selectExpr(*adjacency.keys, *reset_probs)
    for _ in range(iterations):
        contributions = adjacency.follow_all(current_ranks)
        current_ranks = contributions.groupBy(*adjacency.layers, dst_id).agg(
            *update_aggs
        )

    all_vertices = current_ranks.unionByName(
        ranks.select(*adjacency.keys), allowMissingColumns=True
    )
    return all_vertices.groupBy(*adjacency.keys).agg(*final_aggs)


def run(
    adjacency: Adjacency,
    ranks: DataFrame,
    reset_probs: Mapping[str, float],
    iterations: int,
) -> DataFrame:
    """Run `iterations` iterations on unscaled `ranks`, checkpointing after each interval."""
    for interval in split_iterations(iterations):
        ranks = checkpoint(advance(adjacency, ranks, reset_probs, interval))
    return adjacency.hand_back(ranks)


def rescale_ranks(
    ranks: DataFrame, columns: Sequence[str] = (RANK_COLUMN,)
) -> DataFrame:
    """Divide each rank column by its mean."""
    means = ranks.agg(*map(avg, columns)).first()
    return ranks.withColumns(
        {name: col(name) / mean for name, mean in zip(columns, means)}
    )


def validate_reset_probs(*reset_probs: float) -> None:
    """Refuse a reset probability outside (0, 1]."""
    for reset_prob in reset_probs:
        if not 0 < reset_prob <= 1:
            raise ValueError(
                f"A reset probability must be above 0 and at most 1, not {reset_prob}"
            )


def _error_bound(
    reset_prob: float,
    largest_change: float,
    beyond_yardstick: float,
    total_change: float,
) -> float:
    """Return an upper bound on the error of any rescaled rank, relative to its converged value.

    The converged ranks are the baseline (`yardstick`) plus the baseline propagated through 1, 2, ...
    further checkpoint intervals, and the error is the latest delta propagated in the same way. So
    if no delta exceeds `largest_change` times the baseline, no error exceeds that fraction of the
    converged rank minus the baseline, regardless of graph size or topology. Rescaling adds the
    error in the total rank, which decays geometrically.
    """
    if largest_change >= 0.5:
        return math.inf
    decay = (1 - reset_prob) ** MAX_CHECKPOINT_INTERVAL
    rank_error = beyond_yardstick * largest_change / (1 - largest_change)
    total_rank_error = total_change * decay / (1 - decay)
    return (rank_error + total_rank_error) / (1 - rank_error)
