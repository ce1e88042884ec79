"""Jobs that incrementally maintain the result of an iterative algorithm under edge insertions.

Edges are written once, and vertex state is stored as per-batch deltas. A small batch is applied
incrementally: its edges send the initial messages, and each step reads only the states and
out-edges of the changed vertices. This avoids shuffling or converting the stored edges again. All
edges are regrouped only when a batch adds a large fraction of them or its changes propagate far.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from contextlib import suppress
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from hopwright.graph import Graph
from hopwright.operators.costs import (
    with_zero_cost,
    relax_with_cycle_check,
    cost_messages,
)
from hopwright.operators.maximum import keep_largest_value
from hopwright.operators.negative_cycles import filter_weighted_arcs
from hopwright.operators.relaxation import (
    RelaxationStep,
    run_to_completion,
    iterate_relaxation,
)
from hopwright.plans.adjacency import Adjacency, adjacency_of
from hopwright.plans.lineage import checkpoint, checkpoint_and_measure
from hopwright.plans.settings import rebind_to_session
from hopwright.sources.runs import (
    BroadcastVertices,
    SortedRunStore,
    Snapshot,
    TooManyVerticesError,
)
from hopwright.streaming.base import StreamJob

MAX_LOCAL_STEPS = 32


class FixpointJob(StreamJob):
    """Base job that stores edges keyed by source and state deltas keyed by vertex id."""

    # Regrouping all edges for batches of at least this fraction keeps total work linear over a stream.
    large_batch_share = 0.1

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._edges = SortedRunStore(self._versions("edges"), "src", self.combine_edges)
        self._states = SortedRunStore(self._versions("states"), "id", self.combine)

    @abstractmethod
    def edges_of(self, batch: DataFrame) -> DataFrame:
        """Extract the edges to insert from a batch."""

    @abstractmethod
    def combine_edges(self, edges: DataFrame) -> DataFrame:
        """Reduce parallel edges to one row."""

    @abstractmethod
    def combine(self, changes: DataFrame) -> DataFrame:
        """Merge states and state deltas, in any order, into one row per `id`."""

    @abstractmethod
    def first_offers(
        self, new_edges: DataFrame, edges: Snapshot, states: Snapshot
    ) -> DataFrame:
        """Return the initial messages triggered by `new_edges`, which `edges` already includes."""

    @abstractmethod
    def react(self, messages: DataFrame, current_states: DataFrame) -> DataFrame:
        """Return the state changes caused by `messages`, with the value to propagate in `sends`."""

    @abstractmethod
    def send(self, out_edges: DataFrame) -> DataFrame:
        """Build messages from all out-edges of the sending vertices and their `sends` values."""

    @abstractmethod
    def settle(
        self, new_edges: DataFrame, edges: DataFrame, states: DataFrame | None
    ) -> DataFrame:
        """Run to convergence on all `edges` and return the changes relative to `states`, if any."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._states.versions.has(batch_id):
            inserted = self.combine_edges(
                self.edges_of(rebind_to_session(self.spark, batch))
            )
            new_edges, metrics = checkpoint_and_measure(inserted, n_edges=count("*"))
            self._take_in(new_edges, metrics["n_edges"], batch_id)

    def _take_in(self, new_edges: DataFrame, n_edges: int, batch_id: int) -> None:
        """Store a batch's combined and checkpointed edges, then the resulting state changes."""
        self._edges.append(new_edges, batch_id)
        edges = self._edges.read()
        states = self._states.read() if batch_id else None
        changes = None
        if states and n_edges < self.large_batch_share * edges.rows.count():
            with suppress(TooManyVerticesError):
                changes = self._apply_locally(new_edges, edges, states)
        if changes is None:
            changes = checkpoint(
                self.settle(new_edges, edges.rows, states and self.combine(states.rows))
            )
        self._states.append(changes, batch_id)

    def table(self) -> DataFrame:
        return self.combine(self._states.read().rows)

    def _apply_locally(
        self, new_edges: DataFrame, edges: Snapshot, states: Snapshot
    ) -> DataFrame | None:
        """Return the changes propagated from `new_edges`, or None if not converged in `MAX_LOCAL_STEPS`."""
        messages = self.first_offers(new_edges, edges, states)
        changes = states.rows.limit(0)
        for _ in range(MAX_LOCAL_STEPS):
            receivers = BroadcastVertices(self.combine(messages))
            current_states = self.combine(states.of(receivers).unionByName(changes))
            updates = checkpoint(self.react(receivers.rows, current_states))
            changes = changes.unionByName(updates.drop("sends"))
            senders = BroadcastVertices(updates.select("id", "sends").dropna())
            if not senders:
                return checkpoint(self.combine(changes))
            sender_values = broadcast(senders.rows.withColumnRenamed("id", "src"))
            messages = self.send(
                self.combine_edges(edges.of(senders)).join(sender_values, "src")
            )
        return None


class _RelaxationJob(FixpointJob):
    """Base job in which each vertex aggregates incoming values into `column` using `best`."""

    column: str
    best: Callable[[str], Column]

    @abstractmethod
    def start_states(self, new_edges: DataFrame, states: DataFrame | None) -> DataFrame:
        """Return `states` plus the initial states of vertices that have one before any message."""

    @abstractmethod
    def relax(self, adjacency: Adjacency, states: DataFrame) -> DataFrame:
        """Resume relaxation from `states` until no vertex is active."""

    def combine(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("id").agg(self.best(self.column).alias(self.column))

    def first_offers(
        self, new_edges: DataFrame, edges: Snapshot, states: Snapshot
    ) -> DataFrame:
        endpoints = BroadcastVertices(Graph.from_edges(new_edges).vertices)
        initial_states = self.start_states(
            new_edges, self.combine(states.of(endpoints))
        )
        sources = initial_states.select(
            col("id").alias("src"), col(self.column).alias("sends")
        )
        return initial_states.unionByName(
            self.send(new_edges.join(broadcast(sources), "src"))
        )

    def react(self, messages: DataFrame, current_states: DataFrame) -> DataFrame:
        improved = self.combine(messages.unionByName(current_states)).subtract(
            current_states
        )
        return improved.withColumn("sends", col(self.column))

    def settle(
        self, new_edges: DataFrame, edges: DataFrame, states: DataFrame | None
    ) -> DataFrame:
        # Only the source vertices of new edges have messages left to send.
        sources = new_edges.select(
            col("src").alias("id"), lit(True).alias("active")
        ).distinct()
        initial_states, metrics = checkpoint_and_measure(
            self.start_states(new_edges, states)
            .join(sources, "id", "left")
            .fillna({"active": False}),
            n_vertices=count("*"),
        )
        with adjacency_of(edges, **metrics) as adjacency:
            converged = self.relax(adjacency, initial_states).drop("active")
        return converged if states is None else converged.subtract(states)


class ShortestCostsJob(_RelaxationJob):
    """Maintains `id` and `cost` for every vertex reachable from `source` over weighted arcs."""

    column, best = "cost", staticmethod(F.min)

    def __init__(self, spark: SparkSession, folder: str, source: Any) -> None:
        super().__init__(spark, folder)
        self._source = source

    def edges_of(self, batch: DataFrame) -> DataFrame:
        return filter_weighted_arcs(batch.dropna(subset=["src", "dst"]))

    def combine_edges(self, edges: DataFrame) -> DataFrame:
        return edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))

    def send(self, out_edges: DataFrame) -> DataFrame:
        return out_edges.selectExpr("dst AS id", "sends + weight AS cost")

    def start_states(self, new_edges: DataFrame, states: DataFrame | None) -> DataFrame:
        if states is None:
            return with_zero_cost(Graph.from_edges(new_edges).id_table(self._source))
        return states

    def relax(self, adjacency: Adjacency, states: DataFrame) -> DataFrame:
        step = RelaxationStep(adjacency, cost_messages("cost"))
        return run_to_completion(relax_with_cycle_check(step, states, warm=True)).states


class MaxPropagationJob(_RelaxationJob):
    """Maintains the maximum upstream `value` per `id`. Endpoints not in `vertices` start at `default`."""

    column, best = "value", staticmethod(F.max)

    def __init__(self, vertices: DataFrame, folder: str, default: Any) -> None:
        super().__init__(vertices.sparkSession, folder)
        self._vertices = vertices
        self._default = default

    def edges_of(self, batch: DataFrame) -> DataFrame:
        return batch.select("src", "dst").dropna()

    def combine_edges(self, edges: DataFrame) -> DataFrame:
        return edges.distinct()

    def send(self, out_edges: DataFrame) -> DataFrame:
        return out_edges.selectExpr("dst AS id", "sends AS value")

    def start_states(self, new_edges: DataFrame, states: DataFrame | None) -> DataFrame:
        graph = Graph(self._vertices if states is None else states, new_edges)
        return graph.with_default_vertices(value=self._default).vertices.select(
            "id", "value"
        )

    def relax(self, adjacency: Adjacency, states: DataFrame) -> DataFrame:
        return run_to_completion(
            iterate_relaxation(keep_largest_value(adjacency), states, warm=True)
        ).states
