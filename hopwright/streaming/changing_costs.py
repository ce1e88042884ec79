"""Incremental shortest-path costs under arc insertions, deletions and weight updates.

A small batch first invalidates the costs that may depend on an arc that it deletes or whose weight
it increases. The affected vertices then take the lowest cost from their remaining incoming arcs.
After that, costs only decrease, as in the insert-only case.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from hopwright.graph import Graph
from hopwright.operators.block_relaxation import UNBOUNDED, least_sums, suits_blocks
from hopwright.operators.costs import FIRST_CYCLE_CHECK_ITERATION, with_zero_cost
from hopwright.operators.link_changes import ADD, is_valid_event
from hopwright.operators.negative_cycles import find_unbounded_ids, filter_weighted_arcs
from hopwright.operators.relaxation import (
    RelaxationStep,
    RelaxationProgress,
    mark_active,
    run_to_completion,
    iterate_relaxation,
)
from hopwright.plans.adjacency import adjacency_of
from hopwright.plans.lineage import checkpoint, checkpoint_and_measure, checkpoint_edges
from hopwright.plans.settings import rebind_to_session
from hopwright.plans.skew import LookupTable
from hopwright.sources.runs import (
    BroadcastVertices,
    SortedRunStore,
    Snapshot,
    TooManyVerticesError,
)
from hopwright.streaming.fixpoints import MAX_LOCAL_STEPS, FixpointJob


class DynamicShortestCostsJob(FixpointJob):
    """Maintains `id` and `cost` for every vertex reachable from `source`, given arc change events.

    The latest valid event per `(src, dst)` wins, regardless of arrival order: `add` upserts a single
    arc with the event's integer weight, and `remove` deletes the pair's arcs. Invalid events are
    quarantined. The cost is null where a negative cycle makes it unbounded.
    """

    # Lower threshold, because one deletion can affect far more vertices than one insertion.
    large_batch_share = 0.01

    def __init__(self, arcs: DataFrame, folder: str, source: Any) -> None:
        super().__init__(arcs.sparkSession, folder)
        self._start_arcs = arcs.groupBy("src", "dst").agg(
            F.min("weight").alias("weight")
        )
        self._start = with_zero_cost(Graph.from_edges(arcs).id_table(source))
        self._edges_by_target = SortedRunStore(
            self._versions("edges_by_target"), "dst", self.combine_edges
        )

    def process(self, batch: DataFrame, number: int) -> None:
        self._rejects.write(batch.filter(~is_valid_event()), number)
        if self._states.versions.has(number):
            return
        weight = when(col("op") == ADD, col("weight")).alias("weight")
        valid_events = rebind_to_session(self.spark, batch).filter(is_valid_event())
        updates = self.combine_edges(
            valid_events.select("src", "dst", "event_ts", "event_id", weight)
        )
        if number == 0:
            updates = _apply_arc_updates(self._start_arcs, checkpoint(updates))
        updates, metrics = checkpoint_and_measure(updates, n_edges=count("*"))
        self._edges_by_target.append(updates, number)
        self._take_in(updates, metrics["n_edges"], number)

    def table(self) -> DataFrame:
        reachable = super().table().filter(isnotnull("cost"))
        return reachable.select("id", nullif("cost", lit(UNBOUNDED)).alias("cost"))

    def edges_of(self, batch: DataFrame) -> DataFrame:
        return batch

    def combine_edges(self, edges: DataFrame) -> DataFrame:
        latest = F.max(struct("event_ts", "event_id", "weight")).alias("latest")
        return edges.groupBy("src", "dst").agg(latest).select("src", "dst", "latest.*")

    def combine(self, changes: DataFrame) -> DataFrame:
        """Keep the latest `revision` per vertex. Messages are unversioned; the lowest cost wins."""
        sort_key = struct(-col("revision"), isnull("cost"), "cost")
        return changes.groupBy("id").agg(
            min_by("cost", sort_key).alias("cost"),
            F.max("revision").alias("revision"),
            bool_or("withdraws").alias("withdraws"),
        )

    def first_offers(
        self, new_edges: DataFrame, edges: Snapshot, states: Snapshot
    ) -> DataFrame:
        sources = BroadcastVertices(new_edges.select(col("src").alias("id")).distinct())
        updated_edges = self.combine_edges(edges.of(sources)).join(
            new_edges, ["src", "dst"], "semi"
        )
        previous_edges = self._edges.read(self._states.versions.count())
        invalidated_arcs = (
            self._arcs_of(previous_edges, sources)
            .join(
                updated_edges.selectExpr("src", "dst", "weight AS new_weight"),
                ["src", "dst"],
            )
            .filter("new_weight IS NULL OR new_weight > weight")
        )
        affected = self._resting_on(invalidated_arcs, previous_edges, states)
        incoming_arcs = self._arcs_of(self._edges_by_target.read(), affected)
        arcs_from_unaffected = (
            self._with_costs(
                filter_weighted_arcs(updated_edges).unionByName(incoming_arcs), states
            )
            .join(broadcast(affected.rows.toDF("src")), "src", "anti")
            .withColumnRenamed("src_cost", "sends")
        )
        invalidated_costs = affected.rows.withColumn("cost", lit(None).cast("long"))
        messages = self.send(arcs_from_unaffected).unionByName(
            _to_cost_messages(self._start)
        )
        return messages.unionByName(
            _to_cost_messages(invalidated_costs, withdraws=True)
        )

    def react(self, messages: DataFrame, current_states: DataFrame) -> DataFrame:
        cost = col("cost")
        previous_cost = col("earlier")
        is_lower = ~least(cost, previous_cost).eqNullSafe(previous_cost)
        changes = _revise_states(
            messages, current_states, "left", col("withdraws") | is_lower
        )
        return changes.withColumn("sends", cost)

    def send(self, out_edges: DataFrame) -> DataFrame:
        cost = _add_arc_weight(col("sends"), col("weight")).alias("cost")
        return _to_cost_messages(
            out_edges.select(col("dst").alias("id"), cost).dropna()
        )

    def settle(
        self, new_edges: DataFrame, edges: DataFrame, states: DataFrame | None
    ) -> DataFrame:
        is_event = isnotnull("event_ts")
        updates = checkpoint(self.combine_edges(edges.filter(is_event)))
        arcs = filter_weighted_arcs(
            _apply_arc_updates(edges.filter(~is_event), updates)
        )
        if suits_blocks(arcs) and dict(self._start.dtypes)["id"] == "bigint":
            cycle_detector = _NegativeCycleDetector(edges, self.combine_edges)
            run = least_sums(
                arcs.dropna(),
                self._start,
                n_arcs=edges.count(),
                only_circling=cycle_detector,
            )
            converged = _to_cost_messages(run_to_completion(run).states)
        else:
            converged = _to_cost_messages(self._settle_rows(arcs))
        if states is None:
            return converged
        return _revise_states(
            converged, states, "full", ~col("cost").eqNullSafe(col("earlier"))
        )

    def _settle_rows(self, arcs: DataFrame) -> DataFrame:
        """Compute costs with row-based relaxation, which supports any id and weight type."""
        costs = mark_active(self._start)
        max_iterations = FIRST_CYCLE_CHECK_ITERATION
        with adjacency_of(checkpoint_edges(arcs)) as adjacency:
            step = RelaxationStep(
                adjacency, {"cost": _add_arc_weight(col("cost"), col("edge.weight"))}
            )
            while (
                progress := run_to_completion(
                    iterate_relaxation(step, costs, max_iterations)
                )
            ).n_active:
                unbounded_ids = find_unbounded_ids(adjacency, progress.states)
                unbounded_states = mark_active(
                    unbounded_ids.withColumn("cost", lit(UNBOUNDED))
                )
                costs = progress.states.join(unbounded_ids, "id", "anti").unionByName(
                    unbounded_states
                )
                max_iterations *= 2
        return progress.states.drop("active")

    def _resting_on(
        self, arcs: DataFrame, edges: Snapshot, states: Snapshot
    ) -> BroadcastVertices:
        """Find the vertices whose cost may depend on `arcs`, directly or transitively via `edges`."""
        is_tight = _add_arc_weight(col("src_cost"), col("weight")) == col("dst_cost")
        is_dependency = isnotnull("src_cost") & (
            is_tight | (col("dst_cost") == UNBOUNDED)
        )
        visited = self._start.select("id").limit(0)
        for _ in range(MAX_LOCAL_STEPS):
            dependents = (
                self._with_costs(arcs, states)
                .filter(is_dependency)
                .selectExpr("dst AS id")
            )
            frontier = BroadcastVertices(dependents.subtract(visited))
            if not frontier:
                return BroadcastVertices(visited.union(frontier.rows))
            visited = visited.union(frontier.rows)
            arcs = self._arcs_of(edges, frontier)
        raise TooManyVerticesError(f"A removal reaches beyond {MAX_LOCAL_STEPS} arcs")

    def _arcs_of(self, edges: Snapshot, vertices: BroadcastVertices) -> DataFrame:
        return filter_weighted_arcs(self.combine_edges(edges.of(vertices)))

    def _with_costs(self, arcs: DataFrame, states: Snapshot) -> DataFrame:
        """Add `src_cost` and `dst_cost`."""
        arcs = checkpoint(arcs)
        costs = self.combine(
            states.of(BroadcastVertices(Graph.from_edges(arcs).vertices))
        )
        for endpoint in ("src", "dst"):
            endpoint_costs = broadcast(
                costs.selectExpr(f"id AS {endpoint}", f"cost AS {endpoint}_cost")
            )
            arcs = arcs.join(endpoint_costs, endpoint, "left")
        return arcs


class _NegativeCycleDetector:
    """Is shown each checkpoint of a run, and tells when only negative cycles keep it going.

    A cost falls because another fell one iteration earlier. So it is enough to search among the
    vertices whose cost fell lately, over a span that grows from search to search.
    """

    def __init__(
        self, edges: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._edges, self._combine = edges, combine
        self._next_search = FIRST_CYCLE_CHECK_ITERATION
        self._latest: DataFrame | None = None
        self._searched: DataFrame | None = None

    def __call__(self, progress: RelaxationProgress) -> bool:
        previous_states, self._latest = self._latest, progress.states
        if progress.dying_out or progress.iterations < self._next_search:
            return False
        decreasing = _find_decreased_costs(previous_states, progress.states)
        candidates = (
            decreasing
            if self._searched is None
            else _find_decreased_costs(self._searched, progress.states)
        )
        self._searched, self._next_search = progress.states, 1.25 * progress.iterations
        subgraph_edges = self._combine(
            candidates.attach_to_ends(self._edges, how="semi")
        )
        with adjacency_of(
            checkpoint_edges(filter_weighted_arcs(subgraph_edges))
        ) as adjacency:
            unbounded_ids = find_unbounded_ids(adjacency, candidates.table)
        return decreasing.table.join(unbounded_ids, "id", "anti").isEmpty()


def _find_decreased_costs(before: DataFrame, costs: DataFrame) -> LookupTable:
    return LookupTable(costs.join(before, ["id", "cost"], "anti").select("id"))


def _apply_arc_updates(initial_arcs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `initial_arcs` on `(src, dst)`."""
    unchanged_arcs = initial_arcs.join(updates, ["src", "dst"], "anti")
    return updates.unionByName(unchanged_arcs, allowMissingColumns=True)


def _add_arc_weight(cost: Column, weight: Column) -> Column:
    return when(
        weight.isNotNull(), when(cost == UNBOUNDED, cost).otherwise(cost + weight)
    )


def _to_cost_messages(costs: DataFrame, withdraws: bool = False) -> DataFrame:
    return costs.withColumns({"revision": lit(0), "withdraws": lit(withdraws)})


def _revise_states(
    messages: DataFrame, states: DataFrame, how: str, should_update: Column
) -> DataFrame:
    """Return the next revision of the states matching `should_update` (`earlier` is the old cost)."""
    existing = states.selectExpr("id", "cost AS earlier", "revision + 1 AS next")
    updated = messages.join(existing, "id", how).filter(should_update)
    return updated.selectExpr(
        "id", "cost", "coalesce(next, 0) AS revision", "false AS withdraws"
    )
