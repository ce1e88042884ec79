"""The iterative relaxation loop used by shortest paths, maximum propagation and components.

In each iteration, vertices whose state just changed send a message along their out-edges, and every
vertex keeps the best of its current state and its incoming messages. This is a single aggregation
with a map-side combine, so even a vertex that receives a third of all messages causes no skew.

A state table has the key columns, the value columns and `active`. Unreached vertices have no row.
Once most rows of a large table are inactive, the table is cached as a base, and only the delta (the
rows that change afterwards) is shuffled and checkpointed.
"""

from __future__ import annotations

import operator
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from hopwright.plans.adjacency import Adjacency
from hopwright.plans.lineage import cached_by_key, checkpoint_and_measure
from hopwright.plans.loops import StepFn, chain_steps

# Iterations between checkpoints. The last interval runs past convergence, which matters less in a long run.
SHORT_STRIDE = 5
LONG_CHECKPOINT_INTERVAL = 10

# Caching a base table costs a shuffle, so require this many rows with at most this fraction active.
MIN_ROWS_TO_SET_ASIDE = 250_000
MAX_ACTIVE_SHARE_TO_SET_ASIDE = 0.03


class RelaxationStep:
    """A single iteration, as a callable that maps one state table to the next.

    Args:
        adjacency: the edges to send messages along.
        messages: the message for each value column, as an expression over the sender's row and
            `edge`. Columns are aggregated independently, and null messages are ignored.
        largest: keep the largest value instead of the smallest.
        by: additional key columns, to allow multiple state rows per vertex.
        only_if: a filter on both message rows and existing state rows, for which `edge` is null.
    """

    def __init__(
        self,
        adjacency: Adjacency,
        messages: Mapping[str, Column],
        largest: bool = False,
        by: Sequence[str] = (),
        only_if: Column | None = None,
    ) -> None:
        self.adjacency = adjacency
        self.keys = [*adjacency.layers, *by, "id"]
        self._names = list(messages)
        self._only_if = only_if
        self._receiver = [*self.keys[:-1], expr("coalesce(edge.dst, id) AS id")]
        agg_fn, self._better_of = (F.max, "greatest") if largest else (F.min, "least")

        is_state_row = isnull("edge")
        value_aggs = []
        changed_flags = []
        for name, message in messages.items():
            current_value = when(is_state_row, col(name))
            best_value = agg_fn(current_value.otherwise(message))
            value_aggs.append(best_value.alias(name))
            changed_flags.append(~best_value.eqNullSafe(agg_fn(current_value)))
        self._aggregates = [
            *value_aggs,
            reduce(operator.or_, changed_flags).alias("active"),
        ]

    def __call__(self, states: DataFrame) -> DataFrame:
        rows = self.adjacency.follow_active(states)
        if self._only_if is not None:
            rows = rows.filter(self._only_if)
        return rows.groupBy(*self._receiver).agg(*self._aggregates)

    def improving_on(self, base: DataFrame) -> StepFn:
        """Return an incremental version of this step that keeps only the rows that improve on `base`."""
        base = base.selectExpr(
            *self.keys, *(f"{n} AS resting_{n}" for n in self._names)
        )
        best_exprs = {
            name: f"{self._better_of}({name}, resting_{name})" for name in self._names
        }
        is_improved = " OR ".join(
            f"NOT {value} <=> resting_{name}" for name, value in best_exprs.items()
        )
        columns = [
            *self.keys,
            *(f"{value} AS {name}" for name, value in best_exprs.items()),
            "active",
        ]

        def step(delta: DataFrame) -> DataFrame:
            joined = self(delta).join(base.hint("merge"), self.keys, "left")
            return joined.filter(is_improved).selectExpr(*columns)

        return step


@dataclass(frozen=True)
class RelaxationProgress:
    """The full state table, whose plan reads only checkpoints, and the loop's progress so far.

    `dying_out` is true if the last checkpoint interval at least halved the number of active rows.
    This can happen only a logarithmic number of times in a row.
    """

    states: DataFrame
    iterations: int
    n_active: int
    dying_out: bool


def mark_active(seeds: DataFrame) -> DataFrame:
    """Return `seeds` as a state table with every row marked active."""
    return seeds.withColumn("active", lit(True))


def iterate_relaxation(
    relaxation: RelaxationStep,
    states: DataFrame,
    max_iterations: int | None = None,
    warm: bool = False,
) -> Iterator[RelaxationProgress]:
    """Iterate until no row is active or `max_iterations` is reached, yielding at each checkpoint.

    With `warm`, `states` is a previous result and may be cached as the base before the first iteration.
    """
    step = relaxation
    delta = relaxation.adjacency.adopt(states)
    base = None
    iterations = 0
    n_active = 0
    interval = 0 if warm else SHORT_STRIDE
    with ExitStack() as cache_stack:
        while True:
            if max_iterations is not None:
                interval = min(interval, max_iterations - iterations)
            delta, metrics = checkpoint_and_measure(
                chain_steps(step, delta, interval),
                n_rows=count("*"),
                n_active=count_if("active"),
            )
            iterations += interval
            states = (
                delta if base is None else _upsert_states(base, delta, relaxation.keys)
            )
            is_converging, n_active = (
                2 * metrics["n_active"] <= n_active,
                metrics["n_active"],
            )
            finished = n_active == 0 or iterations == max_iterations
            if interval or finished:
                yield RelaxationProgress(
                    relaxation.adjacency.hand_back(states),
                    iterations,
                    n_active,
                    is_converging,
                )
            if finished:
                return

            interval = (
                SHORT_STRIDE
                if is_converging or iterations < 2 * LONG_CHECKPOINT_INTERVAL
                else LONG_CHECKPOINT_INTERVAL
            )
            if _is_mostly_inactive(**metrics):
                cache_stack.close()
                base = cache_stack.enter_context(
                    cached_by_key(states.drop("active"), relaxation.keys)
                )
                step, delta = relaxation.improving_on(base), delta.filter("active")


def run_to_completion(
    progress_updates: Iterable[RelaxationProgress],
) -> RelaxationProgress:
    """Consume all progress updates and return the last one."""
    return deque(progress_updates, maxlen=1).pop()


def relax(
    relaxation: RelaxationStep, seeds: DataFrame, max_iterations: int | None = None
) -> DataFrame:
    """Run the relaxation from `seeds` to completion and return the key and value columns."""
    return run_to_completion(
        iterate_relaxation(relaxation, mark_active(seeds), max_iterations)
    ).states.drop("active")


def _is_mostly_inactive(n_rows: int, n_active: int) -> bool:
    return (
        n_rows >= MIN_ROWS_TO_SET_ASIDE
        and n_active <= MAX_ACTIVE_SHARE_TO_SET_ASIDE * n_rows
    )


def _upsert_states(base: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    unchanged = base.join(delta, list(keys), "anti").withColumn("active", lit(False))
    return delta.unionByName(unchanged)
