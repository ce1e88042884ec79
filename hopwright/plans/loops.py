"""Iteration helpers that run several steps per Spark job and checkpoint between jobs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from hopwright.plans.lineage import checkpoint

# Maximum iterations between checkpoints, which bounds recomputation after an executor is lost.
MAX_CHECKPOINT_INTERVAL = 12

StepFn = Callable[[DataFrame], DataFrame]


def split_iterations(iterations: int) -> list[int]:
    """Split `iterations` as evenly as possible into the fewest checkpoint intervals."""
    if iterations < 0:
        raise ValueError(f"The number of iterations cannot be {iterations}")
    n_intervals = math.ceil(iterations / MAX_CHECKPOINT_INTERVAL)
    return [(iterations + offset) // n_intervals for offset in range(n_intervals)]


def chain_steps(step: StepFn, states: DataFrame, iterations: int) -> DataFrame:
    """Chain `iterations` steps into one query plan. `step` must reference its input only once."""
    for _ in range(iterations):
        states = step(states)
    return states


def iterate(step: StepFn, states: DataFrame, iterations: int) -> DataFrame:
    """Run a fixed number of iterations, checkpointing after each interval."""
    for interval in split_iterations(iterations):
        states = checkpoint(chain_steps(step, states, interval))
    return states
