"""Tuning PageRank: how fast each reset probability converges and how far it moves the ranks."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hopwright.functions.scores import ranking_order, euclidean_distance
from hopwright.graph import Graph
from hopwright.operators.pagerank import (
    ITERATIONS,
    RANK_COLUMN,
    RESET_PROB,
    MultiResetRanks,
    iterate_ranks,
    compute_indexed_ranks,
    rescale_ranks,
    init_ranks,
)
from hopwright.plans.blocks import link_matrix, select_vectors
from hopwright.plans.ordering import top_k_per_group

# Sweep defaults: the reset probabilities, the iterations added per budget, the maximum number of
# budgets, and the convergence tolerance.
RESET_PROBS = (0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05, 0.01)
BUDGET_STEP = 5
MAX_BUDGETS = 15
EPSILON = 0.1

SWEEP_LOG_SCHEMA = (
    "reset_prob DOUBLE, iter INT, max_iter INT, elapsed_ms BIGINT,"
    " delta_iter DOUBLE, delta_reset DOUBLE, converged BOOLEAN"
)


def l2_distance(
    left: DataFrame, right: DataFrame, score: str = "pagerank"
) -> DataFrame:
    """Return one row with the Euclidean `distance` between two score tables joined on `id`.

    Missing scores are treated as 0.
    """
    joined = left.select("id", col(score).alias("left")).join(
        right.select("id", col(score).alias("right")), "id", "full"
    )
    return joined.agg(euclidean_distance("left", "right").alias("distance"))


def sweep(
    graph: Graph,
    reset_probs: Sequence[float] = RESET_PROBS,
    step: int = BUDGET_STEP,
    max_budgets: int = MAX_BUDGETS,
    epsilon: float = EPSILON,
    on_ranks: Callable[[float, int, DataFrame], None] | None = None,
) -> DataFrame:
    """Trace the convergence of each reset probability, one row per probability and budget.

    All probabilities share one run that is never restarted, and each leaves it once it has
    converged. `on_ranks` is told each row's probability, iterations and unscaled ranks by vertex
    number.

    Returns:
        `reset_prob`; `iter`, the budget's index; `max_iter`, its iterations; `elapsed_ms` since
        the run began; `delta_iter`, the distance to the previous budget's ranks (to zeros at
        first); `converged`, whether that is below `epsilon`; and `delta_reset`, which on converged
        rows is the distance to the next larger probability that converged (to zeros if none).
    """
    sorted_probs = sorted(map(float, set(reset_probs)), reverse=True)
    prob_by_column = {f"rank_{index}": p for index, p in enumerate(sorted_probs)}
    n_vertices = graph.numbering.n_vertices
    history, converged, final_ranks = [], {}, []

    with link_matrix(graph.links, n_vertices, len(prob_by_column)) as matrix:
        runs = MultiResetRanks(matrix, prob_by_column)
        start_time = time.monotonic()
        for budget in range(max_budgets):
            active_columns = [name for name in prob_by_column if name not in converged]
            if not active_columns:
                break
            prev_ranks, ranks = select_vectors(
                runs.ranks, active_columns, "_before"
            ), runs.advance(step)
            paired_ranks = matrix.unpack(
                [*active_columns, *(f"{name}_before" for name in active_columns)],
                ranks,
                prev_ranks,
            )
            moments_row = paired_ranks.agg(
                *(
                    _distance_moments(name, f"{name}_before" if budget else "0D")
                    for name in active_columns
                )
            ).first()
            iterations, elapsed_ms = step * (budget + 1), int(
                1000 * (time.monotonic() - start_time)
            )
            for name, moments in zip(active_columns, moments_row):
                delta = _rescaled_distance(moments, n_vertices)
                history.append(
                    (prob_by_column[name], budget, iterations, elapsed_ms, delta)
                )
                if delta < epsilon:
                    converged[name] = col(name) * (n_vertices / (moments.total or 1))
                    final_ranks.append(select_vectors(ranks, [name]))
                    runs.stop(name)
                if on_ranks:
                    snapshot = matrix.unpack([name], select_vectors(ranks, [name]))
                    on_ranks(
                        prob_by_column[name],
                        iterations,
                        snapshot.toDF("id", RANK_COLUMN),
                    )

    reset_deltas = {}
    if converged:
        vectors = {
            p: converged[name]
            for name, p in prob_by_column.items()
            if name in converged
        }
        reset_deltas = _consecutive_distances(
            matrix.unpack(list(converged), *final_ranks), vectors
        )
    log = [
        (p, *rest, delta, reset_deltas[p] if delta < epsilon else 0.0, delta < epsilon)
        for p, *rest, delta in sorted(history, key=lambda entry: -entry[0])
    ]
    return graph.spark.createDataFrame(log, SWEEP_LOG_SCHEMA)


def timed_sweep(
    graph: Graph,
    reset_probs: Sequence[float] = RESET_PROBS,
    step: int = BUDGET_STEP,
    max_budgets: int = MAX_BUDGETS,
    epsilon: float = EPSILON,
    time_budget_ms: int | None = None,
) -> DataFrame:
    """Return the same rows as `sweep`, with `elapsed_ms` timing a standalone run of each setting.

    Each probability runs separately, so this is slower than `sweep`. Only the iterations are
    timed, not loading the graph or computing distances. If `time_budget_ms` is set, a probability
    stops after the first row that exceeds it.
    """
    n_vertices, log = graph.numbering.n_vertices, []
    other_col = f"{RANK_COLUMN}_other"
    with link_matrix(graph.links, n_vertices) as matrix:

        def pair_ranks(ranks: DataFrame, other_ranks: DataFrame) -> DataFrame:
            return matrix.unpack(
                [RANK_COLUMN, other_col],
                ranks,
                select_vectors(other_ranks, [RANK_COLUMN], "_other"),
            )

        initial_ranks = matrix.constant({RANK_COLUMN: 1.0})
        baseline, baseline_scale = initial_ranks, 0.0
        # Warm the edge cache so that loading it is not included in the first probability's timing.
        matrix.spread(initial_ranks, 1)
        for p in sorted(map(float, set(reset_probs)), reverse=True):
            ranks, elapsed_seconds = initial_ranks, 0.0
            for budget in range(max_budgets):
                start_time, prev_ranks = time.monotonic(), ranks
                ranks = iterate_ranks(matrix, ranks, p, step)
                elapsed_seconds += time.monotonic() - start_time
                moments_expr = _distance_moments(
                    RANK_COLUMN, other_col if budget else "0D"
                )
                moments = pair_ranks(ranks, prev_ranks).agg(moments_expr).first()[0]
                delta = _rescaled_distance(moments, n_vertices)
                elapsed_ms = math.ceil(1000 * elapsed_seconds)
                row = (p, budget, step * (budget + 1), elapsed_ms, delta)
                if delta < epsilon:
                    scale = n_vertices / (moments.total or 1)
                    reset_delta = euclidean_distance(
                        col(RANK_COLUMN) * scale, col(other_col) * baseline_scale
                    )
                    log.append(
                        (
                            *row,
                            pair_ranks(ranks, baseline).agg(reset_delta).first()[0],
                            True,
                        )
                    )
                    baseline, baseline_scale = ranks, scale
                    break
                log.append((*row, 0.0, False))
                if time_budget_ms is not None and elapsed_ms > time_budget_ms:
                    break
    return graph.spark.createDataFrame(log, SWEEP_LOG_SCHEMA)


def sweep_and_rank(
    graph: Graph, reset_prob: float = RESET_PROB, iterations: int = ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Return the default `sweep` log and the `pagerank` result, reusing the sweep's iterations."""
    n_completed, ranks = 0, init_ranks(graph.numbering.ids, [RANK_COLUMN])

    def capture_snapshot(p: float, n_iterations: int, snapshot: DataFrame) -> None:
        nonlocal n_completed, ranks
        if p == reset_prob and n_iterations <= iterations:
            n_completed, ranks = n_iterations, snapshot

    log = sweep(graph, on_ranks=capture_snapshot)
    if n_completed < iterations:
        with link_matrix(graph.links, graph.numbering.n_vertices) as matrix:
            ranks = iterate_ranks(
                matrix, matrix.pack(ranks), reset_prob, iterations - n_completed
            )
        ranks = matrix.unpack([RANK_COLUMN], ranks)
    return log, graph.numbering.restore(rescale_ranks(ranks))


def recommend_settings(log: DataFrame, time_budget_ms: int | None = None) -> DataFrame:
    """Summarize a sweep log per probability and mark one row as `recommended`.

    A lower probability gives links more weight but converges more slowly. `shift` is a
    probability's cumulative rank change and `effort` its elapsed time, both min-max normalized.
    The recommendation is the knee of that curve: the converged probability that maximizes
    `shift - effort`.

    Only settings reached within the time budget qualify. Each probability is represented by its
    last qualifying row, or by its first row if none qualifies. If no qualifying row has converged,
    the one closest to convergence is recommended; if no row is `in_time`, the fastest is. The log
    is small, so unpartitioned windows are safe.
    """
    sweep_window = Window.orderBy(desc("reset_prob"))
    global_window = Window.partitionBy()
    elapsed = col("elapsed_ms")
    in_time = col("in_time")
    has_baseline = count_if("converged").over(sweep_window) > 1
    log = log.withColumn("in_time", coalesce(elapsed <= lit(time_budget_ms), lit(True)))

    def min_max_scale(value: Column) -> Column:
        value = when(col("converged"), value)
        min_value = F.min(value).over(global_window)
        max_value = F.max(value).over(global_window)
        return when(
            col("converged"),
            zeroifnull(try_divide(value - min_value, max_value - min_value)),
        )

    knee_score = when(in_time, col("shift") - col("effort"))
    fallback_key = when(
        in_time, when(knee_score.isNull(), col("delta_iter"))
    ).otherwise(elapsed)
    ranking_window = Window.orderBy(
        knee_score.desc_nulls_last(), ~in_time, fallback_key, "reset_prob"
    )
    latest_in_time_order = [when(in_time, col("iter")).desc_nulls_last(), "iter"]
    return (
        top_k_per_group(log, ["reset_prob"], latest_in_time_order, 1)
        .withColumn("moved", when(has_baseline, col("delta_reset")).otherwise(0.0))
        .withColumn("moved", F.sum("moved").over(sweep_window))
        .withColumns(
            {"shift": min_max_scale(col("moved")), "effort": min_max_scale(elapsed)}
        )
        .withColumn("recommended", row_number().over(ranking_window) == 1)
        .drop("iter", "position", "moved")
        .orderBy(desc("reset_prob"))
    )


def top_k_stability(
    graph: Graph,
    reset_probs: Sequence[float] = RESET_PROBS,
    baseline: float = RESET_PROB,
    k: int = 20,
) -> DataFrame:
    """Compare the ranks of each `reset_prob` with those of the `baseline` probability.

    Returns:
        `reset_prob`; `n_shared`, the number of vertices in both top-`k` lists; and `distance`, the
        Euclidean distance between the full rank vectors.
    """
    prob_by_column = {
        f"rank_{index}": p for index, p in enumerate(sorted({*reset_probs, baseline}))
    }
    rank_structs = [
        struct(lit(p).alias("reset_prob"), col(name).alias("rank"))
        for name, p in prob_by_column.items()
    ]
    base_rank = col(next(name for name, p in prob_by_column.items() if p == baseline))
    ranks = compute_indexed_ranks(graph, prob_by_column).select(
        "id", base_rank.alias("base_rank"), inline(array(*rank_structs))
    )
    top_ranks = top_k_per_group(ranks, ["reset_prob"], ranking_order("rank"), k)
    in_baseline_top_k = bool_or(col("reset_prob") == baseline).over(
        Window.partitionBy("id")
    )
    overlap_flags = top_ranks.select("reset_prob", in_baseline_top_k.alias("shared"))
    requested_probs = graph.spark.range(1).select(
        explode(lit(list(reset_probs))).alias("reset_prob")
    )
    return (
        requested_probs.unionByName(ranks, allowMissingColumns=True)
        .unionByName(overlap_flags, allowMissingColumns=True)
        .filter(col("reset_prob").isin(*reset_probs))
        .groupBy("reset_prob")
        .agg(
            count_if("shared").cast("int").alias("n_shared"),
            euclidean_distance("rank", "base_rank").alias("distance"),
        )
    )


def _distance_moments(rank: str, prev_rank: str) -> Column:
    """Aggregate, in a single pass, the sums needed for the distance between rescaled vectors."""
    diff = f"({rank} - {prev_rank})"
    return expr(f"""struct(
            sum({rank}) AS total,
            sum({prev_rank}) AS total_before,
            sum({diff}) AS change,
            sum({diff} * {diff}) AS change_squared,
            sum({diff} * {prev_rank}) AS mixed,
            sum({prev_rank} * {prev_rank}) AS before_squared
        )""")


def _rescaled_distance(moments: Row, n_vertices: int) -> float:
    """Return the L2 norm of `a * rank - b * prev_rank`, where `a` and `b` scale each to mean 1.

    It is expanded as `a * change + (a - b) * prev_rank`. Both terms are small near convergence,
    which avoids catastrophic cancellation.
    """
    if n_vertices == 0:
        return 0.0
    scale = n_vertices / moments.total
    scale_diff = (
        -scale * moments.change / moments.total_before if moments.total_before else 0.0
    )
    squared_norm = (
        scale**2 * moments.change_squared
        + 2 * scale * scale_diff * moments.mixed
        + scale_diff**2 * moments.before_squared
    )
    return math.sqrt(max(squared_norm, 0.0))


def _consecutive_distances(
    ranks: DataFrame, vectors: Mapping[float, Column]
) -> dict[float, float]:
    """Return each vector's distance to the previous one (the zero vector for the first)."""
    distances = map(euclidean_distance, vectors.values(), [lit(0.0), *vectors.values()])
    return dict(zip(vectors, ranks.agg(*distances).first()))
