"""Tests for the correctness and shuffle volume of iterative block matrix multiplication."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from hopwright.learning.embeddings import embed_vertices
from hopwright.operators import link_changes, pagerank, sweep
from hopwright.plans import blocks
from hopwright.plans.blocks import link_matrix
from hopwright.streaming.ranks import IncrementalPageRankJob
from tests.build import make_graph, random_edges, table
from tests.compare import assert_rows_equal, collect_by_key
from tests.usage import shuffled

N_VERTICES = 600
EDGES = random_edges(5, N_VERTICES, 1500)

# Allows for partitioning the links, but not for shuffling a row per vertex in each of 20 iterations.
SMALL_ROW_LIMIT = 4 * len(EDGES)


@pytest.fixture(scope="module")
def graph(spark):
    graph = make_graph(spark, EDGES, isolated=range(N_VERTICES))
    assert graph.links.count() < graph.ties.count()
    return graph


@pytest.mark.parametrize("n_vertices", [3, 50])
def test_block_product_matches_dense_product_with_hubs_and_empty_blocks(
    spark, monkeypatch, n_vertices
):
    monkeypatch.setattr(blocks, "MIN_BLOCK_SIZE", 1)
    edge_counts = Counter(
        edge[:2] for edge in random_edges(1, n_vertices - 1, n_vertices)
    )
    edge_counts.update(
        [(0, n) for n in range(n_vertices - 1)] + [(n, 1) for n in range(n_vertices)]
    )
    edge_counts[1, 0] += 70_000
    dense = np.zeros((n_vertices, n_vertices))
    for pair, count in edge_counts.items():
        dense[pair] = count
    expected = initial = np.arange(n_vertices) % 2 * 1.0
    for _ in range(3):
        expected = initial + 0.5 * (expected / dense.sum(axis=1)) @ dense

    rows = [(*pair, count) for pair, count in edge_counts.items()]
    with link_matrix(
        table(spark, "src LONG, dst LONG, copies LONG", rows), n_vertices
    ) as matrix:
        odd_indicator = matrix.pack(
            spark.range(1, n_vertices, 2).withColumn("x", lit(1))
        )
        product = matrix.spread(odd_indicator, 3, 0.5, odd_indicator)
    assert_rows_equal(matrix.unpack(["x"], product), enumerate(expected.tolist()))


def test_doubles_are_shuffled_losslessly_in_under_eight_bytes_each(spark):
    n_vertices, iterations = 20_000, 3
    ring_df = spark.range(n_vertices).selectExpr(
        "id AS src", f"(id + 1) % {n_vertices} AS dst", "1L AS copies"
    )
    values = [
        0.0,
        -1e300,
        5e-324,
        *np.random.default_rng(0).random(n_vertices - 3).tolist(),
    ]
    with link_matrix(ring_df, n_vertices) as matrix:
        initial = matrix.pack(table(spark, "id LONG, x DOUBLE", enumerate(values)))
        shifted = matrix.spread(initial, 1)
        with shuffled(spark) as metrics:
            shifted = matrix.spread(shifted, iterations)
    assert metrics.bytes < 7.25 * n_vertices * iterations
    assert collect_by_key(matrix.unpack(["x"], shifted)) == dict(
        enumerate(np.roll(values, 1 + iterations))
    )


def test_embedding_iterations_avoid_per_vertex_shuffle(spark, graph):
    with shuffled(spark) as short_run:
        embed_vertices(graph, dimensions=4, iterations=1)
    with shuffled(spark) as long_run:
        embed_vertices(graph, dimensions=4, iterations=5)
    assert 0 < long_run.rows - short_run.rows < N_VERTICES


def test_shuffle_bytes_per_iteration_do_not_scale_with_reset_prob_count(spark, graph):
    def measure_two_iteration_bytes(reset_probs):
        reset_prob_by_column = {
            f"rank_{index}": p for index, p in enumerate(reset_probs)
        }
        with shuffled(spark) as short_run:
            pagerank.compute_indexed_ranks(graph, reset_prob_by_column, 3)
        with shuffled(spark) as long_run:
            pagerank.compute_indexed_ranks(graph, reset_prob_by_column, 5)
        return long_run.bytes - short_run.bytes

    assert measure_two_iteration_bytes(
        sweep.RESET_PROBS
    ) < 1.5 * measure_two_iteration_bytes([0.5, 0.1])


def test_batched_reset_probs_match_separate_runs(graph):
    reset_prob_by_column = {"low": 0.01, "high": 0.7, "always": 1.0}
    batched_df = pagerank.compute_indexed_ranks(graph, reset_prob_by_column, 4)
    for column, p in reset_prob_by_column.items():
        (expected_df,) = pagerank.pagerank_snapshots(graph, p, [4])
        assert_rows_equal(batched_df.select("id", column), expected_df.collect())


def test_incremental_pagerank_converges_without_per_vertex_shuffle_each_iteration(
    spark, graph, tmp_path
):
    job = IncrementalPageRankJob(graph.vertices, str(tmp_path), tolerance=0.01)
    with shuffled(spark) as metrics:
        converged_df = job.settle(graph.links, graph.links, None)
    assert metrics.rows < SMALL_ROW_LIMIT
    assert converged_df.filter("abs(residual) < 0.0005").count() == N_VERTICES


def test_sweep_avoids_per_vertex_shuffle_each_iteration(spark, graph):
    with shuffled(spark) as metrics:
        log_df = sweep.sweep(graph, [0.7, 0.01], max_budgets=4, epsilon=0.01)
    assert metrics.rows < SMALL_ROW_LIMIT
    assert_rows_equal(log_df.filter("converged").select("reset_prob"), [(0.7,)])


def test_timed_sweep_avoids_per_vertex_shuffle_each_iteration(spark, graph):
    with shuffled(spark) as metrics:
        log_df = sweep.timed_sweep(graph, [0.7, 0.01], max_budgets=2)
    assert metrics.rows < SMALL_ROW_LIMIT
    assert log_df.count() == 4


def test_rank_changes_avoid_per_vertex_shuffle_each_iteration(spark, graph):
    with shuffled(spark) as metrics:
        changes_df = link_changes.compute_rank_changes(
            graph, table(spark, "arc_events", [])
        )
    assert metrics.rows < 2 * SMALL_ROW_LIMIT
    assert (
        changes_df.filter("abs(rank_before - rank_after) < 1e-12").count() == N_VERTICES
    )


def test_pagerank_to_tolerance_avoids_per_vertex_shuffle_each_iteration(spark, graph):
    with shuffled(spark) as metrics:
        pagerank.pagerank_to_tolerance(graph, tolerance=0.001)
    assert metrics.rows < SMALL_ROW_LIMIT
