"""Correctness, shuffle volume and state size tests for message-heavy iterative algorithms."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from hopwright.operators import betweenness, components, costs, reach, sweep
from hopwright.operators.negative_cycles import NegativeCycleError
from hopwright.operators.pagerank import MultiResetRanks, iterate_ranks
from hopwright.plans import settings
from hopwright.plans.blocks import link_matrix
from hopwright.streaming import changing_costs
from tests import brute_force
from tests.build import make_graph, random_edges, table
from tests.compare import collect_by_key
from tests.usage import shuffled

N_VERTICES = 400
ARCS = random_edges(11, N_VERTICES, 1600, range(9))

# Each of the two blocks sends one message to itself and one to the other block.
MESSAGES_PER_ITERATION = 4


@pytest.fixture(scope="module")
def graph(spark):
    graph = make_graph(spark, ARCS, isolated=range(N_VERTICES))
    assert graph.links.count() > N_VERTICES
    return graph


@pytest.fixture(scope="module")
def distances():
    adjacency = brute_force.build_adjacency_list([arc[:2] for arc in ARCS])
    return {
        vertex: brute_force.bfs_distances(adjacency, vertex)
        for vertex in range(N_VERTICES)
    }


def test_multi_reset_pagerank_shuffles_only_messages(spark, graph):
    with link_matrix(graph.links, N_VERTICES) as matrix:
        ranks = MultiResetRanks(matrix, {"high": 0.7, "low": 0.1})
        ranks.advance(1)
        with shuffled(spark) as metrics:
            ranks.advance(2)
    assert metrics.rows == 2 * MESSAGES_PER_ITERATION


def test_single_pagerank_shuffles_only_messages(spark, graph):
    with link_matrix(graph.links, N_VERTICES) as matrix:
        ranks = iterate_ranks(matrix, matrix.constant({"rank": 1.0}), 0.1, 1)
        with shuffled(spark) as metrics:
            iterate_ranks(matrix, ranks, 0.1, 3)
    assert metrics.rows == 3 * MESSAGES_PER_ITERATION


def test_additional_sweep_budget_does_not_shuffle_ranks(spark, graph):
    with shuffled(spark) as one_budget_metrics:
        sweep.sweep(graph, step=1, max_budgets=1)
    with shuffled(spark) as two_budget_metrics:
        sweep.sweep(graph, step=1, max_budgets=2)
    assert two_budget_metrics.rows - one_budget_metrics.rows < len(sweep.RESET_PROBS)


def test_betweenness_uses_more_partitions_when_expanding_hubs(spark, monkeypatch):
    monkeypatch.setattr(settings, "MAX_ROWS_PER_PARTITION", 48_000)
    original_status = betweenness._status
    max_partition_sizes = []

    def status_spy(visited, seed):
        partition_sizes_df = visited.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
        return original_status(visited, seed)

    monkeypatch.setattr(betweenness, "_status", status_spy)
    edges = [(0, 1), *((leaf % 2, leaf) for leaf in range(2, 200))]
    double_star_graph = make_graph(spark, edges + [edge[::-1] for edge in edges])
    scores = collect_by_key(betweenness.betweenness(double_star_graph, samples=400))
    assert max(max_partition_sizes) < 4000
    assert {vertex for vertex, score in scores.items() if score} == {0, 1}


def test_scc_does_not_shuffle_all_arcs_each_iteration(spark, graph, distances):
    with shuffled(spark) as metrics:
        actual = collect_by_key(
            components.strongly_connected_components(graph).select("id", "component")
        )
    assert metrics.rows < 5 * len(ARCS)
    assert actual == {
        v: min(w for w in distances[v] if v in distances[w]) for v in distances
    }


def test_multi_source_costs_shuffle_fewer_rows_than_arcs(spark, graph):
    sources = [3, 7, 404]
    with shuffled(spark) as metrics:
        lanes, packed_df = costs.multi_source_costs(
            graph, table(spark, "depots", zip(sources)), True
        )
    assert metrics.rows < len(ARCS)
    assert collect_by_key(
        lanes.unpack(packed_df, "cost"), "source", "backward", "id"
    ) == {
        (source, backward, vertex): route[0]
        for backward, arcs in ((False, ARCS), (True, [(b, a, w) for a, b, w in ARCS]))
        for source in sources
        for vertex, route in brute_force.routes(arcs, source).items()
    }


def test_multi_source_costs_handle_long_chain_and_raise_on_negative_cycle(spark):
    chain = [(n, n + 1, 2**31 - 1) for n in range(23)]
    source_df = table(spark, "depots", [(23,)])
    _, packed_df = costs.multi_source_costs(
        make_graph(spark, chain), source_df, two_way=True
    )
    expected = {(True, n): (23 - n) * (2**31 - 1) for n in range(24)} | {(False, 23): 0}
    assert collect_by_key(packed_df, "backward", "id") == expected
    with pytest.raises(NegativeCycleError):
        costs.multi_source_costs(
            make_graph(spark, [(1, 1, -1), (1, 23, 5)]), source_df, two_way=True
        )


def test_small_reach_counts_are_exact_and_shuffle_fewer_rows_than_arcs(
    spark, graph, distances
):
    with shuffled(spark) as metrics:
        counts_df = reach.reach_counts(graph, 2)
    assert metrics.rows < len(ARCS)
    assert collect_by_key(counts_df) == {
        v: sum(d <= 2 for d in distances[v].values()) for v in distances
    }


def test_small_sketches_are_shuffled_without_registers(graph, distances, monkeypatch):
    original_bundled = reach._bundled

    def bundle_only_if_empty(sketches, order):
        if len(order):
            raise ValueError(f"The registers of {len(order)} small sketches were sent")
        return original_bundled(sketches, order)

    monkeypatch.setattr(reach, "_bundled", bundle_only_if_empty)
    counts_df = reach.reach_counts(graph, 2)
    assert collect_by_key(counts_df) == {
        v: sum(d <= 2 for d in distances[v].values()) for v in distances
    }


def test_large_removal_batch_builds_adjacency_only_for_arcs_near_cycles(
    spark, tmp_path, monkeypatch
):
    original_adjacency_of = changing_costs.adjacency_of
    arc_counts = []

    def adjacency_spy(arcs):
        arc_counts.append(arcs.count())
        return original_adjacency_of(arcs)

    monkeypatch.setattr(changing_costs, "adjacency_of", adjacency_spy)
    negative_cycle_subgraph = [
        (3, 501, 1),
        (501, 502, -2),
        (502, 501, 1),
        (502, 503, 10**9),
        (3, 503, 1),
    ]
    job = changing_costs.DynamicShortestCostsJob(
        table(spark, "arcs", ARCS + negative_cycle_subgraph), str(tmp_path), 3
    )
    removals_df = table(spark, "arcs", ARCS[:200]).selectExpr(
        "1L AS event_id",
        "TIMESTAMP_NTZ '2025-03-01' AS event_ts",
        "'remove' AS op",
        "*",
    )
    job.process(removals_df, 0)
    assert arc_counts == [2]

    removed_pairs = {arc[:2] for arc in ARCS[:200]}
    routes = brute_force.routes(
        [arc for arc in ARCS if arc[:2] not in removed_pairs], 3
    )
    bounded_costs = {vertex: route[0] for vertex, route in routes.items()}
    assert collect_by_key(job.table()) == bounded_costs | dict.fromkeys([501, 502, 503])
