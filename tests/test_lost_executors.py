"""Tests that iterative algorithms stay correct when all cached and shuffle data is repeatedly lost."""

import pytest

from hopwright.operators.pagerank import pagerank_to_tolerance
from hopwright.operators.routes import shortest_paths
from hopwright.plans.lineage import checkpoint
from tests import brute_force
from tests.build import make_graph, random_edges
from tests.compare import collect_by_key
from tests.failures import losing_executors


def test_executor_loss_drops_cache_and_shuffle_data_but_keeps_checkpoints(spark):
    nondeterministic_df = spark.range(1).selectExpr(
        "reflect('java.util.UUID', 'randomUUID')"
    )
    checkpointed_df = checkpoint(nondeterministic_df)
    cached_df = nondeterministic_df.repartition(2).persist()
    assert cached_df.collect() == cached_df.collect()
    with losing_executors(spark):
        assert cached_df.collect() != cached_df.collect()
        assert checkpointed_df.collect() == checkpointed_df.collect()
    cached_df.unpersist()


def test_shortest_paths_tolerates_executor_loss(spark, large):
    arcs = random_edges(3, 40, 150, [0, 1, 2]) + [
        (0, vertex, 3) for vertex in range(0, 40, 2)
    ]
    with losing_executors(spark):
        assert collect_by_key(
            shortest_paths(make_graph(spark, arcs), 0)
        ) == brute_force.routes(arcs, 0)


def test_pagerank_and_string_id_indexing_tolerate_executor_loss(spark, large):
    edges = [(f"v{src}", f"v{dst}") for src, dst, _ in random_edges(7, 30, 90)]
    expected = brute_force.exact_pagerank(
        brute_force.get_endpoints(edges), edges, reset_prob=0.5
    )
    with losing_executors(spark):
        ranks = collect_by_key(
            pagerank_to_tolerance(make_graph(spark, edges), 1e-4, reset_prob=0.5)
        )
    assert ranks == pytest.approx(expected, rel=1e-4)
