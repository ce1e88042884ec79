"""Tests for PageRank, its parameter sweep and personalized PageRank."""

import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from hopwright.operators.pagerank import pagerank, pagerank_to_tolerance
from hopwright.operators.sweep import (
    SWEEP_LOG_SCHEMA,
    recommend_settings,
    l2_distance,
    sweep,
    timed_sweep,
)
from hopwright.queries import ranking
from tests import brute_force
from tests.build import make_graph, table
from tests.compare import assert_rows_equal, collect_by_key

SOCIAL_EDGES = ["ab", "ed", "da", "ae", "bc", "cb", "fc", "ef"]


def test_pagerank_handles_sink_self_loop_and_parallel_edge(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 3), (3, 5), (5, 4), (4, 6)]
    expected = [0.338417, 0.541467, 1.242912, 1.390031, 0.897727, 1.589445]
    assert_rows_equal(
        pagerank(make_graph(spark, edges)), enumerate(expected, 1), noise=1e-6
    )


def test_sweep_does_not_use_unconverged_reset_prob_as_baseline(spark):
    sweep_log = sweep(
        make_graph(spark, SOCIAL_EDGES, isolated="g"), [0.5, 0.01, 0.7], max_budgets=3
    )
    rows = collect_by_key(
        sweep_log.drop("elapsed_ms", "iter"), "reset_prob", "max_iter"
    )
    assert list(rows) == [(p, n) for p in (0.7, 0.5, 0.01) for n in (5, 10)] + [
        (0.01, 15)
    ]
    assert rows[0.7, 10] == pytest.approx((0.000329, 2.711696, True), abs=1e-6)
    assert rows[0.5, 10] == pytest.approx((0.006768, 0.560281, True), abs=1e-6)
    assert rows[0.01, 15][1:] == (0, False)


def test_l2_distance_treats_missing_score_as_zero(spark):
    left = table(spark, "id STRING, score DOUBLE", [("a", 3.0), ("b", 1.0)])
    right = table(spark, "id STRING, score DOUBLE", [("b", 1.0), ("c", 4.0)])
    assert_rows_equal(l2_distance(left, right, "score"), [(5.0,)])


def test_recommend_settings_selects_knee_of_effect_vs_runtime_curve(spark):
    sweep_log = table(
        spark,
        SWEEP_LOG_SCHEMA,
        [
            (0.7, 0, 5, 100, 50.0, 0.0, False),
            (0.7, 1, 10, 200, 0.01, 50.0, True),
            (0.3, 2, 15, 300, 0.02, 10.0, True),
            (0.1, 3, 20, 400, 0.05, 10.0, True),
            (0.05, 9, 50, 1000, 0.09, 2.0, True),
            (0.01, 14, 75, 1500, 0.9, 0.0, False),
        ],
    )

    def get_recommended(df, **options):
        recommended_df = recommend_settings(df, **options).filter("recommended")
        return recommended_df.select("reset_prob", "max_iter")

    assert_rows_equal(get_recommended(sweep_log), [(0.1, 20)])
    assert_rows_equal(get_recommended(sweep_log, time_budget_ms=350), [(0.3, 15)])
    assert_rows_equal(
        get_recommended(sweep_log.filter(~col("converged"))), [(0.01, 75)]
    )
    assert_rows_equal(get_recommended(sweep_log, time_budget_ms=150), [(0.7, 5)])
    slower_log = sweep_log.withColumn(
        "elapsed_ms", expr("if(reset_prob = 0.1, 90000, elapsed_ms)")
    )
    assert_rows_equal(get_recommended(slower_log), [(0.05, 50)])


def test_timed_sweep_matches_sweep_and_times_each_reset_prob_separately(spark):
    graph = make_graph(spark, SOCIAL_EDGES, isolated="g")
    sweep_args = ([0.5, 0.01, 0.7], 5, 3)
    expected = sweep(graph, *sweep_args).drop("elapsed_ms").collect()
    with pytest.MonkeyPatch.context() as patch:
        fake_clock = SimpleNamespace(monotonic=itertools.count().__next__)
        patch.setattr("hopwright.operators.sweep.time", fake_clock)
        timed_log = timed_sweep(graph, *sweep_args)
    assert_rows_equal(timed_log.drop("elapsed_ms"), expected, noise=1e-10)
    assert timed_log.filter("elapsed_ms != 1000 * (iter + 1)").isEmpty()


def test_timed_sweep_stops_reset_prob_after_exceeding_time_budget(spark, monkeypatch):
    one_second_per_budget = SimpleNamespace(monotonic=itertools.count().__next__)
    monkeypatch.setattr("hopwright.operators.sweep.time", one_second_per_budget)
    graph = make_graph(spark, SOCIAL_EDGES, isolated="g")
    sweep_log = timed_sweep(graph, [0.7, 0.01], time_budget_ms=2000)
    assert collect_by_key(
        sweep_log.groupBy("reset_prob").max("max_iter"), "reset_prob"
    ) == {0.7: 10, 0.01: 15}
    recommended_df = recommend_settings(sweep_log, time_budget_ms=2000).filter(
        "recommended"
    )
    assert_rows_equal(recommended_df.select("reset_prob", "max_iter"), [(0.7, 10)])


def test_pagerank_meets_tolerance_on_sample_graph(spark, small_data):
    expected = brute_force.exact_pagerank(*brute_force.load_link_graph(small_data))
    ranks = ranking.pagerank_to_tolerance(spark, small_data)
    assert collect_by_key(ranks) == pytest.approx(expected, rel=1e-3)


def test_pagerank_meets_tolerance_on_slowly_converging_cycle(spark):
    edges = (
        [(n, (n + 1) % 5) for n in range(5)]
        + [(n, 0) for n in range(10, 200)]
        + [(7, 8)]
    )
    expected = brute_force.exact_pagerank(
        brute_force.get_endpoints(edges), edges, reset_prob=0.3
    )
    ranks = pagerank_to_tolerance(
        make_graph(spark, edges), tolerance=1e-4, reset_prob=0.3
    )
    assert collect_by_key(ranks) == pytest.approx(expected, rel=1e-4)


def assert_personalized_ranks_close(ranks, ids, edges):
    actual = collect_by_key(ranks, "source", "id")
    expected = brute_force.personalized_pagerank(ids, edges)
    assert {pair for pair, rank in expected.items() if rank >= 0.03} <= set(actual)
    assert all(
        expected[pair] >= 0.01 and abs(expected[pair] - actual[pair]) <= 0.01
        for pair in actual
    )


def test_all_sources_personalized_pagerank_on_sample_graph(spark, small_data):
    ranks = ranking.personalized_pagerank_all_sources(spark, small_data)
    assert_personalized_ranks_close(ranks, *brute_force.load_link_graph(small_data))
