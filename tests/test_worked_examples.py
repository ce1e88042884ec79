"""Small test cases with expected results computed by hand or with dense matrices, without SQL."""

from datetime import datetime

import numpy as np
import pytest

from hopwright import Graph
from hopwright.operators import communities, costs, rankings
from hopwright.operators.hubs import hubs_and_authorities
from hopwright.operators.link_changes import compute_rank_changes
from hopwright.operators.pagerank import pagerank_per_layer, transition_weights
from hopwright.operators.routes import arc_loads
from hopwright.operators.sweep import top_k_stability
from tests import brute_force
from tests.build import make_graph, table
from tests.compare import assert_rows_equal, collect_by_key

ROAD_EDGES = [
    (1, 2, 4),
    (1, 3, 2),
    (2, 3, 5),
    (2, 4, 10),
    (3, 5, 3),
    (5, 4, 4),
    (4, 6, 11),
]
IDS = "abcde"
LINKS = ["ab", "ab", "ac", "bc", "ca", "dc", "ce", "dd"]
TWO_TRIANGLES = ["ab", "bc", "ca", "ba", "cd", "de", "ef", "fd", "ff"]


def pagerank_after_35_iterations(edges, reset_prob=0.1):
    transition_matrix = brute_force.transition_matrix(IDS, edges)
    ranks = np.ones(len(IDS))
    for _ in range(35):
        ranks = reset_prob + (1 - reset_prob) * ranks @ transition_matrix
    return dict(zip(IDS, (ranks / ranks.mean()).tolist()))


def test_bottleneck_costs(spark):
    assert collect_by_key(costs.bottleneck_costs(make_graph(spark, ROAD_EDGES), 1)) == {
        2: 4,
        3: 2,
        4: 4,
        5: 3,
        6: 11,
    }


def test_arc_loads(spark):
    expected = [(1, 2, 4, 1), (1, 3, 2, 4), (3, 5, 3, 3), (5, 4, 4, 2), (4, 6, 11, 1)]
    assert_rows_equal(arc_loads(make_graph(spark, ROAD_EDGES), 1), expected)


def test_hub_removal_impact(spark):
    impact_df = costs.hub_removal_impact(make_graph(spark, ROAD_EDGES), source=1, hub=3)
    assert_rows_equal(impact_df, [(4, 3, 9, 14), (5, 3, 5, None), (6, 3, 20, 25)])


def test_hubs_and_authorities(spark):
    adjacency = np.array([[LINKS.count(src + dst) for dst in IDS] for src in IDS])
    authorities = (
        np.ones(len(IDS))
        @ np.linalg.matrix_power(adjacency @ adjacency.T, 5)
        @ adjacency
    )
    hubs = adjacency @ authorities
    expected = zip(IDS, hubs / hubs.sum(), authorities / authorities.sum())
    assert_rows_equal(
        hubs_and_authorities(make_graph(spark, LINKS), iterations=6), expected
    )


def test_transition_weights(spark):
    weight_by_src = {"a": 1 / 3, "b": 1.0, "c": 1 / 2, "d": 1 / 2}
    result_df = transition_weights(make_graph(spark, LINKS))
    assert_rows_equal(result_df, [(src, dst, weight_by_src[src]) for src, dst in LINKS])


def test_pagerank_per_relationship(spark):
    layers = {"friend": LINKS, "follow": ["ea", "ba"], "other": ["ab"]}
    edges = [(*link, layer) for layer, links in layers.items() for link in links]
    graph = Graph(table(spark, "id STRING", IDS), table(spark, "relations", edges))
    result_df = pagerank_per_layer(graph, "relationship", ["friend", "follow"])
    ranks = {
        layer: pagerank_after_35_iterations(layers[layer])
        for layer in ("friend", "follow")
    }
    assert_rows_equal(
        result_df, [(v, layer, ranks[layer][v]) for layer in ranks for v in IDS]
    )


def test_ranks_before_and_after_changes(spark):
    changes = [("remove", "ab"), ("add", "ac"), ("remove", "eb"), ("add", "eb")]
    events = [
        (n, datetime(2025, 3, 1), None, op, *link)
        for n, (op, link) in enumerate(changes)
    ]
    result_df = compute_rank_changes(
        make_graph(spark, LINKS), table(spark, "link_events", events)
    )
    before = pagerank_after_35_iterations(LINKS)
    after = pagerank_after_35_iterations([*LINKS[2:], "eb"])
    assert_rows_equal(
        result_df, [(vertex, before[vertex], after[vertex]) for vertex in IDS]
    )


def test_top_contributors_to_highest_ranked_vertex(spark):
    ranks = pagerank_after_35_iterations(LINKS)
    result_df = rankings.top_contributors(make_graph(spark, LINKS), k=1, n_senders=2)
    assert_rows_equal(
        result_df, [("c", 1, "b", ranks["b"]), ("c", 2, "a", ranks["a"] / 3)]
    )


def test_rank_flow_between_topics(spark):
    tags_df = table(spark, "article_topics", zip("abcdd", "xxyxy"))
    a, b, c, d, _ = pagerank_after_35_iterations(LINKS).values()
    expected = [
        ("x", "x", 2, 2 * a / 3),
        ("x", "y", 2, a / 3 + b),
        ("y", "x", 1, c / 2),
    ]
    expected += [("y", None, 1, c / 2), (None, "y", 1, d / 2), (None, None, 1, d / 2)]
    assert_rows_equal(
        rankings.aggregate_rank_flow_by_tag(make_graph(spark, LINKS), tags_df, "topic"),
        expected,
    )


def test_top_k_stability(spark):
    links = ["ad", "bd", "cd", "de", "ee"]
    high_reset_ranks, low_reset_ranks = (
        np.array([*pagerank_after_35_iterations(links, p).values()]) for p in (0.9, 0.1)
    )
    result_df = top_k_stability(make_graph(spark, links), [0.9, 0.1], k=1)
    assert_rows_equal(
        result_df,
        [(0.9, 0, np.linalg.norm(high_reset_ranks - low_reset_ranks)), (0.1, 1, 0.0)],
    )


def test_triangle_counts(spark):
    actual = collect_by_key(
        communities.triangle_counts(make_graph(spark, TWO_TRIANGLES))
    )
    assert actual == {
        **dict.fromkeys("abef", (2, 1, 1.0)),
        **dict.fromkeys("cd", (3, 1, 1 / 3)),
    }


def test_community_detection_and_quality(spark):
    graph = make_graph(spark, TWO_TRIANGLES)
    communities_df = communities.detect_communities(graph, iterations=3)
    assert collect_by_key(communities_df) == {
        **dict.fromkeys("abc", ("a", 3)),
        **dict.fromkeys("def", ("d", 3)),
    }
    quality_df = communities.community_quality(graph, communities_df)
    assert_rows_equal(
        quality_df, [(label, 3, 3, 1, 1 / 7, 3 / 7 - 1 / 4) for label in "ad"]
    )
