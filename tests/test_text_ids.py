"""Correctness and shuffle volume tests for links between string IDs too large to broadcast."""

from collections import Counter

import pytest

from hopwright import Graph
from tests.build import make_graph, held_settings, random_edges, table
from tests.compare import collect_by_key
from tests.usage import shuffled

# Synthetic edge-case IDs.
IDS = [
    "",
    " ",
    "7",
    "07",
    "7 ",
    "a",
    "A",
    "a\0",
    "é",
    "e\u0301",
    "\U0001f600",
    "x" * 5000,
]


def make_text_id_graph(spark, ids, edges):
    return Graph(
        table(spark, "id STRING", zip(ids)),
        table(spark, "src STRING, dst STRING", edges),
    )


def count_indexed_edges(ids, edges):
    index_by_id = {vertex: index for index, vertex in enumerate(sorted(ids))}
    return Counter(
        (index_by_id[a], index_by_id[b])
        for a, b in edges
        if a in index_by_id and b in index_by_id
    )


def test_edge_rows_are_shuffled_only_for_count_aggregation(spark):
    edges = [
        (f"page {src}", f"page {dst}") for src, dst, _ in random_edges(3, 200, 8000)
    ]
    with held_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        graph = make_graph(spark, edges)
        with shuffled(spark) as metrics:
            links_df = graph.links
    assert metrics.rows < 1.5 * len(edges)
    assert collect_by_key(links_df, "src", "dst") == count_indexed_edges(
        [f"page {n}" for n in range(200)], edges
    )


def test_sums_duplicates_across_chunks_and_drops_unknown_endpoints(
    spark, large, monkeypatch
):
    monkeypatch.setattr("hopwright.plans.text_ids.PIECE_BYTES", 30_000)
    endpoints = [*IDS, None, "unknown"]
    edges = [
        (endpoints[src], endpoints[dst])
        for src, dst, _ in random_edges(4, len(endpoints), 900)
    ]
    edges += [("a", "7")] * 300
    with held_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        links_df = make_text_id_graph(spark, [*IDS, "alone"], edges).links
    assert collect_by_key(links_df, "src", "dst") == count_indexed_edges(
        [*IDS, "alone"], edges
    )


@pytest.mark.parametrize(
    "ids, edges", [([], []), (IDS, []), ([], ["ab"]), (IDS, ["yz"])]
)
def test_links_are_empty_when_no_edges_match(spark, large, ids, edges):
    links_df = make_text_id_graph(spark, ids, edges).links
    assert links_df.dtypes == [
        ("src", "bigint"),
        ("dst", "bigint"),
        ("copies", "bigint"),
    ]
    assert links_df.isEmpty()


def test_id_matching_respects_collation(spark, large):
    uncollated_graph = make_text_id_graph(spark, "ab", ["ab", "AB"])
    vertices_df, edges_df = (
        df.selectExpr(*(f"{name} COLLATE UTF8_LCASE AS {name}" for name in df.columns))
        for df in (uncollated_graph.vertices, uncollated_graph.edges)
    )
    assert collect_by_key(Graph(vertices_df, edges_df).links, "src", "dst") == {
        (0, 1): 2
    }
