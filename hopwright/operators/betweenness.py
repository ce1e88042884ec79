"""Betweenness centrality from sampled shortest paths (Riondato and Kornaropoulos).

A vertex's score is the probability that it is an interior vertex of a random shortest path between
two random vertices. The sample size needed for a given error does not grow with the graph. Each
path is found by a bidirectional BFS that always expands the cheaper frontier, so it visits a small
part of the graph and rarely expands a high-degree vertex.

The search state has one row per `pair` and visited `id`:
    backward: whether the vertex was reached from the pair's target rather than its source.
    open: whether it is on its side's current frontier.
    n_paths: the number of shortest paths to it from its side's endpoint.
    path: one of those paths, sampled uniformly, excluding the vertex itself.
    work: the number of edges traversed when expanding it.
    met: whether both sides have reached it; if so, `n_paths` and `path` cover both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr, lit

from hopwright.graph import Graph, add_reverse_edges, duplicate_with_direction_flag
from hopwright.operators.degrees import endpoint_degrees
from hopwright.plans.adjacency import Adjacency, adjacency_of
from hopwright.plans.lineage import checkpoint, checkpoint_and_count, checkpoint_edges
from hopwright.plans.settings import choose_partition_count
from hopwright.plans.skew import LookupTable

# The standard error of a score s is sqrt(s * (1 - s) / SAMPLES): under 0.005 at s = 0.1.
SAMPLES = 4096

# Sorting one search row, including its path, uses as much memory as this many numeric values.
_SEARCH_LOAD_FACTOR = 16


def betweenness(graph: Graph, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Return the vertices with their estimated `betweenness` in [0, 1], over unweighted paths.

    The score is exactly 0 for a vertex that is not interior to any shortest path. Sampling is
    deterministic for a given `seed`.
    """
    numbering = graph.numbering
    if numbering.n_vertices < 3:
        return numbering.restore(numbering.ids.withColumn("betweenness", lit(0.0)))

    endpoints = _sample_vertex_pairs(graph.spark, numbering.n_vertices, samples, seed)
    visited = endpoints.selectExpr(
        "*",
        "true AS open",
        "1D AS n_paths",
        "array()::array<bigint> AS path",
        "1L AS work",
    )
    # `directions` and `status` have at most one row per sample, regardless of graph size.
    directions = endpoints.filter("backward").selectExpr("pair", "backward AS turn")
    status = directions.selectExpr(
        "*", "NULL::array<bigint> AS path", "1L AS work", "2L AS n_rows"
    )
    is_active = "path IS NULL AND turn IS NOT NULL"
    n_rows = 3 * samples
    with adjacency_of(_build_search_edges(graph), ["backward"]) as adjacency:
        while n_rows:
            active = adjacency.adopt(visited).join(broadcast(directions), "pair")
            n_partitions = choose_partition_count(
                graph.spark, n_rows * _SEARCH_LOAD_FACTOR
            )
            visited = checkpoint(
                _expand_frontier(adjacency, active, seed, n_partitions)
            )
            finished = status.filter("path IS NOT NULL")
            status, _ = checkpoint_and_count(
                _status(visited, seed).unionByName(finished).repartition("pair")
            )
            directions = status.filter(is_active).select("pair", "turn")
            n_rows = (
                status.filter(is_active).selectExpr("sum(n_rows + work)").first()[0]
            )

    interior = status.selectExpr("pair", "explode(path) AS id").join(
        endpoints, ["pair", "id"], "anti"
    )
    scores = interior.groupBy("id").agg((count("*") / samples).alias("betweenness"))
    return numbering.restore(scores).fillna({"betweenness": 0.0})


def _sample_vertex_pairs(
    spark: SparkSession, n_vertices: int, samples: int, seed: int
) -> DataFrame:
    """Return two rows of `pair`, `backward` and `id` per sample: a source and a distinct target."""
    start = f"pmod(xxhash64({seed}, 'start', pair), {n_vertices})"
    offset = f"1 + pmod(xxhash64({seed}, 'end', pair), {n_vertices - 1})"
    endpoints = duplicate_with_direction_flag(spark.range(samples).toDF("pair"))
    return endpoints.selectExpr(
        "*", f"({start} + if(backward, {offset}, 0)) % {n_vertices} AS id"
    )


def _build_search_edges(graph: Graph) -> DataFrame:
    """Return the edges in both directions, with the cost of expanding `dst` as `work`."""
    links = graph.links.filter("src != dst").drop("copies")
    edges = LookupTable(endpoint_degrees(links)).attach(
        add_reverse_edges(links, flag="backward"),
        {"dst": "id"},
        ahead="out_degree",
        behind="in_degree",
    )
    return checkpoint_edges(
        edges.selectExpr(
            "backward", "src", "dst", "if(backward, behind, ahead) AS work"
        )
    )


def _weighted_sample_key(seed: int, key_columns: str) -> str:
    """Return SQL for an exponential random key whose minimum samples a row weighted by `n_paths`."""
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}, {key_columns}), 12) + 0.5D) / pow(2, 52)"
    )
    return f"-ln({uniform}) / n_paths"


def _expand_frontier(
    adjacency: Adjacency, visited: DataFrame, seed: int, n_partitions: int
) -> DataFrame:
    """Expand each search by one BFS level in the direction given by `turn`.

    Rows are repartitioned before aggregation. With map-side aggregation, the task holding a
    high-degree vertex would sort one row per edge for every search that expands that vertex.
    """
    existing = visited.selectExpr(
        "pair",
        "id",
        "struct(backward, open AND backward != turn AS open, n_paths, path, work) AS earlier",
    )
    expanded = adjacency.follow(visited.filter("open AND backward = turn")).selectExpr(
        "pair",
        "edge.dst AS id",
        "backward",
        "n_paths",
        "array_append(path, id) AS path",
        "edge.work",
        f"{_weighted_sample_key(seed, 'pair, id, edge.dst')} AS ticket",
    )
    new_state = """struct(
        max(backward) AS backward, true AS open, sum(n_paths) AS n_paths,
        min_by(path, ticket) AS path, max(work) AS work
    )"""
    merged_state = """struct(
        new.backward, new.open, earlier.n_paths * new.n_paths AS n_paths,
        concat(earlier.path, new.path) AS path, new.work
    )"""
    return (
        existing.unionByName(expanded, allowMissingColumns=True)
        .repartition(n_partitions, "pair", "id")
        .groupBy("pair", "id")
        .agg(expr("any_value(earlier, true) AS earlier"), expr(f"{new_state} AS new"))
        .selectExpr("*", "coalesce(earlier.backward != new.backward, false) AS met")
        .selectExpr(
            "pair",
            "id",
            "met",
            f"if(met, {merged_state}, coalesce(earlier, new)) AS state",
        )
        .selectExpr("pair", "id", "met", "state.*")
    )


def _status(visited: DataFrame, seed: int) -> DataFrame:
    """Return each pair's sampled `path`, if the frontiers met, and its cheaper direction as `turn`.

    `turn` is null if either frontier has no edges to follow, which means that no path exists. The
    next step aggregates the search's existing `n_rows` plus one row per edge counted in `work`.
    """
    fwd_work = "sum(if(open AND NOT backward, work, 0))"
    bwd_work = "sum(if(open AND backward, work, 0))"
    sampled_path = expr(
        f"min_by(array_append(path, id), {_weighted_sample_key(seed, 'pair, id')}) AS path"
    )
    pair_stats = visited.groupBy("pair").agg(
        expr(
            f"if({fwd_work} > 0 AND {bwd_work} > 0, {bwd_work} < {fwd_work}, NULL) AS turn"
        ),
        expr(f"least({fwd_work}, {bwd_work}) AS work"),
        count("*").alias("n_rows"),
    )
    return pair_stats.join(
        visited.filter("met").groupBy("pair").agg(sampled_path), "pair", "left"
    )
