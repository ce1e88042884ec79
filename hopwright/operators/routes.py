"""Shortest paths, per-arc path counts, and labelled text reports."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    element_at,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from hopwright.functions.aggregates import collect_in_order
from hopwright.functions.text import (
    COST_TEMPLATE,
    ROUTE_TEMPLATE,
    wrap_in_brackets,
    join_labels,
    format_message,
)
from hopwright.graph import Graph
from hopwright.operators.costs import init_walks, extend_walk, settle_costs
from hopwright.operators.negative_cycles import filter_weighted_arcs
from hopwright.plans.adjacency import adjacency_of
from hopwright.plans.lineage import checkpoint, checkpoint_edges
from hopwright.plans.skew import LookupTable


def shortest_paths(graph: Graph, source: Any) -> DataFrame:
    """Return `id`, `cost`, `hops` and `path` for each vertex reachable from `source`.

    `path` lists the vertex ids, including both endpoints. Ties on cost are broken by the fewest
    hops, then by the lexicographically smallest path.
    """
    return reduce(DataFrame.unionByName, _build_routes_by_hops(graph, source)).drop(
        "last_weight"
    )


def arc_loads(graph: Graph, source: Any) -> DataFrame:
    """Return `src`, `dst`, `weight` and `n_routes` for each arc on a shortest path from `source`.

    The paths form a tree, so an arc's `n_routes` is the size of the subtree below it. Subtree
    sizes are aggregated bottom-up, one level at a time.
    """
    loads: list[DataFrame] = []
    for level in reversed(_build_routes_by_hops(graph, source)):
        arcs = level.selectExpr(
            "get(path, hops - 1) AS src",
            "id AS dst",
            "last_weight AS weight",
            "1L AS n_routes",
        )
        if loads:
            child_loads = loads[-1].selectExpr("src AS dst", "n_routes")
            grouped = arcs.unionByName(child_loads, allowMissingColumns=True).groupBy(
                "dst"
            )
            totals = grouped.agg(F.max("src"), F.max("weight"), F.sum("n_routes"))
            arcs = checkpoint(totals.toDF("dst", "src", "weight", "n_routes"))
        loads.append(arcs)
    return reduce(DataFrame.unionByName, loads).filter(isnotnull("src"))


def format_cost_report(costs: DataFrame, labels: DataFrame, source: Any) -> DataFrame:
    """Add a `line` column describing each `id` and its `cost`, using names from `labels`."""
    cost = col("cost")
    line = format_message(
        COST_TEMPLATE, _lookup_label(labels, source), col("label"), cost, about=cost
    )
    labelled = costs.join(labels.select("id", "label"), "id", "left")
    return labelled.select(*costs.columns, line.alias("line"))


def format_route_report(routes: DataFrame, labels: DataFrame, source: Any) -> DataFrame:
    """Add a `line` column describing each path and its cost to the output of `shortest_paths`."""
    path_vertices = routes.select("id", posexplode("path").alias("place", "stop"))
    labelled_paths = (
        LookupTable(labels.select("id", "label"), stored=True)
        .attach(path_vertices, {"stop": "id"}, "left", label="label")
        .groupBy("id")
        .agg(collect_in_order("label", "place").alias("labels"))
    )
    cost, path_labels = col("cost"), col("labels")
    endpoints = (_lookup_label(labels, source), element_at(path_labels, -1))
    line = format_message(
        ROUTE_TEMPLATE,
        *endpoints,
        wrap_in_brackets(join_labels(path_labels)),
        cost,
        about=cost,
    )
    return routes.join(labelled_paths, "id", "left").select(
        *routes.columns, line.alias("line")
    )


def _build_routes_by_hops(graph: Graph, source: Any) -> list[DataFrame]:
    """Return one DataFrame of shortest paths per hop count, starting from 0 hops.

    `last_weight` is the weight of a path's final arc. Costs and hop counts are computed first.
    Paths are then extended only along arcs that lie on a shortest path (about one per vertex),
    and only the latest level is shuffled.
    """
    arcs = filter_weighted_arcs(graph.known_edges)
    initial_walks = init_walks(graph.id_table(source))
    walks = settle_costs(arcs, initial_walks, {"walk": extend_walk()}).select(
        "id", "walk.*"
    )
    cost_lookup = LookupTable(walks, depth=F.max("hops"))
    tight_arcs = checkpoint_edges(
        cost_lookup.attach_to_ends(arcs, "cost", "hops")
        .filter("src_cost + weight = dst_cost AND src_hops + 1 = dst_hops")
        .select("src", "dst", "weight", "dst_cost")
    )
    extended_route = struct(
        array_append("path", col("edge.dst")).alias("path"),
        col("edge.dst_cost").alias("cost"),
        (col("hops") + 1).alias("hops"),
        col("edge.weight").alias("last_weight"),
    )
    levels = [
        initial_walks.selectExpr(
            "id", "walk.*", "array(id) AS path", "NULL AS last_weight"
        )
    ]
    with adjacency_of(tight_arcs) as adjacency:
        for _ in range(cost_lookup.measures["depth"]):
            candidates = adjacency.follow(levels[-1]).groupBy(
                col("edge.dst").alias("id")
            )
            routes = candidates.agg(F.min(extended_route).alias("route")).select(
                "id", "route.*"
            )
            levels.append(checkpoint(routes))
    return list(map(adjacency.hand_back, levels))


def _lookup_label(labels: DataFrame, vertex_id: Any) -> Column:
    label = labels.filter(col("id") == vertex_id).agg(F.min("label")).first()[0]
    return lit(label).cast("string")
