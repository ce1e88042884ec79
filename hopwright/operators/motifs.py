"""Motif finding: match a small edge pattern against a graph."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from hopwright.graph import Graph
from hopwright.plans.lineage import checkpoint
from hopwright.plans.skew import LookupTable, skewed_join


@dataclass(frozen=True)
class Edge:
    """An edge between two named vertices of a pattern, with a `condition` on its attributes."""

    src: str
    dst: str
    condition: Column | str = "true"


def find_motifs(
    graph: Graph,
    required: Sequence[Edge],
    forbidden: Sequence[Edge] = (),
    condition: Column | str = "true",
) -> DataFrame:
    """Return one row per match, with a struct of `id` and attributes for each named vertex.

    Distinct names bind to distinct vertices, and parallel edges do not produce duplicate matches.

    Args:
        required: edges that must exist. Each edge after the first must share a vertex name with
            an earlier one. They are joined in order, so put the most selective first.
        forbidden: edges between the named vertices that must not exist.
        condition: a filter on the matched vertices, such as `"a.age < b.age"`.
    """
    if not required:
        raise ValueError("A pattern needs at least one edge")
    vertices = LookupTable(graph.vertices.select("id", struct("*").alias("vertex")))
    bound_names: list[str] = []
    matches = None
    for edge in required:
        endpoints = {edge.src: "src", edge.dst: "dst"}
        shared_names, new_names = [name for name in endpoints if name in bound_names], [
            n for n in endpoints if n not in bound_names
        ]
        if bound_names and not shared_names:
            raise ValueError(
                f"{edge.src} -> {edge.dst} is not connected to the edges before it"
            )
        # Join vertex attributes onto the edges, since there may be far fewer edges than matches.
        edge_matches = vertices.attach_to_ends(
            _find_matching_pairs(graph, edge), "vertex", costly=True
        ).select(
            *_join_key_columns(edge),
            *(col(f"{endpoints[name]}_vertex").alias(name) for name in new_names),
        )
        join_keys = list(map(_key, shared_names))
        matches = (
            edge_matches
            if matches is None
            else skewed_join(checkpoint(matches), edge_matches, join_keys)
        )
        bound_names += new_names
        for left, right in combinations(bound_names, 2):
            matches = matches.filter(col(_key(left)) != col(_key(right)))

    matches = matches.filter(condition)
    for edge in forbidden:
        if not {edge.src, edge.dst} <= set(bound_names):
            raise ValueError(
                f"{edge.src} -> {edge.dst} has a name that no required edge has"
            )
        forbidden_pairs = _find_matching_pairs(graph, edge).select(
            *_join_key_columns(edge)
        )
        matches = skewed_join(
            matches, forbidden_pairs, forbidden_pairs.columns, "anti", costly=True
        )
    return matches.select(*bound_names)


def _find_matching_pairs(graph: Graph, edge: Edge) -> DataFrame:
    is_self_loop = col("src") == col("dst")
    matching_edges = graph.edges.filter(edge.condition).filter(
        is_self_loop if edge.src == edge.dst else ~is_self_loop
    )
    return matching_edges.select("src", "dst").distinct()


def _join_key_columns(edge: Edge) -> list[Column]:
    endpoints = {edge.src: "src", edge.dst: "dst"}
    return [col(endpoint).alias(_key(name)) for name, endpoint in endpoints.items()]


def _key(name: str) -> str:
    return f"_id_of_{name}"
