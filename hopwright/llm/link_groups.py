"""Incremental connected components over a growing set of edges."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from hopwright.graph import Graph
from hopwright.llm.frames import materialize
from hopwright.operators.components import connected_components

# Target number of edges contracted per task, which takes roughly 100 MB.
LINKS_PER_TASK = 1_000_000


def merge_components(
    edges: DataFrame, previous_components: DataFrame | None = None
) -> DataFrame:
    """Return `node` and `component` for all nodes in `edges` (`src`, `dst`) and `previous_components`.

    Each task contracts a bounded partition of the edges into star graphs. If there is more than one
    partition, the stars are then merged with distributed connected components.
    """
    if previous_components is not None:
        edges = edges.unionByName(
            previous_components.selectExpr("node AS src", "component AS dst")
        )
    edges = materialize(edges, "links")
    n_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)

    def contract_edges(partition: pa.Table) -> pa.Table:
        nodes, roots = local_connected_components(
            partition["src"].to_numpy(), partition["dst"].to_numpy()
        )
        return pa.table({"node": nodes, "component": roots})

    partitions = edges.groupBy(pmod(xxhash64("src", "dst"), lit(n_partitions)))
    stars = materialize(
        partitions.applyInArrow(contract_edges, "node BIGINT, component BIGINT"),
        "stars",
    )
    if n_partitions == 1:
        return stars
    components = connected_components(Graph.from_edges(stars.toDF("src", "dst")))
    return materialize(components.selectExpr("id AS node", "component"), "components")


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parents = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return nodes, nodes[parents]
