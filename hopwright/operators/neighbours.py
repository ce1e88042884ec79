"""One-hop views of a graph: triplets, parallel edge aggregation and neighbour statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, greatest, least

from hopwright.graph import Graph
from hopwright.plans.skew import LookupTable


def build_flat_triplets(graph: Graph) -> DataFrame:
    """Return the edges between known vertices, with endpoint attributes as `src_<name>` and `dst_<name>`."""
    return join_endpoint_attributes(graph.edges, LookupTable(graph.vertices))


def join_endpoint_attributes(
    edges: DataFrame, vertices: LookupTable, how: str = "inner"
) -> DataFrame:
    """Join vertex attributes onto both endpoints, ordering the columns as source, edge, destination."""
    attributes = [name for name in vertices.table.columns if name != "id"]
    src_cols, dst_cols = (
        [endpoint, *(f"{endpoint}_{name}" for name in attributes)]
        for endpoint in ("src", "dst")
    )
    edge_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return vertices.attach_to_ends(edges, *attributes, how=how).select(
        *src_cols, *edge_cols, *dst_cols
    )


def collapse_parallel(arcs: DataFrame) -> DataFrame:
    """Return the minimum `weight` and the arc count per (`src`, `dst`), excluding self-loops."""
    return (
        arcs.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"), count("*").alias("n_arcs"))
    )


def in_neighbour_stats(graph: Graph, attribute: str) -> DataFrame:
    """Aggregate a numeric attribute over each vertex's distinct in-neighbours, excluding itself.

    Returns `id`, `n_neighbours`, and `n_with_`, `min_`, `max_` and `mean_<attribute>`.
    """
    vertices = LookupTable(graph.vertices.select("id", attribute))
    pairs = graph.edges.select("src", "dst").filter(col("src") != col("dst")).distinct()
    stats = (
        vertices.attach(pairs, {"src": "id"}, costly=True, seen=attribute)
        .groupBy(col("dst").alias("id"))
        .agg(
            count("*").alias("n_neighbours"),
            count("seen").alias(f"n_with_{attribute}"),
            F.min("seen").alias(f"min_{attribute}"),
            F.max("seen").alias(f"max_{attribute}"),
            avg("seen").alias(f"mean_{attribute}"),
        )
    )
    joined = vertices.table.select("id").join(stats, "id", "left")
    return joined.fillna(0, ["n_neighbours", f"n_with_{attribute}"])


def reciprocity(edges: DataFrame, type_col: str = "relationship") -> DataFrame:
    """Return `n_pairs`, the reciprocated count `n_returned`, and their ratio for each edge type.

    Self-loops and rows with a null endpoint or type are ignored. Both directions of a pair share
    a grouping key, which avoids a self-join.
    """
    is_ascending = col("src") < col("dst")
    return (
        edges.filter(col(type_col).isNotNull() & (col("src") != col("dst")))
        .groupBy(type_col, least("src", "dst"), greatest("src", "dst"))
        .agg((bool_or(is_ascending) & bool_or(~is_ascending)).alias("mutual"))
        .groupBy(type_col)
        .agg(
            (count("*") + count_if("mutual")).alias("n_pairs"),
            (2 * count_if("mutual")).alias("n_returned"),
        )
        .withColumn("reciprocity", col("n_returned") / col("n_pairs"))
    )
