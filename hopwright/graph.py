"""The graph model: a directed multigraph backed by a vertex DataFrame and an edge DataFrame."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from hopwright.plans.lineage import checkpoint_edges
from hopwright.plans.numbering import IdIndexer
from hopwright.plans.skew import LookupTable


class GraphSchemaError(ValueError):
    """Raised when the vertex or edge schema is invalid for a graph."""


@dataclass(frozen=True, eq=False)
class Graph:
    """A directed multigraph with attributes.

    Construction does not clean the data or trigger a Spark job. Algorithms require unique vertex
    ids (see `one_row_per_id`) and ignore dangling edges, which have an endpoint missing from
    `vertices` (see `with_default_vertices`).

    Attributes:
        vertices: `id` and any attributes.
        edges: `src`, `dst` and any attributes. `id`, `src` and `dst` must have the same type.
        closed: whether the caller guarantees that there are no dangling edges. Skips the joins
            that filter them out and the checkpoint of the result. Algorithms then scan `edges`
            several times, so it should be backed by files or a checkpoint.
    """

    vertices: DataFrame
    edges: DataFrame
    closed: bool = False

    def __post_init__(self) -> None:
        vertex_types = dict(self.vertices.dtypes)
        edge_types = dict(self.edges.dtypes)
        key_types = {
            "id": vertex_types.get("id"),
            "src": edge_types.get("src"),
            "dst": edge_types.get("dst"),
        }
        missing = [name for name, key_type in key_types.items() if key_type is None]
        if missing:
            raise GraphSchemaError(
                f"Vertices need id and edges src and dst; missing: {missing}"
            )
        if len(set(key_types.values())) > 1:
            raise GraphSchemaError(
                f"id, src and dst must have one type, but are {key_types}"
            )

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph from the endpoints of `edges`, dropping edges with a null endpoint."""
        return cls(
            _distinct_endpoints(edges), edges.dropna(subset=["src", "dst"]), closed=True
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the DataFrames belong to."""
        return self.edges.sparkSession

    def one_row_per_id(self, *order_by: Column) -> Graph:
        """Drop null ids and deduplicate vertices by id, keeping the first row by `order_by`."""
        first_row = min_by(struct(*self.vertices.columns), struct(*order_by))
        valid_df = self.vertices.filter(col("id").isNotNull())
        return Graph(
            valid_df.groupBy("id").agg(first_row.alias("row")).select("row.*"),
            self.edges,
        )

    def with_default_vertices(self, **defaults: Any) -> Graph:
        """Add a vertex, flagged by `is_default`, for every edge endpoint missing from `vertices`.

        Keyword arguments set attributes of the added vertices; other attributes are null. Existing
        vertices keep their attributes, including nulls. Edges with a null endpoint are dropped.
        """
        unknown_columns = set(defaults) - set(self.vertices.columns)
        if unknown_columns:
            raise GraphSchemaError(
                f"No such vertex attributes: {sorted(unknown_columns)}"
            )
        existing_df = self.vertices.withColumn("is_default", lit(False))
        is_default = col("is_default").isNull()
        filled_columns = {
            name: when(
                is_default, lit(value).cast(existing_df.schema[name].dataType)
            ).otherwise(col(name))
            for name, value in defaults.items()
        }
        endpoint_graph = Graph.from_edges(self.edges)
        vertices = existing_df.join(endpoint_graph.vertices, "id", "full")
        return Graph(
            vertices.withColumns({**filled_columns, "is_default": is_default}),
            endpoint_graph.edges,
            closed=True,
        )

    def reversed(self) -> Graph:
        """Return the graph with every edge reversed."""
        return Graph(self.vertices, reverse_edges(self.edges), self.closed)

    def where_edges(self, condition: Column) -> Graph:
        """Filter the edges by `condition`, keeping all vertices."""
        return Graph(self.vertices, self.edges.filter(condition), self.closed)

    def subgraph(self, vertex_condition: Column, edge_condition: Column) -> Graph:
        """Filter the vertices and edges by their conditions, and drop any dangling edges."""
        vertex_lookup = LookupTable(self.vertices.filter(vertex_condition))
        return Graph(
            vertex_lookup.table,
            vertex_lookup.attach_to_ends(self.edges.filter(edge_condition)),
            closed=True,
        )

    def triplets(self) -> DataFrame:
        """Return one row per non-dangling edge, with struct columns `src`, `edge` and `dst`."""
        vertex = struct(*self.vertices.columns).alias("vertex")
        edges = self.edges.select(
            "src", "dst", struct(*self.edges.columns).alias("edge")
        )
        joined_df = LookupTable(self.vertices.select("id", vertex)).attach_to_ends(
            edges, "vertex"
        )
        return joined_df.selectExpr("src_vertex AS src", "edge", "dst_vertex AS dst")

    def views(self) -> DataFrame:
        """Return the union of all vertex and edge rows, with `kind` as the discriminator column."""
        vertices = self.vertices.select(lit("vertex").alias("kind"), "*")
        edges = self.edges.select(lit("edge").alias("kind"), "*")
        return vertices.unionByName(edges, allowMissingColumns=True)

    def per_vertex(self, results: DataFrame) -> DataFrame:
        """Left join the vertex ids with `results`, giving nulls for unmatched vertices."""
        return self.vertices.select("id").join(results, "id", "left")

    def id_table(self, vertex_id: Any) -> DataFrame:
        """Return a single-row DataFrame whose `id` is `vertex_id`, cast to this graph's id type."""
        id_type = self.vertices.schema["id"].dataType
        return self.spark.range(1, numPartitions=1).select(
            lit(vertex_id).cast(id_type).alias("id")
        )

    @cached_property
    def known_edges(self) -> DataFrame:
        """The edges with both endpoints in `vertices`, cheap to scan repeatedly."""
        if self.closed:
            return self.edges
        id_lookup = LookupTable(self.vertices.select("id"))
        return checkpoint_edges(id_lookup.attach_to_ends(self.edges, how="semi"))

    @cached_property
    def numbering(self) -> IdIndexer:
        """The vertex id-to-index mapping, computed once and shared by all algorithms."""
        return IdIndexer(self.vertices)

    @cached_property
    def links(self) -> DataFrame:
        """Non-dangling edges by vertex index: one row per (`src`, `dst`), counted in `copies`."""
        return self.numbering.links(self.edges)

    @cached_property
    def ties(self) -> DataFrame:
        """The undirected simple graph by vertex index: one (`src`, `dst`) row per direction."""
        pairs = self.edges.select("src", "dst").filter(col("src") != col("dst"))
        canonical_edges = self.numbering.encode_edges(pairs).select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        return checkpoint_edges(add_reverse_edges(canonical_edges.distinct()))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst`."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def duplicate_with_direction_flag(df: DataFrame, flag: str = "backward") -> DataFrame:
    """Emit each row twice, with the `flag` column set to false and to true."""
    return df.withColumn(flag, explode(lit([False, True])))


def add_reverse_edges(edges: DataFrame, flag: str | None = None) -> DataFrame:
    """Emit each edge and its reverse in one scan. An optional `flag` column marks the reverse."""
    is_reversed = col("_backward")
    symmetric_edges = duplicate_with_direction_flag(edges, "_backward").withColumns(
        {
            "src": when(is_reversed, col("dst")).otherwise(col("src")),
            "dst": when(is_reversed, col("src")).otherwise(col("dst")),
        }
    )
    return (
        symmetric_edges.withColumnRenamed("_backward", flag)
        if flag
        else symmetric_edges.drop("_backward")
    )


def _distinct_endpoints(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("src", "dst")).alias("id"))
    return endpoints.filter(col("id").isNotNull()).distinct()
