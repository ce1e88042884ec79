"""Job that builds the property graph of people and their relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwright.graph import Graph
from hopwright.sources.outputs import resolve_output_dir, write_summary, write_table
from hopwright.sources.tables import read_raw_social_graph, table_path


def property_graph_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a graph from a vertex table and an edge table, and output both without cleaning.

    Writes `vertices`, `edges` and a `summary` of their schemas, and returns the union of both
    tables. Raises `GraphSchemaError` if the files lack `id`, `src` or `dst`, or their types differ.
    """
    # Validate the file schemas first: with an explicit schema, a missing column is read as nulls.
    Graph(
        *(
            spark.read.parquet(table_path(data_dir, name))
            for name in ("people", "relations")
        )
    )

    output_dir = resolve_output_dir(spark, output_dir, "property-graph")
    graph = write_graph(read_raw_social_graph(spark, data_dir), output_dir)
    schemas = [
        f"Vertex schema: {graph.vertices.schema.toDDL()}",
        f"Edge schema: {graph.edges.schema.toDDL()}",
    ]
    write_summary(spark, schemas, f"{output_dir}/summary")
    return graph.views()


def write_graph(graph: Graph, output_dir: str) -> Graph:
    """Write the `vertices` and `edges` tables and return a graph backed by the written files."""
    return Graph(
        write_table(graph.vertices, f"{output_dir}/vertices"),
        write_table(graph.edges, f"{output_dir}/edges"),
        graph.closed,
    )
