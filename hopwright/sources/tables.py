"""Schemas and readers for the input tables and the three graphs built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hopwright.graph import Graph
from hopwright.sources.graph_files import (
    build_article_graph,
    parse_edges,
    parse_vertices,
)

SCHEMAS = {
    "nodes": "id BIGINT, value INT",
    "arcs": "src BIGINT, dst BIGINT, weight INT",
    "node_labels": "id BIGINT, label STRING",
    "depots": "id BIGINT",
    "trip_stops": "trip_id BIGINT, seq INT, node_id BIGINT",
    "arc_events": (
        "event_id BIGINT, event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ,"
        " op STRING, src BIGINT, dst BIGINT, weight INT"
    ),
    "article_lines": "line STRING",
    "link_lines": "line STRING",
    "link_events": (
        "event_id BIGINT, event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ,"
        " op STRING, src STRING, dst STRING"
    ),
    "article_topics": "id STRING, topic STRING",
    "rank_sources": "id STRING",
    "people": "id STRING, name STRING, age INT",
    "relations": "src STRING, dst STRING, relationship STRING",
}

# Value for vertices that appear in arcs but are missing from the vertex list.
DEFAULT_VALUE = 1

# Default source vertex for paths in the weighted graph.
SOURCE_ID = 1

# Relationship types in the social graph.
FRIEND, FOLLOW = "friend", "follow"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared, all-nullable schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_relationship(relationship: str) -> Column:
    """Return whether a social graph edge has exactly the given relationship type."""
    return col("relationship") == relationship


def max_value_per_id(nodes: DataFrame) -> DataFrame:
    """Deduplicate `nodes` by `id`, keeping the maximum `value`."""
    return nodes.groupBy("id").agg(F.max("value").alias("value"))


def build_weighted_graph(nodes: DataFrame, arcs: DataFrame) -> Graph:
    """Build a graph of all ids in `nodes` or `arcs`; those not in `nodes` get the default value."""
    return Graph(max_value_per_id(nodes), arcs).with_default_vertices(
        value=DEFAULT_VALUE
    )


def build_person_graph(people: DataFrame, relations: DataFrame) -> Graph:
    """Build a graph deduplicated by person id: highest age, then smallest name, nulls last."""
    age, name = col("age"), col("name")
    sort_keys = (age.isNull(), -age.cast("long"), name.isNull(), name)
    return Graph(people, relations).one_row_per_id(*sort_keys)


def read_weighted_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the weighted graph, with vertex values from `nodes` and weighted edges from `arcs`."""
    return build_weighted_graph(
        read_table(spark, data_dir, "nodes"), read_table(spark, data_dir, "arcs")
    )


def read_arc_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the weighted graph from `arcs` only, deriving vertices from the endpoints."""
    return Graph.from_edges(read_table(spark, data_dir, "arcs"))


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every link in `link_lines`, including those whose endpoints are not articles."""
    return parse_edges(read_table(spark, data_dir, "link_lines"))


def read_link_graph(
    spark: SparkSession, data_dir: str, *, names: bool = False
) -> Graph:
    """Read articles and their links. Names are opt-in because they are much larger than the ids."""
    articles = parse_vertices(read_table(spark, data_dir, "article_lines"))
    graph = build_article_graph(articles, read_links(spark, data_dir))
    return graph if names else Graph(graph.vertices.select("id"), graph.edges)


def read_raw_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read `people` and `relations` without cleaning, keeping null and duplicate ids."""
    return Graph(
        read_table(spark, data_dir, "people"), read_table(spark, data_dir, "relations")
    )


def read_social_graph(
    spark: SparkSession, data_dir: str, *, attributes: bool = False
) -> Graph:
    """Read persons and their relations, including names and ages only if `attributes` is set."""
    raw_graph = read_raw_social_graph(spark, data_dir)
    if attributes:
        return build_person_graph(raw_graph.vertices, raw_graph.edges)
    return Graph(raw_graph.vertices.select("id").dropna().distinct(), raw_graph.edges)
