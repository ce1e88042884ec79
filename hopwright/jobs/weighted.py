"""Jobs on the weighted graph: maximum value propagation, minimum costs and shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from hopwright.functions.text import join_with_commas
from hopwright.graph import Graph
from hopwright.operators.costs import shortest_costs
from hopwright.operators.maximum import graph_maximum, propagate_maximum
from hopwright.operators.routes import (
    format_cost_report,
    format_route_report,
    shortest_paths,
)
from hopwright.sources.outputs import (
    resolve_output_dir,
    write_report,
    write_summary,
    write_table,
)
from hopwright.sources.tables import SOURCE_ID, read_table, read_weighted_graph


def max_value_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate the largest value along the edges until convergence, and report the maximum.

    Writes `values` (`id`, `value`) and a one-line `summary`, and returns `values`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "max-value")
    graph = read_weighted_graph(spark, data_dir)
    values = write_table(propagate_maximum(graph), f"{output_dir}/values")
    summary_line = (
        graph_maximum(values).first()["line"] or "No vertex in the graph has a value"
    )
    write_summary(spark, [summary_line], f"{output_dir}/summary")
    return values


def shortest_cost_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: int = SOURCE_ID,
) -> DataFrame:
    """Find the minimum cost from the source to every vertex and report it with labels.

    Writes `costs` (`id`, `cost`, `line`; null if unreachable), a text `report` sorted by id, and
    `unusable_arcs` (edges with a null weight). Returns `costs`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "shortest-costs")
    graph = _prepare_routing_graph(spark, data_dir, output_dir)
    costs = graph.per_vertex(shortest_costs(graph, source))
    report_df = format_cost_report(
        costs, read_table(spark, data_dir, "node_labels"), source
    )
    result_df = write_table(report_df, f"{output_dir}/costs")
    write_report(result_df, f"{output_dir}/report", order="id")
    return result_df


def shortest_path_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: int = SOURCE_ID,
) -> DataFrame:
    """Find the shortest path from the source to every vertex and report it as a list of labels.

    Writes `routes` (`id`, `cost`, `hops`, `path`, `line`; null if unreachable), a text `report`
    sorted by id, and `unusable_arcs` (edges with a null weight). Returns `routes`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "shortest-paths")
    graph = _prepare_routing_graph(spark, data_dir, output_dir)
    labels = read_table(spark, data_dir, "node_labels")
    routes = format_route_report(
        shortest_paths(graph, source), labels, source
    ).withColumn("path", join_with_commas(col("path")))
    result_df = write_table(graph.per_vertex(routes), f"{output_dir}/routes")
    write_report(result_df, f"{output_dir}/report", order="id")
    return result_df


def _prepare_routing_graph(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Graph:
    graph = read_weighted_graph(spark, data_dir)
    write_table(graph.edges.filter(isnull("weight")), f"{output_dir}/unusable_arcs")
    return graph
