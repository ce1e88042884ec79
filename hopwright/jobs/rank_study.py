"""PageRank study that loads a link graph from two text files and reports its top articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopwright.graph import Graph
from hopwright.operators.degrees import size_stats
from hopwright.operators.rankings import top_ranked
from hopwright.operators.sweep import sweep_and_rank
from hopwright.sources.graph_files import (
    build_article_graph,
    load_file,
    parse_edges,
    parse_vertices,
)
from hopwright.sources.outputs import write_summary, write_sweep_report, write_table


def rank_study(
    spark: SparkSession, vertex_path: str, edge_path: str, output_dir: str
) -> DataFrame:
    """Load a link graph, report its size, sweep the PageRank parameters and list the top articles.

    Writes `vertices` and `edges` (each with a `table` and a `quarantine`), the size `summary`, the
    `sweep_report` and `top_articles`, and returns `top_articles`. The ranking uses the default
    parameters regardless of the sweep results.
    """
    vertices = load_file(spark, vertex_path, parse_vertices, f"{output_dir}/vertices")
    edges = load_file(spark, edge_path, parse_edges, f"{output_dir}/edges")
    stats = size_stats(Graph(vertices, edges)).first().asDict()
    write_summary(
        spark, [f"{name}: {n}" for name, n in stats.items()], f"{output_dir}/summary"
    )

    sweep_log, ranks = sweep_and_rank(build_article_graph(vertices, edges))
    write_sweep_report(sweep_log, f"{output_dir}/sweep_report")
    top_articles = top_ranked(ranks).select(
        "position",
        "id",
        "name",
        "pagerank",
        lit(stats["vertex_count"]).cast("long").alias("vertex_count"),
        lit(stats["max_out_degree"]).cast("long").alias("max_out_degree"),
    )
    return write_table(top_articles, f"{output_dir}/top_articles").orderBy("position")
