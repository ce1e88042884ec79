"""Queries that ingest the link graph from text files into tables.

The data directory stores the lines of the vertex and edge files as Parquet, so these queries
export them as text before passing them to the file loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwright.jobs.edge_store import EdgeStore
from hopwright.jobs.rank_study import rank_study
from hopwright.sources.file_checks import validate_files
from hopwright.sources.graph_files import (
    load_file,
    parse_edges,
    parse_vertices,
    write_lines,
)
from hopwright.sources.outputs import new_output_dir, resolve_output_dir
from hopwright.sources.tables import read_links, read_table


def vertex_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the vertex file into a table, quarantining malformed lines."""
    path = _export_table(spark, data_dir, "article_lines")
    return load_file(
        spark, path, parse_vertices, resolve_output_dir(spark, output_dir, "vertices")
    )


def edge_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the edge file into a table, quarantining malformed lines."""
    path = _export_table(spark, data_dir, "link_lines")
    return load_file(
        spark, path, parse_edges, resolve_output_dir(spark, output_dir, "edges")
    )


def link_files_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count malformed lines, duplicates and dangling edges in both files, and flag fatal errors."""
    paths = (
        _export_table(spark, data_dir, name) for name in ("article_lines", "link_lines")
    )
    return validate_files(
        spark, *paths, resolve_output_dir(spark, output_dir, "validation")
    )


def link_rank_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both files, report the graph size, run a parameter sweep and list the top 20 articles."""
    paths = (
        _export_table(spark, data_dir, name) for name in ("article_lines", "link_lines")
    )
    return rank_study(
        spark, *paths, resolve_output_dir(spark, output_dir, "rank-study")
    )


def link_events_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the deduplicated links, merge in the change feed, and return the resulting edges."""
    store = EdgeStore(spark, resolve_output_dir(spark, output_dir, "edge-store"))
    store.load(read_links(spark, data_dir))
    store.merge(read_table(spark, data_dir, "link_events"))
    return store.edges()


def _export_table(spark: SparkSession, data_dir: str, table: str) -> str:
    path = new_output_dir(spark, table)
    write_lines(read_table(spark, data_dir, table), path)
    return path
