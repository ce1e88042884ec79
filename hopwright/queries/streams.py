"""Streaming queries, each backfilled from a stored table over several micro-batches.

Each job stores its tables, quarantined rows and offsets in `output_dir`. Rerunning it with the
same directory resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwright.sources.outputs import resolve_output_dir
from hopwright.sources.tables import (
    DEFAULT_VALUE,
    SOURCE_ID,
    max_value_per_id,
    read_link_graph,
    read_social_graph,
    read_table,
)
from hopwright.streaming.backfill import backfill
from hopwright.streaming.changing_costs import DynamicShortestCostsJob
from hopwright.streaming.edges import (
    EdgeFileIngestJob,
    DegreeCountJob,
    TripletEnrichmentJob,
)
from hopwright.streaming.fixpoints import MaxPropagationJob, ShortestCostsJob
from hopwright.streaming.link_events import DailyLinkActivityJob, LinkStateJob
from hopwright.streaming.ranks import IncrementalPageRankJob


def stream_edge_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the edge file's lines as several text files and return the edge table."""
    job = EdgeFileIngestJob(spark, resolve_output_dir(spark, output_dir, "edge-ingest"))
    return backfill(job, read_table(spark, data_dir, "link_lines"), as_text=True)


def stream_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all arcs and return the final degree table."""
    job = DegreeCountJob(spark, resolve_output_dir(spark, output_dir, "live-degrees"))
    return backfill(job, read_table(spark, data_dir, "arcs"))


def stream_triplets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich streamed relations with the name and age of both persons."""
    persons = read_social_graph(spark, data_dir, attributes=True).vertices
    job = TripletEnrichmentJob(
        persons, resolve_output_dir(spark, output_dir, "live-triplets")
    )
    return backfill(job, read_table(spark, data_dir, "relations"))


def stream_link_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all link events and return whether each changed link is present at the end."""
    job = LinkStateJob(spark, resolve_output_dir(spark, output_dir, "live-link-state"))
    link_states = backfill(job, read_table(spark, data_dir, "link_events"))
    return link_states.select("src", "dst", "present", "last_event_id")


def stream_daily_link_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count links added and removed per article and day, excluding duplicate and late events."""
    job = DailyLinkActivityJob(
        spark, resolve_output_dir(spark, output_dir, "daily-link-activity")
    )
    return backfill(job, read_table(spark, data_dir, "link_events"))


def stream_shortest_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update shortest-path costs from the source as arcs stream in."""
    job = ShortestCostsJob(
        spark, resolve_output_dir(spark, output_dir, "live-costs"), SOURCE_ID
    )
    return backfill(job, read_table(spark, data_dir, "arcs"))


def stream_costs_with_removals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update shortest-path costs from the source as arcs are added, removed and reweighted."""
    job_dir = resolve_output_dir(spark, output_dir, "live-changing-costs")
    job = DynamicShortestCostsJob(
        read_table(spark, data_dir, "arcs"), job_dir, SOURCE_ID
    )
    return backfill(job, read_table(spark, data_dir, "arc_events"))


def stream_max_propagation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally propagate the maximum vertex value as arcs stream in."""
    vertices = max_value_per_id(read_table(spark, data_dir, "nodes"))
    job = MaxPropagationJob(
        vertices, resolve_output_dir(spark, output_dir, "live-maximum"), DEFAULT_VALUE
    )
    return backfill(job, read_table(spark, data_dir, "arcs"))


def stream_rank_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update article PageRank to a 1% tolerance as link files stream in."""
    articles = read_link_graph(spark, data_dir).vertices
    job = IncrementalPageRankJob(
        articles, resolve_output_dir(spark, output_dir, "live-ranks"), tolerance=0.01
    )
    ranks = backfill(job, read_table(spark, data_dir, "link_lines"), as_text=True)
    return ranks.select("id", "pagerank")
