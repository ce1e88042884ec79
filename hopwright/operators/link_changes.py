"""Apply a change feed of link additions and removals with late, duplicate or out-of-order events.

Each event has `event_id`, `event_ts`, `op`, `src` and `dst`. The latest valid event per (`src`,
`dst`) pair wins, ordered by `event_ts` and then `event_id`, so neither arrival order nor duplicates
affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from hopwright.graph import Graph
from hopwright.operators.pagerank import RESET_PROB, compute_ranks_from_links
from hopwright.plans.lineage import checkpoint_edges

ADD, REMOVE = "add", "remove"


def is_valid_event() -> Column:
    """Return whether an event has a known `op`, a timestamp and both endpoints. Never null."""
    has_required_fields = (
        isnotnull("op") & isnotnull("event_ts") & isnotnull("src") & isnotnull("dst")
    )
    return has_required_fields & col("op").isin(ADD, REMOVE)


def to_link_updates(events: DataFrame) -> DataFrame:
    """Convert the valid events to `src`, `dst`, `last_event_ts`, `last_event_id` and `present`."""
    return events.filter(is_valid_event()).select(
        "src",
        "dst",
        col("event_ts").alias("last_event_ts"),
        col("event_id").alias("last_event_id"),
        (col("op") == ADD).alias("present"),
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per (`src`, `dst`) pair, treating null timestamps as oldest."""
    latest = F.max(struct("last_event_ts", "last_event_id", "present")).alias("latest")
    return updates.groupBy("src", "dst").agg(latest).select("src", "dst", "latest.*")


def compute_edge_count_changes(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return `src`, `dst` and the pair's edge count `before` and `after` applying the events.

    A removal deletes all edges for the pair, and an addition inserts one only if none exists.
    """
    count_before = zeroifnull("count")
    is_present = col("present")
    count_after = (
        when(is_present, greatest(count_before, lit(1)))
        .when(~is_present, 0)
        .otherwise(count_before)
    )
    return (
        edges.groupBy("src", "dst")
        .count()
        .join(get_latest_updates(to_link_updates(events)), ["src", "dst"], "full")
        .select("src", "dst", count_before.alias("before"), count_after.alias("after"))
    )


def compute_rank_changes(graph: Graph, events: DataFrame) -> DataFrame:
    """Return `id` and its PageRank before (`rank_before`) and after (`rank_after`) the events.

    Both rankings reuse the same encoded links.
    """
    numbering = graph.numbering
    edges = numbering.encode_edges(graph.edges.select("src", "dst"))
    events = events.filter(is_valid_event()).select(
        "event_id", "event_ts", "op", "src", "dst"
    )
    edge_counts = checkpoint_edges(
        compute_edge_count_changes(edges, numbering.encode_edges(events))
    )

    def compute_snapshot_ranks(snapshot: str) -> DataFrame:
        links = edge_counts.selectExpr("src", "dst", f"{snapshot} AS copies").filter(
            "copies > 0"
        )
        return compute_ranks_from_links(
            links, numbering.n_vertices, {f"rank_{snapshot}": RESET_PROB}
        )

    ranks = numbering.restore(
        compute_snapshot_ranks("before").join(compute_snapshot_ranks("after"), "id")
    )
    return ranks.select("id", "rank_before", "rank_after")
