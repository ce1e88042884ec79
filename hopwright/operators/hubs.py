"""Hub and authority scores (Kleinberg's HITS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hopwright.graph import Graph, reverse_edges
from hopwright.plans.adjacency import Adjacency, adjacency_of
from hopwright.plans.lineage import checkpoint_and_measure

# Each iteration multiplies the total score by at most the squared edge count, so normalizing at
# this interval prevents overflow.
_ITERATIONS_PER_RESCALING = 5


def hubs_and_authorities(graph: Graph, iterations: int = 10) -> DataFrame:
    """Return the vertices with `hub` and `authority` scores, each summing to 1 if there are edges.

    Hub scores start at 1. Each iteration sets a vertex's authority score to the sum of its
    in-neighbours' hub scores, then its hub score to the sum of its out-neighbours' authority scores.
    """
    if iterations < 1:
        raise ValueError(f"At least one iteration is needed, not {iterations}")
    links = graph.links
    n_vertices = graph.numbering.n_vertices
    hubs = graph.numbering.ids.withColumn("score", lit(1.0))
    with (
        adjacency_of(links, n_vertices=n_vertices) as forward,
        adjacency_of(reverse_edges(links), n_vertices=n_vertices) as backward,
    ):
        for iteration in range(1, iterations):
            hubs = _propagate_scores(backward, _propagate_scores(forward, hubs))
            if iteration % _ITERATIONS_PER_RESCALING == 0:
                hubs = _normalize_scores(hubs)
        authorities = _normalize_scores(_propagate_scores(forward, hubs))
        hubs = _normalize_scores(_propagate_scores(backward, authorities))
    scores = hubs.withColumnRenamed("score", "hub").join(
        authorities.withColumnRenamed("score", "authority"), "id", "full"
    )
    return graph.numbering.restore(scores).fillna(0.0, ["hub", "authority"])


def _propagate_scores(adjacency: Adjacency, scores: DataFrame) -> DataFrame:
    contributions = adjacency.follow(scores).groupBy(expr("edge.dst AS id"))
    return contributions.agg(expr("sum(score * edge.copies) AS score"))


def _normalize_scores(scores: DataFrame) -> DataFrame:
    checkpointed, metrics = checkpoint_and_measure(scores, total=F.sum("score"))
    return checkpointed.withColumn("score", col("score") / metrics["total"])
