"""PageRank analysis: top-k lists, rank contributions, and comparison with in-degree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from hopwright.functions.scores import ranking_order, round_score
from hopwright.graph import Graph
from hopwright.operators.pagerank import RANK_COLUMN, RESET_PROB, compute_indexed_ranks
from hopwright.plans.lineage import checkpoint
from hopwright.plans.ordering import top_k, top_k_per_group, with_rank
from hopwright.plans.skew import LookupTable

DEFAULT_TOP_K = 20


def top_ranked(ranks: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` rows by `pagerank` with their `position`, breaking ties by smallest id."""
    return top_k(ranks, ranking_order(RANK_COLUMN), k)


def top_ranked_per_tag(
    ranks: DataFrame, tags: DataFrame, tag_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` rows by `pagerank` for each non-null value of `tags[tag_col]`."""
    columns = {name: name for name in ranks.columns if name != "id"}
    tag_members = tags.select(tag_col, "id").dropna().distinct()
    tagged_ranks = LookupTable(ranks).attach(
        tag_members, {"id": "id"}, costly=True, **columns
    )
    return top_k_per_group(tagged_ranks, [tag_col], ranking_order(RANK_COLUMN), k)


def top_contributors(
    graph: Graph, k: int = DEFAULT_TOP_K, n_senders: int = 5
) -> DataFrame:
    """Return the sources (`src`) with the largest `flow` into each of the top `k` vertices (`id`).

    `flow` is the source's rank times the fraction of its out-edges that point to `id`.
    """
    links = graph.links
    ranks = compute_indexed_ranks(graph, {RANK_COLUMN: RESET_PROB})
    top_vertices = broadcast(top_ranked(ranks, k).select(col("id").alias("dst")))
    sources = (
        links.groupBy("src")
        .agg(F.sum("copies").alias("degree"))
        .join(ranks.withColumnRenamed("id", "src"), "src")
    )
    flow = col(RANK_COLUMN) * col("copies") / col("degree")
    # Each source has at most `k` rows after the first join, so the second join has no hot key.
    flows = (
        links.join(top_vertices, "dst")
        .join(sources, "src")
        .select(col("dst").alias("id"), "src", flow.alias("flow"))
    )
    top_flows = top_k_per_group(flows, ["id"], ranking_order("flow", "src"), n_senders)
    return graph.numbering.decode(
        top_flows.select("id", "position", "src", "flow"), "id", "src"
    )


def compare_rank_to_degree(graph: Graph) -> DataFrame:
    """Return the vertices with `pagerank`, `in_degree`, their position by each, and the position `gain`."""
    degrees = graph.links.groupBy(col("dst").alias("id")).agg(
        F.sum("copies").alias("in_degree")
    )
    ranks = compute_indexed_ranks(graph, {RANK_COLUMN: RESET_PROB})
    scores = checkpoint(ranks.join(degrees, "id", "left").fillna({"in_degree": 0}))
    ranked = with_rank(scores, round_score(RANK_COLUMN), "rank_position")
    ranked = with_rank(ranked, col("in_degree"), "degree_position")
    gain = col("degree_position") - col("rank_position")
    return graph.numbering.restore(ranked.withColumn("gain", gain))


def aggregate_rank_flow_by_tag(
    graph: Graph, tags: DataFrame, tag_col: str
) -> DataFrame:
    """Return `n_links` and the total rank `flow` per (`src_<tag_col>`, `dst_<tag_col>`) pair.

    Vertices with no tag, or with multiple distinct tags, are grouped under null.
    """
    links, numbering = graph.links, graph.numbering
    degrees = links.groupBy(col("src").alias("id")).agg(F.sum("copies").alias("degree"))
    vertices = (
        compute_indexed_ranks(graph, {RANK_COLUMN: RESET_PROB})
        .join(degrees, "id", "left")
        .join(numbering.encode(get_unambiguous_tags(tags, tag_col)), "id", "left")
        .select("id", tag_col, (col(RANK_COLUMN) / col("degree")).alias("per_link"))
    )
    return (
        LookupTable(vertices)
        .attach_to_ends(links, tag_col, "per_link")
        .groupBy(f"src_{tag_col}", f"dst_{tag_col}")
        .agg(
            F.sum("copies").alias("n_links"), expr("sum(copies * src_per_link) AS flow")
        )
    )


def get_unambiguous_tags(tags: DataFrame, tag_col: str) -> DataFrame:
    """Return `id` and `tag_col` for the ids that have exactly one distinct non-null tag."""
    unique_tag = when(F.min(tag_col) == F.max(tag_col), F.min(tag_col))
    return tags.groupBy("id").agg(unique_tag.alias(tag_col)).dropna()
