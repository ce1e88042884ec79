"""Queries for PageRank and related algorithms: scores, top-k rankings and parameter tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwright.jobs.resumable import resumable_pagerank
from hopwright.operators import hubs, link_changes, personalized, rankings, sweep
from hopwright.operators import pagerank as ranks
from hopwright.sources.outputs import (
    resolve_output_dir,
    read_sweep_report,
    write_sweep_report,
)
from hopwright.sources.tables import (
    FOLLOW,
    FRIEND,
    read_link_graph,
    read_social_graph,
    read_table,
    read_weighted_graph,
)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's PageRank, at reset probability 0.1 after 35 iterations."""
    return ranks.pagerank(read_link_graph(spark, data_dir, names=True))


def pagerank_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 articles by PageRank, in rank order."""
    top_articles = rankings.top_ranked(pagerank(spark, data_dir))
    return top_articles.select("position", "id", "name", "pagerank")


def pagerank_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link with its transition weight, the fraction of its source's rank it carries."""
    weights = ranks.transition_weights(read_link_graph(spark, data_dir))
    return weights.select("src", "dst", "relationship", "weight")


def pagerank_to_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank to within 0.1% of its converged value."""
    return ranks.pagerank_to_tolerance(
        read_link_graph(spark, data_dir), tolerance=0.001
    )


def pagerank_by_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank separately over friend edges and follow edges."""
    graph = read_social_graph(spark, data_dir, attributes=True)
    ranked = ranks.pagerank_per_layer(graph, "relationship", [FRIEND, FOLLOW])
    return ranked.select("relationship", "id", "name", "age", "pagerank")


def pagerank_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run PageRank on the weighted graph, stop after 20 iterations, then resume to completion."""
    output_dir = resolve_output_dir(spark, output_dir, "resumable-pagerank")
    resumable_pagerank(read_weighted_graph(spark, data_dir), output_dir, stop_after=20)
    return resumable_pagerank(read_weighted_graph(spark, data_dir), output_dir)


def rank_change_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank before and after applying the link change feed."""
    events = read_table(spark, data_dir, "link_events")
    return link_changes.compute_rank_changes(read_link_graph(spark, data_dir), events)


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's HITS hub and authority scores."""
    return hubs.hubs_and_authorities(read_link_graph(spark, data_dir))


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank from each source article."""
    sources = read_table(spark, data_dir, "rank_sources")
    return personalized.personalized_pagerank(read_link_graph(spark, data_dir), sources)


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, using each topic's tagged articles as the seed set."""
    tags = read_table(spark, data_dir, "article_topics")
    return personalized.group_pagerank(read_link_graph(spark, data_dir), tags, "topic")


def personalized_pagerank_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's closely related articles by personalized PageRank, accurate to 0.01."""
    return personalized.all_sources_pagerank(read_link_graph(spark, data_dir))


def top_articles_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 articles by PageRank for each topic."""
    tags = read_table(spark, data_dir, "article_topics")
    top_articles = rankings.top_ranked_per_tag(pagerank(spark, data_dir), tags, "topic")
    return top_articles.select("topic", "position", "id", "name", "pagerank")


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five articles that contribute the most rank to each of the top 20 articles."""
    return rankings.top_contributors(read_link_graph(spark, data_dir))


def rank_vs_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's position by PageRank and by in-degree, and their difference."""
    return rankings.compare_rank_to_degree(read_link_graph(spark, data_dir))


def topic_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate link counts and rank flow by source and destination topic."""
    tags = read_table(spark, data_dir, "article_topics")
    return rankings.aggregate_rank_flow_by_tag(
        read_link_graph(spark, data_dir), tags, "topic"
    )


def rank_l2_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 distance between the article ranks after 5 and 10 iterations."""
    graph = read_link_graph(spark, data_dir)
    return sweep.l2_distance(
        *ranks.pagerank_snapshots(graph, ranks.RESET_PROB, [5, 10])
    )


def pagerank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change of the ranks at reset probability 0.3 per five iterations, until it is small."""
    log = sweep.sweep(read_link_graph(spark, data_dir), [0.3])
    return log.select("iter", "max_iter", "delta_iter", "converged")


def pagerank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep eight reset probabilities and report each one's convergence and effect on the ranks."""
    return sweep.sweep(read_link_graph(spark, data_dir)).drop("elapsed_ms")


def rank_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measured time of one ranking at each reset probability and number of iterations."""
    log = sweep.timed_sweep(read_link_graph(spark, data_dir))
    return log.select("reset_prob", "max_iter", "elapsed_ms", "delta_iter")


def sweep_parameter_choice(
    spark: SparkSession, data_dir: str, time_budget_ms: int | None = None
) -> DataFrame:
    """Each reset probability's iterations, time and effect, with one row marked as recommended."""
    log = sweep.timed_sweep(
        read_link_graph(spark, data_dir), time_budget_ms=time_budget_ms
    )
    return sweep.recommend_settings(log, time_budget_ms)


def sweep_top_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the ranks and their top 20 depend on the reset probability."""
    return sweep.top_k_stability(read_link_graph(spark, data_dir))


def sweep_report_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a parameter sweep on the social graph, write a TSV report, and read it back."""
    path = f"{resolve_output_dir(spark, output_dir, 'sweep')}/sweep_report"
    write_sweep_report(sweep.sweep(read_social_graph(spark, data_dir)), path)
    return read_sweep_report(spark, path).drop("elapsed_ms")
