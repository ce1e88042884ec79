"""Semi-supervised topic classification by random walks from labelled vertices (Lin and Cohen)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, log, min_by, struct

from hopwright.functions.scores import round_score
from hopwright.graph import Graph
from hopwright.learning.evaluation import Evaluation, evaluate
from hopwright.operators.pagerank import RANK_COLUMN
from hopwright.operators.personalized import restart_walk
from hopwright.operators.rankings import get_unambiguous_tags
from hopwright.plans.lineage import checkpoint

RESET_PROB = 0.15
ITERATIONS = 5


def evaluate_topic_prediction(
    graph: Graph, tags: DataFrame, held_out: Column
) -> Evaluation:
    """Assign each vertex the topic with the highest personalized PageRank, and report accuracy.

    Walks restart at each topic's training vertices and treat edges as undirected. A vertex is
    labelled if it has exactly one topic in `tags` (`id`, `topic`). Vertices that no walk reaches
    fall back to the most frequent training topic, which is also the baseline.

    Args:
        held_out: a condition on `id` that selects labelled vertices to hold out as the test set.

    Returns:
        The accuracy, and predictions with `id`, `topic`, `held_out` and `predicted_topic`.
    """
    indexer = graph.numbering
    labels_df = get_unambiguous_tags(tags, "topic").withColumn("held_out", held_out)
    encoded_labels_df = checkpoint(indexer.encode(labels_df))
    train_df = encoded_labels_df.filter(~col("held_out")).select("topic", "id")
    majority_row = (
        train_df.groupBy("topic").count().orderBy(desc("count"), "topic").first()
    )
    baseline_topic = lit(majority_row and majority_row["topic"]).cast(
        tags.schema["topic"].dataType
    )

    edges = graph.ties.withColumn("copies", lit(1))
    # Round in log space so that the tiny scores of distant vertices remain distinguishable.
    top_topic = min_by("topic", struct(round_score(-log(RANK_COLUMN)), "topic"))
    walk_predictions = (
        restart_walk(
            edges, indexer.n_vertices, train_df, "topic", RESET_PROB, ITERATIONS
        )
        .groupBy("id")
        .agg(top_topic.alias("predicted_topic"))
    )
    predictions = (
        indexer.restore(encoded_labels_df.join(walk_predictions, "id", "full"))
        .fillna({"held_out": False})
        .withColumn("predicted_topic", coalesce("predicted_topic", baseline_topic))
    )
    topic = col("topic")
    return evaluate(
        predictions,
        "accuracy",
        col("predicted_topic") == topic,
        baseline_topic == topic,
    )
