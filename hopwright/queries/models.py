"""Topic, age and link prediction, and embeddings. Evaluation scores are written to `summary`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring

from hopwright.graph import Graph
from hopwright.learning.ages import get_known_ages, evaluate_age_prediction
from hopwright.learning.embeddings import embed_vertices
from hopwright.learning.evaluation import Evaluation
from hopwright.learning.friendships import evaluate_friendship_prediction
from hopwright.learning.topics import evaluate_topic_prediction
from hopwright.sources.outputs import resolve_output_dir, write_summary
from hopwright.sources.tables import (
    FRIEND,
    is_relationship,
    read_link_graph,
    read_raw_social_graph,
    read_table,
)


def article_topic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each article's topic, holding out tagged articles whose id ends in 0 or 5."""
    tags = read_table(spark, data_dir, "article_topics")
    result = evaluate_topic_prediction(
        read_link_graph(spark, data_dir), tags, _last_char("id").isin("0", "5")
    )
    predictions = _write_model_summary(result, output_dir, "topic-model")
    return predictions.select("id", "held_out", "predicted_topic")


def age_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each person's age from their friends, holding out ids that end in 0, 1 or 2."""
    result = evaluate_age_prediction(
        _read_friend_graph(spark, data_dir), _last_char("id").isin("0", "1", "2")
    )
    return _write_model_summary(result, output_dir, "age-model").select(
        "id", "held_out", "predicted_age"
    )


def friend_link_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each person's ten most likely missing friends.

    Pairs whose ids end in the same character are held out for evaluation.
    """
    result = evaluate_friendship_prediction(
        _read_friend_graph(spark, data_dir), _last_char("src") == _last_char("dst")
    )
    return _write_model_summary(result, output_dir, "friend-model")


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed articles as 32-dimensional unit vectors; closely linked ones have a high dot product."""
    return embed_vertices(read_link_graph(spark, data_dir))


def _read_friend_graph(spark: SparkSession, data_dir: str) -> Graph:
    raw_graph = read_raw_social_graph(spark, data_dir)
    return Graph(
        get_known_ages(raw_graph.vertices),
        raw_graph.edges.filter(is_relationship(FRIEND)),
    )


def _last_char(column: str) -> Column:
    return substring(column, -1, 1)


def _write_model_summary(
    result: Evaluation, output_dir: str | None, model_name: str
) -> DataFrame:
    spark = result.predictions.sparkSession
    write_summary(
        spark,
        [str(result)],
        f"{resolve_output_dir(spark, output_dir, model_name)}/summary",
    )
    return result.predictions
