"""Link prediction for friendships.

Training is self-supervised: a sample of the observed friendships is masked, and a logistic
regression is fitted to distinguish those from other friend-of-friend pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from hopwright.graph import Graph
from hopwright.learning.evaluation import Evaluation
from hopwright.operators.degrees import undirected_degrees
from hopwright.operators.suggestions import CandidateRanking, generate_candidates
from hopwright.plans.lineage import checkpoint, checkpoint_and_measure
from hopwright.plans.ordering import top_k_per_group
from hopwright.plans.skew import LookupTable

UNKNOWN_AGE = -1
LARGE_AGE_GAP = 20

# Log-odds are stored as fixed-point integers (millionths), so that sums and ties are exact.
SCORE_SCALE = 1_000_000

_TRAINING_EDGE_ONE_IN = 8


@dataclass(frozen=True)
class FriendshipModel(CandidateRanking):
    """Coefficients for the log-odds of a friendship. The defaults rank by cosine similarity."""

    log_common: float = 1.0
    log_degree: float = -0.5
    age_gap: float = 0.0
    age_unknown: float = 0.0
    intercept: float = 0.0

    def of_common(self, n_common: Column) -> Column:
        return _to_fixed_point(self.log_common * log(n_common))

    def of_degree(self, degree: Column) -> Column:
        return _to_fixed_point(self.log_degree * log(degree))

    def of_kinds(self, src_age: Column, dst_age: Column) -> Column:
        gap, is_unknown = _age_features(src_age, dst_age)
        return _to_fixed_point(self.age_gap * gap + self.age_unknown * is_unknown)


def fit_friendship_model(graph: Graph, k: int = 10) -> FriendshipModel | None:
    """Fit the model, or return None if there are no positive or no negative examples.

    The training examples are all pairs with a non-hub friend in common, plus about `k` pairs per
    person whose only common friends are hubs.
    """
    pair_hash = xxhash64(least("src", "dst"), greatest("src", "dst"))
    is_masked = pmod(pair_hash, lit(_TRAINING_EDGE_ONE_IN)) == 0
    features = array(
        log("n_common"),
        log("src_degree") + log("dst_degree"),
        *_age_features(col("src_kind"), col("dst_kind")),
    )
    examples, metrics = checkpoint_and_measure(
        _build_candidate_features(
            graph, graph.ties.filter(~is_masked), k, CandidateRanking()
        )
        .join(
            graph.ties.filter(is_masked).withColumn("label", lit(1.0)),
            ["src", "dst"],
            "left",
        )
        .select(zeroifnull("label").alias("label"), features.alias("features")),
        positive_share=avg("label"),
    )
    if metrics["positive_share"] in (None, 0.0, 1.0):
        return None
    examples = examples.withColumn("features", array_to_vector(col("features")))
    lr_model = LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4).fit(examples)
    log_common, *other_weights = (
        round(float(w), 4) for w in (*lr_model.coefficients, lr_model.intercept)
    )
    # Clamp at zero: an additional common friend must never lower a candidate's score.
    return FriendshipModel(max(log_common, 0.0), *other_weights)


def predict_friendships(graph: Graph, model: FriendshipModel, k: int = 10) -> DataFrame:
    """Return `id`, `candidate`, `position` and `score` for each person's top `k` predicted friends.

    The result is the top `k` over all friends of friends, with ids used only to break ties. The
    vertices must have a nullable `age` column, and the edges represent friendships.
    """
    scaled_log_odds = (
        model.of_common(col("n_common"))
        + model.of_degree(col("src_degree"))
        + model.of_degree(col("dst_degree"))
        + model.of_kinds(col("src_kind"), col("dst_kind"))
    )
    pairs = _build_candidate_features(graph, graph.ties, k, model)
    scored_df = pairs.select(
        col("src").alias("id"), col("dst").alias("candidate"), scaled_log_odds
    )
    order_by = [desc("points"), "candidate"]
    top_k_df = top_k_per_group(
        scored_df.toDF("id", "candidate", "points"), ["id"], order_by, k
    )
    score = 1 / (1 + exp(-model.intercept - col("points") / SCORE_SCALE))
    predictions = checkpoint(
        top_k_df.select("id", "candidate", "position", score.alias("score"))
    )
    return graph.numbering.decode(predictions, "id", "candidate")


def evaluate_friendship_prediction(
    graph: Graph, hidden: Column, k: int = 10
) -> Evaluation:
    """Hold out the edges that match `hidden`, predict from the rest, and report the recall.

    The predictions are those of `predict_friendships`, plus an `is_hidden_friend` column.
    """
    pair_key = {"low": least("id", "candidate"), "high": greatest("id", "candidate")}
    hidden_edges = graph.where_edges(hidden & (col("src") != col("dst"))).known_edges
    hidden_pairs, metrics = checkpoint_and_measure(
        hidden_edges.selectExpr("src AS id", "dst AS candidate")
        .withColumns(pair_key)
        .select(*pair_key, lit(True).alias("is_hidden_friend"))
        .distinct(),
        n_hidden=count("*"),
    )
    train_graph = graph.where_edges(~hidden)
    model = fit_friendship_model(train_graph, k)
    predictions = checkpoint(
        predict_friendships(train_graph, model or FriendshipModel(), k)
        .withColumns(pair_key)
        .join(hidden_pairs, list(pair_key), "left")
        .fillna({"is_hidden_friend": False})
    )
    n_hits = predictions.filter("is_hidden_friend").select(*pair_key).distinct().count()
    n_hidden = metrics["n_hidden"]
    recall = n_hits / n_hidden if n_hidden else None
    caveat = (
        None
        if model
        else "nothing could be learned, so candidates are ranked by cosine"
    )
    metric = "share of friendships found"
    return Evaluation(
        predictions.drop(*pair_key), metric, n_hidden, recall, caveat=caveat
    )


def _build_candidate_features(
    graph: Graph, edges: DataFrame, k: int, ranking: CandidateRanking
) -> DataFrame:
    """Generate candidate pairs from `edges`, with each endpoint's degree and age (as `kind`)."""
    age = coalesce("age", lit(UNKNOWN_AGE))
    ages = graph.numbering.vertices.select("id", age.alias("kind"))
    person_lookup = LookupTable(undirected_degrees(edges).join(ages, "id"))
    pairs = generate_candidates(edges, person_lookup.table, k, ranking)
    return person_lookup.attach_to_ends(pairs, "degree", "kind", costly=True)


def _age_features(src_age: Column, dst_age: Column) -> tuple[Column, Column]:
    """Return the capped age gap and a 0/1 indicator of whether either age is unknown."""
    is_unknown = least(src_age, dst_age) == UNKNOWN_AGE
    gap = when(is_unknown, 0).otherwise(
        least(F.abs(src_age - dst_age), lit(LARGE_AGE_GAP))
    )
    return gap, is_unknown.cast("int")


def _to_fixed_point(log_odds: Column) -> Column:
    return floor(log_odds * SCORE_SCALE + 0.5)
