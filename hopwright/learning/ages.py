"""Age prediction by ridge regression on the known ages of one-hop and two-hop neighbours."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from hopwright.graph import Graph
from hopwright.learning.evaluation import Evaluation, evaluate
from hopwright.plans.lineage import checkpoint
from hopwright.plans.skew import LookupTable

MIN_AGE, MAX_AGE = 1, 120

_RIDGE_REG_PARAM = 0.01


def get_known_ages(people: DataFrame) -> DataFrame:
    """Return each person's `id` and maximum valid `age`, or a null `age` if none is valid."""
    valid_age = when(col("age").between(MIN_AGE, MAX_AGE), col("age"))
    return people.dropna(subset="id").groupBy("id").agg(F.max(valid_age).alias("age"))


def evaluate_age_prediction(graph: Graph, held_out: Column) -> Evaluation:
    """Predict each vertex's `age` from the ages of others and compare with a median baseline.

    Args:
        held_out: a condition on `id` that selects the known ages to hold out as the test set.

    Returns:
        The mean absolute error, and predictions with `id`, `age`, `held_out` and `predicted_age`,
        which is null only if the training set is empty.
    """
    age = col("age")
    graph = Graph(
        graph.vertices.withColumn("held_out", age.isNotNull() & held_out), graph.edges
    )
    vertices = graph.numbering.vertices
    train_df = vertices.filter(age.isNotNull() & ~col("held_out"))
    # An exact median needs only one counter per distinct age, so it uses little memory.
    median = train_df.agg(F.median("age")).first()[0]

    if median is None:
        predictions = vertices.select(
            "id", lit(None).cast("double").alias("predicted_age")
        )
    else:
        offsets = train_df.select("id", (age - median).alias("offset"))
        examples = _build_features(graph, LookupTable(offsets))
        regression = LinearRegression(
            labelCol="offset", regParam=_RIDGE_REG_PARAM, solver="normal"
        )
        model = regression.fit(examples.dropna(subset="offset"))
        clipped_age = least(
            greatest(median + col("prediction"), lit(MIN_AGE)), lit(MAX_AGE)
        )
        predictions = model.transform(examples).select(
            "id", clipped_age.alias("predicted_age")
        )

    errors = F.abs(col("predicted_age") - age), F.abs(lit(median) - age)
    return evaluate(
        graph.numbering.restore(predictions), "mean absolute error", *errors
    )


def _build_features(graph: Graph, offsets: LookupTable) -> DataFrame:
    """Return each vertex's `offset` from the median, if known, and `features` that exclude it."""
    one_hop_lookup = LookupTable(
        offsets.attach(graph.ties, {"dst": "id"}, offset="offset")
        .groupBy(col("src").alias("id"))
        .agg(
            count("*").alias("n_near"),
            F.sum("offset").alias("sum_near"),
            F.median("offset").alias("median_near"),
        )
    )
    two_hop_df = (
        one_hop_lookup.attach(
            graph.ties, {"dst": "id"}, n_near="n_near", sum_near="sum_near"
        )
        .groupBy(col("src").alias("id"))
        .agg(
            count("*").alias("n_echoes"),
            F.sum("n_near").alias("n_far"),
            F.sum("sum_near").alias("sum_far"),
        )
    )
    neighbour_stats = (
        graph.numbering.ids.join(one_hop_lookup.table, "id", "left")
        .join(two_hop_df, "id", "left")
        .fillna(0)
        .join(offsets.table, "id", "left")
    )
    # Two-hop totals include a vertex's own age once per neighbour; subtract it to avoid leakage.
    n_self_paths = when(isnotnull("offset"), col("n_echoes")).otherwise(0)
    n_far = col("n_far") - n_self_paths
    sum_far = col("sum_far") - n_self_paths * zeroifnull("offset")
    n_near = col("n_near")
    sum_near = col("sum_near")
    # Pseudocounts shrink small-sample means towards the global median.
    features = {
        "near_mean": sum_near / (n_near + 0.5),
        "near_median": col("median_near") * n_near / (n_near + 0.5),
        "far_mean": sum_far / (n_far + 1),
        "far_mean_if_few_near": sum_far / (n_far + 1) / (n_near + 1),
    }
    features_df = checkpoint(
        neighbour_stats.withColumns(features).select("id", "offset", *features)
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        features_df
    )
