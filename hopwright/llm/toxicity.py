"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicons used for the features are also learned from the labels. To avoid target leakage, each
example's features are computed out-of-fold, from a lexicon version fitted without its fold. The
calibration folds are held out from tree training and used to calibrate the scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from hopwright.llm.batches import apply_text_udf, slice_by_bytes
from hopwright.llm.frames import materialize, to_utf8_bytes
from hopwright.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    Terms,
    extract_features,
)

MAX_EXAMPLES = 50_000
MAX_LEXICON_TERMS = 4096
THRESHOLD = 0.7

N_TREES = 30
TREE_DEPTH = 3

_N_FOLDS = 8
_CALIBRATION_FOLDS = (0, 1)
_MIN_TOXIC_COUNT = 3

# Additive smoothing: the pseudo-count added to each term, split by the corpus toxicity rate.
_PRIOR_COUNT = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """The result of `fit_toxicity_model`. `trees` is None unless both classes were present."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the texts in `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `max_examples` labels are used, sampled by id hash. Other label values and null ids are
    ignored. Identical texts are deduplicated, and conflicting labels resolve to toxic. If a class
    is missing, the model scores every text with the toxic rate of the examples, or 0 if none exist.
    """
    sampled_labels = (
        labels.where(col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", to_utf8_bytes().cast("string").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", pmod(xxhash64("text"), lit(_N_FOLDS))),
        "toxicity-examples",
    )
    is_train = ~col("fold").isin(*_CALIBRATION_FOLDS)
    toxic_share, train_toxic_share = examples.agg(
        avg("label"), avg(when(is_train, col("label")))
    ).first()
    if train_toxic_share in (None, 0.0, 1.0):
        return ToxicityModel(toxic_share or 0.0)

    lexicon = _fit_lexicon(examples, toxic_share)
    features = _build_feature_vector(lexicon, col("fold")).alias("features")
    examples = materialize(
        examples.select("label", "fold", features), "toxicity-features"
    )
    booster = GBTClassifier(
        maxIter=N_TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=2, seed=0
    )
    trees = booster.fit(examples.where(is_train))
    # Anchors at 0 and 1 keep the calibration curve increasing when a class is rare in the holdout.
    anchors = examples.sparkSession.range(2).selectExpr(
        "int(id) AS label", "double(id) AS raw"
    )
    holdout = _with_raw_score(examples.where(~is_train), trees).select("label", "raw")
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
    return ToxicityModel(
        toxic_share, lexicon, trees, isotonic.fit(holdout.unionByName(anchors))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `predicted`, 1 if `score >= threshold`.

    The full `text` column is the only input, and null is treated as an empty string. Rows are
    scored independently. Existing `score` and `predicted` columns are overwritten.
    """
    rows = docs.select("text", struct("*").alias("row"))
    if model.trees is None:
        scored = rows.withColumn("score", lit(model.toxic_share))
    else:
        rows = rows.withColumn(
            "features", _build_feature_vector(model.lexicon, lit(_N_FOLDS))
        )
        scored = model.calibration.transform(_with_raw_score(rows, model.trees))
    predicted = (col("score") >= threshold).cast("int")
    row = col("row").withField("score", col("score")).withField("predicted", predicted)
    return scored.select(row.alias("row")).select("row.*")


def _build_feature_vector(lexicon: Lexicon, version: Column) -> Column:
    def compute(texts: list[bytes], versions: pa.Array) -> dict[str, Any]:
        values = extract_features(texts, lexicon, versions.to_numpy())
        return {
            "values": pa.FixedSizeListArray.from_arrays(
                values.ravel(), len(FEATURE_NAMES)
            )
        }

    return array_to_vector(
        apply_text_udf(compute, "values ARRAY<DOUBLE>", version)["values"]
    )


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn("raw", vector_to_array(col("probability"))[1])


def _fit_lexicon(examples: DataFrame, toxic_share: float) -> Lexicon:
    """Weight each term by the smoothed log-odds that a text containing it is toxic, floored at 0.

    Version `i` excludes fold `i`. The last version, used for inference, is the mean of the others.
    """

    def weight(toxic: Column, clean: Column) -> Column:
        odds = (toxic + _PRIOR_COUNT * toxic_share) / (
            clean + _PRIOR_COUNT * (1 - toxic_share)
        )
        return when((toxic >= _MIN_TOXIC_COUNT) & (odds > 1), log(odds)).otherwise(0.0)

    def count(label: int, excluded_fold: int) -> Column:
        is_included = (col("label") == label) & (col("fold") != excluded_fold)
        return F.sum(when(is_included, col("uses")).otherwise(0))

    fold_weights = array(
        *(weight(count(1, fold), count(0, fold)) for fold in range(_N_FOLDS))
    )
    top_terms = (
        examples.select(to_utf8_bytes().alias("text"), "label", "fold")
        .mapInArrow(_count_terms, "term BIGINT, label INT, fold BIGINT, uses BIGINT")
        .groupBy("term")
        .agg(fold_weights.alias("weights"))
        .where(array_max("weights") > 0)
        .orderBy(desc(array_max("weights")), "term")
        .take(MAX_LEXICON_TERMS)
    )
    weights = np.array([*(row["weights"] for row in top_terms), [0.0] * _N_FOLDS]).T
    terms = pd.Index([row["term"] for row in top_terms], np.int64)
    return Lexicon(terms, np.vstack([weights, weights.mean(axis=0)]))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and stems by label and fold. Each distinct word counts once per text."""
    for batch in batches:
        for (label, fold), group in batch.to_pandas().groupby(["label", "fold"]):
            texts = pa.array(group["text"], pa.binary())
            term_hashes = []
            for chunk in slice_by_bytes(texts):
                terms = Terms(texts[chunk].to_pylist())
                first_positions = terms.first_uses(np.arange(len(terms.words)))
                term_hashes += [
                    terms.words[first_positions],
                    terms.stems[first_positions],
                ]
            hashes, counts = np.unique(np.concatenate(term_hashes), return_counts=True)
            labels = np.full_like(hashes, label, np.int32)
            folds = np.full_like(hashes, fold)
            yield pa.record_batch(
                {"term": hashes, "label": labels, "fold": folds, "uses": counts}
            )
