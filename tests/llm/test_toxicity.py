"""Tests for toxicity feature extraction and classifier accuracy on held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pytest

from hopwright.llm import queries
from hopwright.llm.toxicity import fit_toxicity_model, score_toxicity
from hopwright.llm.toxicity_features import FEATURE_NAMES, Lexicon, extract_features
from tests.build import table
from tests.compare import assert_rows_equal, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dir,
    make_documents_df,
    generate_text,
    read_rows,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def sample_scores(spark, medium_data):
    return collect_by_key(queries.toxicity_scores(spark, medium_data), "doc_id")


def test_extract_features_returns_expected_values():
    # The insults are synthetic test data.
    texts = [b"You are an ID1OT!!", b"", b"nice to meet you", b"fool"]
    values = extract_features(
        texts, Lexicon(pd.Index([], np.int64), np.zeros((1, 1))), np.zeros(4, int)
    )
    features = dict(zip(FEATURE_NAMES, values.T.tolist(), strict=True))
    assert features["insult_density"] == [1 / 4, 0, 0, 1]
    assert features["second_person_density"] == [1 / 4, 0, 1 / 4, 0]
    assert features["second_person_proximity"] == [1 / 3, 0, 0, 0]
    assert features["capitals_rate"] == [5 / 18, 0, 0, 0]
    assert features["punctuation_rate"] == [2 / 4, 0, 0, 0]
    assert features["obfuscation_rate"] == [1 / 4, 0, 0, 0]


def test_learns_new_insult_and_detects_it_at_end_of_long_text(spark):
    rows = [
        (n, generate_text(n, 30 + n) + " you snarfle" * (n % 4 == 0))
        for n in range(160)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)]
    labels += [(0, 0), (None, 1), (9001, 0), (9002, None)]
    model = fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        table(spark, LABEL_SCHEMA, labels),
        150,
    )
    unseen_rows = [
        (1, generate_text("x", 20_000) + " you SN4RFLE"),
        (2, generate_text("y", 50)),
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, unseen_rows + EDGE_CASE_DOCUMENTS), model
    )
    actual_df = scored_df.where("score BETWEEN 0 AND 1").select(
        "doc_id", "features", "predicted"
    )
    assert_rows_equal(
        actual_df,
        [(n, "extra", int(n == 1)) for n, _ in unseen_rows + EDGE_CASE_DOCUMENTS],
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(9004, 0)], 0.0), ([(9004, 1)], 1.0)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    )
    assert_rows_equal(
        scored_df.select("score", "predicted"),
        [(score, int(score))] * len(EDGE_CASE_DOCUMENTS),
    )


def test_held_out_predictions_are_accurate_and_calibrated(sample_scores, medium_data):
    labels = read_rows(medium_data, "labels", "doc_id", "toxic")
    held_out = [
        (toxic, *sample_scores[doc_id][1:])
        for doc_id, toxic in labels
        if sample_scores[doc_id][0]
    ]
    y_true, scores, y_pred = np.array(held_out).T
    assert 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.85
    assert np.mean((scores - y_true) ** 2) <= 0.3 * y_true.var()


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, sample_scores, medium_data, tmp_path
):
    labels = [
        (doc_id, 0, 1 - toxic if zlib.crc32(str(doc_id).encode()) % 3 == 1 else toxic)
        for doc_id, toxic in read_rows(medium_data, "labels", "doc_id", "toxic")
    ]
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    modified_dir = write_corpus_dir(spark, tmp_path, documents=rows, labels=labels)
    expected = [(doc_id, *values) for doc_id, values in sample_scores.items()]
    assert_rows_equal(queries.toxicity_scores(spark, modified_dir), expected)
