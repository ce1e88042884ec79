"""Tests for GRU numerics, exact token counts, and held-out gain over the unigram baseline."""

import zlib

import numpy as np
import pytest

from hopwright.llm import gru, queries
from hopwright.llm.gru import END_SYMBOL, GatedRecurrentNetwork
from hopwright.llm.language_model import score_documents, train_language_model
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_rows,
)

N_SYMBOLS, WIDTH = 40, 3


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    model = GatedRecurrentNetwork(
        rng.integers(1, 50, N_SYMBOLS) * 1.0, WIDTH, np.float64
    )
    model.vector[:] = rng.normal(0, 0.7, len(model.vector))
    return model


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, N_SYMBOLS, (7, 4))
    state = rng.normal(0, 0.5, (WIDTH, 4))
    symbols[3, 1] = END_SYMBOL
    gradient = np.zeros_like(network.vector)
    initial_params = network.vector.copy()
    network.run(symbols[:-1], symbols[1:], state, gradient)

    def loss(delta):
        network.vector[:] = initial_params + delta
        return -network.run(symbols[:-1], symbols[1:], state)[0].sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(initial_params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_factored_probabilities_sum_to_one(network):
    all_symbols = np.arange(N_SYMBOLS)[None]
    scores, _ = network.run(
        np.full_like(all_symbols, 7), all_symbols, np.full((WIDTH, N_SYMBOLS), 0.3)
    )
    assert np.exp(scores).sum() == pytest.approx(1)


def test_score_is_independent_of_window_size_and_batching(network, monkeypatch):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, N_SYMBOLS, n), END_SYMBOL)
        for n in (0, 70, 3, 45, 0, 60, 17)
    ]
    batched = network.score(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    monkeypatch.setattr(gru, "WINDOW", 1000)
    unbatched = [
        network.score(sequence, np.array([len(sequence)]))[0] for sequence in sequences
    ]
    assert batched == pytest.approx(unbatched)


def test_training_learns_long_range_dependency():
    first_symbols = np.random.default_rng(4).integers(1, 3, 8000)
    stream = np.concatenate(
        [[first, 3, 3, 3, first, END_SYMBOL] for first in first_symbols]
    )
    network = GatedRecurrentNetwork(np.bincount(stream) * 1.0, 8)
    network.train(iter([stream] * 3))
    match_score, mismatch_score = network.score(
        np.array([1, 3, 3, 3, 1, 0, 1, 3, 3, 3, 2, 0]), np.array([6, 6])
    )
    assert match_score > np.log(0.3) and mismatch_score < np.log(0.02)


def test_counts_are_exact_for_edge_cases_and_words_beyond_broadcast_limit(spark, large):
    train_rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text(1, 300).title())]
    rows = [*train_rows, (2, generate_text(2, 200)), (3, "unknown " * 50)]
    model = train_language_model(
        make_documents_df(spark, train_rows), own_symbols=5, broadcast_words=9
    )
    scores = score_documents(make_documents_df(spark, rows), model)
    assert_rows_equal(
        scores.filter("score < 0").drop("score"),
        brute_force.unigram_scores(train_rows, rows),
    )


def test_shared_symbol_probability_is_split_by_word_count(spark):
    train_df = make_documents_df(spark, [(1, "a a a a a cat cat cat cut")])
    model = train_language_model(train_df, own_symbols=1)
    scores = score_documents(
        make_documents_df(spark, [(1, "cat"), (2, "cut"), (3, "cot")]), model
    )
    p_cat, p_cut, p_unknown = (10 ** row["score"] for row in sorted(scores.collect()))
    symbols = model.vocabulary.value.read([b"cat"]).sequences()
    (p_symbol,) = np.exp(model.network.score(symbols, np.array([2])))
    assert p_cat + p_cut + p_unknown == pytest.approx(p_symbol, 1e-4)
    assert (p_cat / p_unknown, p_cut / p_unknown) == pytest.approx((4, 2), 1e-4)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_documents_df(spark, []))
    scores = score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert_rows_equal(scores.drop("score"), [(1, 3, 0, 0, 0.0)])


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = queries.language_model_scores(spark, medium_data)
    assert_rows_equal(
        scores.drop("held_out", "score"), brute_force.unigram_scores(train_rows, rows)
    )
    held_out = scores.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(train_rows)
    # Only fully in-vocabulary texts are comparable: the unigram baseline assigns the same
    # probability to every out-of-vocabulary word.
    in_vocab_rows = [row for row in held_out if row["n_known"] == row["n_tokens"]]
    assert sum(row["score"] for row in in_vocab_rows) > 0.97 * sum(
        row["base_score"] for row in in_vocab_rows
    )
