"""Score whole documents with a GRU language model trained on the corpus.

Text is split on ASCII whitespace with A-Z lowercased, and each text gets one end-of-text token. The
network predicts symbols (see `vocabulary`). Words that share a symbol split its probability in
proportion to their add-one smoothed counts, so every word in the corpus has its own probability.

Counts of the most frequent words are broadcast. Rarer words are joined against the full count table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    inline,
    lit,
    log10,
    log2,
    pmod,
    xxhash64,
    zeroifnull,
)

from hopwright.llm.batches import broadcast, build_list_array, slice_by_bytes
from hopwright.llm.frames import materialize_with_row_ids, materialize, to_utf8_bytes
from hopwright.llm.gru import END_SYMBOL, GatedRecurrentNetwork
from hopwright.llm.vocabulary import (
    FIRST_SHAPE_ID,
    FIRST_WORD_ID,
    Vocabulary,
    compute_word_shapes,
)
from hopwright.llm.words import Words
from hopwright.plans.skew import skewed_join

HIDDEN_SIZE = 16
MAX_WORD_SYMBOLS = 2048
MAX_BROADCAST_WORDS = 1 << 18

# Training runs one epoch over 16 hash shards, in three rounds that end at these shard boundaries.
# In each round, every task trains on its own partition and the weights are averaged. Early rounds
# are short because the weights change quickly, and the learning rate decays each round.
_ROUND_BOUNDARIES = (1, 4, 16)
_ROUND_LEARNING_RATES = (0.03, 0.02, 0.01)

_AVERAGING_BLOCK_SIZE = 512
_BUCKETS_PER_DOUBLING = 8
_WORD_COUNT_SLICE_BYTES = 1 << 22

_PARTIAL_SCORE_SCHEMA = """
    doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_rest DOUBLE,
    rare ARRAY<STRUCT<word: BIGINT>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and the materialized `count` of every training `word`."""

    network: GatedRecurrentNetwork
    vocabulary: Broadcast[Vocabulary]
    counts: DataFrame


def train_language_model(
    docs: DataFrame,
    hidden_size: int = HIDDEN_SIZE,
    own_symbols: int = MAX_WORD_SYMBOLS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count the words in `docs` and train a network on all texts for one epoch.

    Null text is treated as empty, duplicate rows are each counted, and empty input yields an
    untrained model.

    Args:
        hidden_size: size of the embeddings and the hidden state.
        own_symbols: number of broadcast words that get a dedicated symbol.
        broadcast_words: maximum number of word counts to broadcast; the rest are joined.
    """
    if not 0 <= own_symbols <= min(broadcast_words, (1 << 16) - FIRST_WORD_ID):
        raise ValueError(f"{own_symbols} words cannot have a symbol of their own")
    shard = pmod(xxhash64("doc_id"), lit(_ROUND_BOUNDARIES[-1]))
    texts = docs.select(to_utf8_bytes().alias("text"), shard.alias("sixteenth"))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word BIGINT, shape INT, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(
            F.min("shape").alias("shape"), F.sum("count").alias("count")
        ),
        "word-counts",
    )
    local_vocab = _build_vocabulary(counts, docs.count(), own_symbols, broadcast_words)
    vocabulary = broadcast(docs.sparkSession, local_vocab)
    network = GatedRecurrentNetwork(local_vocab.frequencies, hidden_size)
    for (start, end), rate in zip(
        pairwise((0, *_ROUND_BOUNDARIES)), _ROUND_LEARNING_RATES
    ):
        round_texts = texts.where(col("sixteenth").between(start, end - 1)).select(
            "text"
        )
        _train_round(network, round_texts, vocabulary, rate)
    return LanguageModel(network, vocabulary, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each row, resetting the hidden state between rows.

    Null or empty text is scored as a single end-of-text token. Duplicate rows and null ids are
    scored like any other row. Other columns are ignored.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
        probability under an add-one unigram baseline) and `score` (log10 probability under the model).
    """
    score_fn = partial(
        _score_batches, network=model.network, vocabulary=model.vocabulary
    )
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    partial_scores = materialize_with_row_ids(
        texts.mapInArrow(score_fn, _PARTIAL_SCORE_SCHEMA), "partial-scores"
    )
    rare_word_scores = (
        skewed_join(
            partial_scores.select("row", inline("rare")), model.counts, ["word"]
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    local_vocab = model.vocabulary.value
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_total = math.log10(local_vocab.n_tokens + local_vocab.n_distinct + 1)
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        lit(local_vocab.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )


def _build_vocabulary(
    counts: DataFrame, n_texts: int, own_symbols: int, max_words: int
) -> Vocabulary:
    shape_totals = counts.groupBy("shape").agg(F.sum("count"), count("*")).collect()
    top_words = _most_frequent_words(counts, max_words).sort_values(
        ["count", "word"], ascending=[False, True]
    )
    symbol_words = top_words[:own_symbols]
    frequencies = np.concatenate([np.ones(FIRST_WORD_ID), symbol_words["count"] + 1.0])
    frequencies[END_SYMBOL] += n_texts
    for shape, n_words, n_distinct in shape_totals:
        frequencies[FIRST_SHAPE_ID + shape] += n_words + n_distinct
    np.subtract.at(
        frequencies,
        FIRST_SHAPE_ID + symbol_words["shape"].to_numpy(),
        symbol_words["count"].to_numpy() + 1,
    )
    return Vocabulary(
        hashes=pd.Index(top_words["word"].to_numpy()),
        counts=top_words["count"].to_numpy(),
        n_own=len(symbol_words),
        frequencies=frequencies,
        n_texts=n_texts,
        n_tokens=n_texts + sum(n_words for _, n_words, _ in shape_totals),
        n_distinct=(n_texts > 0) + sum(n_distinct for _, _, n_distinct in shape_totals),
    )


def _most_frequent_words(counts: DataFrame, max_words: int) -> pd.DataFrame:
    """Return the words of the highest log-count buckets that together fit within `max_words`.

    This avoids a top-k, which would pull `max_words` rows from every partition into a single task.
    """
    bucket = floor(log2("count") * _BUCKETS_PER_DOUBLING)
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    return counts.where(bucket.isin(top_buckets)).toArrow().to_pandas()


def _train_round(
    network: GatedRecurrentNetwork,
    texts: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    rate: float,
) -> None:
    """Train on each partition, then set the network's weights to the token-weighted average."""
    train_fn = partial(
        _train_partition, start=network, vocabulary=vocabulary, rate=rate
    )
    block_means = (
        texts.mapInArrow(train_fn, "first INT, weights ARRAY<FLOAT>, n_tokens DOUBLE")
        .groupBy("first")
        .agg(Summarizer.mean(array_to_vector(col("weights")), col("n_tokens")))
    )
    for offset, mean in block_means.collect():
        network.vector[offset : offset + len(mean)] = mean.toArray()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for chunk in slice_by_bytes(batch["text"], _WORD_COUNT_SLICE_BYTES):
            words = Words(batch["text"][chunk].to_pylist())
            partial_counts.append(
                _sum_counts_by_hash(
                    words.hashes().view(np.int64), compute_word_shapes(words), None
                )
            )
        merged = _sum_counts_by_hash(*map(np.concatenate, zip(*partial_counts)))
        yield pa.RecordBatch.from_arrays(merged, ["word", "shape", "count"])


def _sum_counts_by_hash(
    hashes: np.ndarray, shapes: np.ndarray, counts: np.ndarray | None
) -> list[np.ndarray]:
    codes, distinct_hashes = pd.factorize(hashes)
    word_shapes = np.empty(len(distinct_hashes), np.int32)
    word_shapes[codes] = shapes
    return [distinct_hashes, word_shapes, np.bincount(codes, counts).astype(np.int64)]


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    start: GatedRecurrentNetwork,
    vocabulary: Broadcast[Vocabulary],
    rate: float,
) -> Iterator[pa.RecordBatch]:
    def encode_texts(texts: pa.Array) -> np.ndarray:
        tokenized = (
            vocabulary.value.read(texts[chunk].to_pylist())
            for chunk in slice_by_bytes(texts)
        )
        return np.concatenate([tokens.sequences() for tokens in tokenized])

    network = deepcopy(start)
    n_tokens = network.train(
        (encode_texts(batch["text"]) for batch in batches if len(batch)), rate
    )
    if n_tokens:
        offsets = np.arange(
            0, len(network.vector), _AVERAGING_BLOCK_SIZE, dtype=np.int32
        )
        weights = np.split(network.vector, offsets[1:])
        yield pa.record_batch(
            {
                "first": offsets,
                "weights": weights,
                "n_tokens": np.full(len(offsets), float(n_tokens)),
            }
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    network: GatedRecurrentNetwork,
    vocabulary: Broadcast[Vocabulary],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores from the broadcast counts, listing words missing from them in `rare`.

    P(token) = P(symbol) * (count + 1) / symbol frequency. `log_counts` sums the log of the
    (count + 1) factor, which the base score also uses, and `log_rest` sums the remaining log terms.
    """
    local_vocab = vocabulary.value
    log_counts = np.append(np.log10(local_vocab.counts + 1), 0)
    log_frequencies = np.log10(local_vocab.frequencies)
    log_end_frequency = log_frequencies[END_SYMBOL]
    for batch in filter(len, batches):
        chunk_scores, sequences = [], []
        for chunk in slice_by_bytes(batch["text"]):
            tokens = local_vocab.read(batch["text"][chunk].to_pylist())
            n_words = tokens.words.counts
            text_indices = tokens.words.owners()
            sum_per_text = partial(np.bincount, minlength=len(n_words))
            rare_indices = np.flatnonzero(tokens.entries < 0)
            sequences.append(tokens.sequences())
            aggregates = {
                "n_tokens": n_words + 1,
                "n_known": n_words
                - sum_per_text(text_indices[rare_indices])
                + (local_vocab.n_texts > 0),
                "log_counts": sum_per_text(text_indices, log_counts[tokens.entries])
                + log_end_frequency,
                "log_rest": -sum_per_text(text_indices, log_frequencies[tokens.symbols])
                - log_end_frequency,
                "rare": build_list_array(
                    text_indices[rare_indices],
                    len(n_words),
                    word=tokens.hashes[rare_indices],
                ),
            }
            chunk_scores.append(pa.record_batch(aggregates))
        scores = pa.concat_batches(chunk_scores)
        log_probs = network.score(
            np.concatenate(sequences), scores["n_tokens"].to_numpy()
        )
        columns = {
            "doc_id": batch["doc_id"],
            **{name: scores[name] for name in scores.column_names},
        }
        log_rest = scores["log_rest"].to_numpy() + log_probs / math.log(10)
        yield pa.record_batch(columns | {"log_rest": log_rest})
