"""Benchmark contamination detection in training documents by winnowing (Schleimer et al., 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. A window
shared by a document and a benchmark item has the same fingerprint in both, so joining on
fingerprints gives no false negatives. Each fingerprint carries its context words, which are used to
extend a match and verify that a full window is equal. Words are compared by their 64-bit hashes.

The corpus scan emits only fingerprints that pass a Bloom filter of the benchmark fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from hopwright.llm.batches import build_list_array, apply_text_udf
from hopwright.llm.frames import (
    document_key,
    materialize_with_row_ids,
    temp_column_name,
    materialize,
)
from hopwright.llm.key_filter import broadcast_bloom_filter, may_contain
from hopwright.llm.words import ALPHANUMERIC, Words, hash_ngrams
from hopwright.plans.skew import skewed_join

WINDOW_WORDS = 10
NGRAM_WORDS = 7

_FINGERPRINT_SCHEMA = """
    n_words BIGINT,
    prints ARRAY<STRUCT<
        window: INT, fingerprint: BIGINT, position: BIGINT,
        before: ARRAY<BIGINT>, after: ARRAY<BIGINT>
    >>
"""

# Maps (window length, fingerprints, word counts of their texts) to a mask of fingerprints to keep.
FingerprintFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Report the overlap of each row of `docs` with the `text` of the `benchmark` items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word matches
    if it is part of `window` consecutive words that also occur in an item, or of a full copy of a
    shorter item. `gram` sets the length of the fingerprinted k-grams and does not affect the result.

    Null texts are treated as empty in both inputs. Duplicate document rows are each reported. Items
    with the same `item_id` count once, and an item with a null id matches words but is not listed.
    Other columns are ignored.

    Returns:
        `doc_id`, `n_words`, `n_hit`, `contaminated`, the sorted `item_ids`, and `spans`: the runs
        of matched words as zero-based `[start, end)` ranges.
    """
    contamination = _compute_contamination(docs, benchmark, window, gram)
    return contamination.select(
        "doc.doc_id", "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, with their columns unchanged."""
    join_key = temp_column_name()
    contaminated_docs = _compute_contamination(docs, benchmark, window, gram).filter(
        "contaminated"
    )
    contaminated_keys = materialize(
        contaminated_docs.select(col("doc").alias(join_key)).distinct(), "contaminated"
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "anti")
        .drop(join_key)
    )


def winnow(
    ngram_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum in each window of `width` hashes."""
    n_windows = max(len(ngram_hashes) - width + 1, 0)
    min_hashes = ngram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int16)
    for offset in range(1, width):
        shifted = ngram_hashes[offset : offset + n_windows]
        np.maximum(
            min_offsets, (shifted < min_hashes) * np.int16(offset), out=min_offsets
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    is_selected = np.zeros(len(ngram_hashes), np.bool_)
    is_selected[window_starts + min_offsets[window_starts]] = True
    return np.flatnonzero(is_selected)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    if min(window, gram) < 1:
        raise ValueError("A window and a k-gram need at least one word")
    gram = min(gram, window)
    item_fingerprint_col = apply_text_udf(
        partial(_item_fingerprints, window=window, gram=gram), _FINGERPRINT_SCHEMA
    )
    item_fingerprints = materialize(
        benchmark.select("item_id", inline(item_fingerprint_col["prints"]))
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .drop("position")
        .distinct(),
        "item-fingerprints",
    )
    windows = sorted({window, *item_fingerprints.agg(collect_set("window")).first()[0]})
    bloom_filter = broadcast_bloom_filter(item_fingerprints.select("fingerprint"))
    fingerprint_fn = partial(
        _document_fingerprints, windows=windows, gram=gram, known=bloom_filter
    )
    keyed_docs = docs.select(
        document_key().alias("doc"),
        apply_text_udf(fingerprint_fn, _FINGERPRINT_SCHEMA).alias("own"),
    )
    fingerprinted_docs = materialize_with_row_ids(
        keyed_docs.select("doc", "own.*"), "document-fingerprints"
    )

    doc_fingerprints = fingerprinted_docs.select("row", inline("prints"))
    hits = _aggregate_hits(
        skewed_join(doc_fingerprints, item_fingerprints, ["window", "fingerprint"]),
        gram,
    )
    n_hit = zeroifnull(array_size("hit")).cast("long")
    return (
        fingerprinted_docs.join(hits, "row", "left")
        .withColumns({name: coalesce(name, array()) for name in ("hit", "item_ids")})
        .withColumns(
            {
                "n_hit": n_hit,
                "contaminated": n_hit > 0,
                "spans": _group_consecutive_positions(col("hit")),
            }
        )
    )


def _aggregate_hits(matches: DataFrame, gram: int) -> DataFrame:
    """Extend the matches, then collect the matched positions (`hit`) and `item_ids` per `row`."""

    def common_prefix_length(context_col: str) -> Column:
        is_equal = zip_with(
            context_col,
            f"item_{context_col}",
            lambda a, b: coalesce(a == b, lit(False)),
        )
        return array_position(array_append(is_equal, False), False) - 1

    first_pos = col("position") - common_prefix_length("before")
    last_pos = (
        col("position") + least("window", lit(gram)) + common_prefix_length("after") - 1
    )
    return (
        matches.filter(last_pos - first_pos + 1 >= col("window"))
        .select("row", "item_id", explode(sequence(first_pos, last_pos)).alias("place"))
        .groupBy("row")
        .agg(
            sort_array(collect_set("place")).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _group_consecutive_positions(positions: Column) -> Column:
    """Collapse sorted, distinct positions into `[start, end)` spans of consecutive values."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _item_fingerprints(texts: list[bytes], window: int, gram: int) -> dict[str, Any]:
    def matches_item_window(
        window_length: int, _: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_words, window) == window_length

    return _compute_fingerprints(texts, range(1, window + 1), gram, matches_item_window)


def _document_fingerprints(
    texts: list[bytes], windows: Sequence[int], gram: int, known: Broadcast[np.ndarray]
) -> dict[str, Any]:
    def passes_bloom_filter(
        _: int, fingerprints: np.ndarray, __: np.ndarray
    ) -> np.ndarray:
        return may_contain(known.value, fingerprints)

    return _compute_fingerprints(texts, windows, gram, passes_bloom_filter)


def _compute_fingerprints(
    texts: list[bytes], windows: Sequence[int], gram: int, predicate: FingerprintFilter
) -> dict[str, Any]:
    words = Words(texts, ALPHANUMERIC)
    word_hashes = words.hashes()
    word_text_indices = words.owners()
    words_remaining = words.bounds[1:][word_text_indices] - np.arange(
        len(word_text_indices)
    )
    window_results = []
    for window in windows:
        ngram_length = min(gram, window)
        ngram_hashes = hash_ngrams(word_hashes, ngram_length)
        positions = winnow(
            ngram_hashes,
            np.flatnonzero(words_remaining >= window),
            window - ngram_length + 1,
        )
        positions = positions[
            predicate(
                window,
                ngram_hashes[positions],
                words.counts[word_text_indices[positions]],
            )
        ]
        window_results.append(
            np.stack(
                [
                    positions,
                    np.full_like(positions, window),
                    ngram_hashes[positions].view(np.int64),
                ]
            )
        )
    combined = np.concatenate(window_results, axis=1)
    positions, window_lengths, fingerprints = combined[:, np.argsort(combined[0])]
    text_indices = word_text_indices[positions]
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]
    context_offsets = np.arange(max(windows) - gram)

    def gather_context(word_indices: np.ndarray) -> pa.Array:
        """Return one list of word hashes per fingerprint, with nulls for words outside its text."""
        out_of_bounds = (word_indices < text_starts[:, None]) | (
            word_indices >= text_ends[:, None]
        )
        values = word_hashes.view(np.int64)[
            np.where(out_of_bounds, 0, word_indices).ravel()
        ]
        offsets = np.arange(len(positions) + 1, dtype=np.int32) * len(context_offsets)
        return pa.ListArray.from_arrays(
            offsets, pa.array(values, mask=out_of_bounds.ravel())
        )

    fingerprint_lists = build_list_array(
        text_indices,
        len(texts),
        window=window_lengths.astype(np.int32),
        fingerprint=fingerprints,
        position=positions - text_starts,
        before=gather_context(positions[:, None] - 1 - context_offsets),
        after=gather_context(
            (positions + np.minimum(window_lengths, gram))[:, None] + context_offsets
        ),
    )
    return {"n_words": words.counts, "prints": fingerprint_lists}
