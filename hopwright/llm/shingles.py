"""Word shingling and Jaccard similarity for comparing texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hopwright.llm.words import Words, hash_ngrams


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard similarity of their shingle sets is at least `percent`%.

    Attributes:
        shingle_words: the number of consecutive words in a shingle.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
        `shingle_words` words yields a single shingle, or none if it has no words.
        """
        words = Words(texts)
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngram_hashes[start : end - self.shingle_words + 1])
                sets.append(
                    np.concatenate(
                        [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                    )
                )
            else:
                sets.append(hash_ngrams(word_hashes[start:end], max(end - start, 1)))
        return sets

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes that share `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def intersection_size(left: Column, right: Column) -> Column:
    """Return the intersection size of two shingle sets stored as binary-encoded arrays."""

    def count_overlap(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        counts = []
        for left_set, right_set in zip(left_sets, right_sets):
            merged = np.sort(
                np.frombuffer(left_set.as_py() + right_set.as_py(), np.uint64)
            )
            counts.append(np.count_nonzero(merged[1:] == merged[:-1]))
        return pa.array(counts, pa.int64())

    return arrow_udf(count_overlap, "BIGINT")(left, right)
