"""The vocabulary of a training corpus: word counts and the mapping from words to model symbols.

The most frequent words get a dedicated symbol. All other words, including out-of-vocabulary ones,
share a symbol per shape: a hash bucket of the first and last byte. Words are identified by a
64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from hopwright.llm.gru import END_SYMBOL
from hopwright.llm.words import Words

N_SHAPES = 1021

# Symbol id layout: `END_SYMBOL`, then the shapes, then the words with a dedicated symbol.
FIRST_SHAPE_ID = END_SYMBOL + 1
FIRST_WORD_ID = FIRST_SHAPE_ID + N_SHAPES


class Tokens(NamedTuple):
    """A tokenized batch of texts. `entries` holds vocabulary indices, or -1 for unknown words."""

    words: Words
    hashes: np.ndarray
    entries: np.ndarray
    symbols: np.ndarray

    def sequences(self) -> np.ndarray:
        """Return the concatenated symbols of all texts, with `END_SYMBOL` after each text."""
        return np.insert(
            self.symbols.astype(np.uint16), self.words.bounds[1:], END_SYMBOL
        )


@dataclass(frozen=True)
class Vocabulary:
    """Counts for a bounded number of the most frequent words, plus corpus-wide totals.

    Attributes:
        hashes, counts: the most frequent words, in descending order of count.
        n_own: the number of those words that have a dedicated symbol.
        frequencies: per symbol, the sum of its word counts with add-one smoothing. Each shape gets
            one extra count for all of its out-of-vocabulary words.
        n_texts, n_tokens, n_distinct: the number of training texts, of tokens (words and end
            markers), and of distinct tokens.
    """

    hashes: pd.Index
    counts: np.ndarray
    n_own: int
    frequencies: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def read(self, texts: list[bytes]) -> Tokens:
        """Tokenize texts and look up each word in the vocabulary."""
        words = Words(texts)
        hashes = words.hashes().view(np.int64)
        indices = self.hashes.get_indexer(hashes)
        has_own_symbol = (indices >= 0) & (indices < self.n_own)
        symbols = np.where(
            has_own_symbol,
            FIRST_WORD_ID + indices,
            FIRST_SHAPE_ID + compute_word_shapes(words),
        )
        return Tokens(words, hashes, indices, symbols)


def compute_word_shapes(words: Words) -> np.ndarray:
    """Return the shape bucket of each word, in the range `[0, N_SHAPES)`."""
    data = np.frombuffer(words.data, np.uint8)
    first_bytes = data[words.starts]
    last_bytes = data[words.starts + words.lengths - 1]
    return (first_bytes.astype(np.int32) * 131 + last_bytes) % N_SHAPES
