"""The dense features that toxicity is judged by, computed inside a task."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from hopwright.llm.words import (
    ALPHANUMERIC,
    NON_ASCII,
    Words,
    make_byte_table,
    hash_spans,
    join_texts,
    byte_mask,
)

# Common insults in English, German, French and Spanish. The lexicons proper are learned.
INSULTS = """
    dumb fool idiot idiots imbecile jerk loser losers moron morons stupid
    blöd depp dummkopf trottel vollidiot
    abruti connard crétin débile imbécile
    estúpido gilipollas idiota imbécil tonto
""".split()

# Second-person pronouns of the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself u ur
    dein deine dich dir du euch
    toi ton tu vous votre
    tú usted ustedes vosotros
""".split()

# Characters that stand in for letters, and the letters that they are read as.
_DISGUISES = b"013457@$!*"
_DISGUISED = b"oieastasiu"

STEM_BYTES = 4
PROXIMITY_WINDOW_WORDS = 4

_LEXICON_FEATURES = ("density", "distinct", "strongest", "weight", "weight_density")
FEATURE_NAMES = (
    "log_words",
    "insult_density",
    *(f"word_{name}" for name in _LEXICON_FEATURES),
    *(f"stem_{name}" for name in _LEXICON_FEATURES),
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_IS_LETTER = make_byte_table(string.ascii_letters.encode() + NON_ASCII)
_IS_UPPERCASE = make_byte_table(string.ascii_uppercase.encode())
_IS_EMPHASIS = make_byte_table(b"!?")
_IS_OBFUSCATION_CHAR = make_byte_table(_DISGUISES)
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(_DISGUISES, _DISGUISED), np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of words and stems, with their weights in several editions.

    `weights` has one row per edition and one column per term, and then one of zeros.
    """

    terms: pd.Index
    weights: np.ndarray


class Terms:
    """The words of some texts, with disguised letters read as letters, and their stems.

    Attributes:
        owners, words, stems: for each word, its text and the hashes of it and of its first bytes.
        n_words, n_disguised, n_capitals, n_emphasis: counts per text.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        data, starts = join_texts(texts)
        is_letter = byte_mask(data, _IS_LETTER)
        suspects = np.flatnonzero(byte_mask(data, _IS_OBFUSCATION_CHAR))
        disguised = suspects[is_letter[suspects - 1] & is_letter[suspects + 1]]
        plain = np.frombuffer(data, np.uint8).copy()
        plain[disguised] = _DEOBFUSCATION_TABLE[plain[disguised]]
        found = Words(
            [plain[a : b - 1].tobytes() for a, b in pairwise(starts)], ALPHANUMERIC
        )

        def per_text(places: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(places, starts))

        self.owners = found.owners()
        self.words = found.hashes().view(np.int64)
        stem_lengths = np.minimum(found.lengths, STEM_BYTES)
        self.stems = ~hash_spans(found.data, found.starts, stem_lengths).view(np.int64)
        self.n_words = found.counts
        self.n_disguised = per_text(disguised)
        self.n_capitals = per_text(np.flatnonzero(byte_mask(data, _IS_UPPERCASE)))
        self.n_emphasis = per_text(np.flatnonzero(byte_mask(data, _IS_EMPHASIS)))

    def first_uses(self, places: np.ndarray) -> np.ndarray:
        """Those of `places` whose word stands at no earlier one of them in the same text."""
        return places[~pd.Index(self.words[places] + self.owners[places]).duplicated()]


def extract_features(
    texts: Sequence[bytes], lexicon: Lexicon, editions: np.ndarray
) -> np.ndarray:
    """One row of `FEATURES` per text, each by its own edition of the lexicon."""
    terms = Terms(texts)
    n_texts = len(texts)
    owners = terms.owners
    n_words = np.maximum(terms.n_words, 1)

    def total(places: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owners[places], weights, n_texts)

    def weigh(hashes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        entries = lexicon.terms.get_indexer(hashes)

        def weights_at(places: np.ndarray) -> np.ndarray:
            return lexicon.weights[editions[owners[places]], entries[places]]

        hits = np.flatnonzero(entries >= 0)
        hits = hits[weights_at(hits) > 0]
        distinct = terms.first_uses(hits)
        strongest = np.zeros(n_texts)
        np.maximum.at(strongest, owners[distinct], weights_at(distinct))
        weight = total(distinct, weights_at(distinct))
        return hits, [
            total(hits) / n_words,
            total(distinct),
            strongest,
            weight,
            weight / n_words,
        ]

    insults = _find_term_positions(INSULTS, terms)
    addresses = _find_term_positions(SECOND_PERSON_PRONOUNS, terms)
    word_hits, word_features = weigh(terms.words)
    _, stem_features = weigh(terms.stems)
    offences = np.union1d(insults, word_hits)
    n_bytes = np.maximum([len(text) for text in texts], 1)
    columns = [
        np.log1p(terms.n_words),
        total(insults) / n_words,
        *word_features,
        *stem_features,
        total(addresses) / n_words,
        total(offences, _proximity_scores(offences, addresses, owners)),
        terms.n_capitals / n_bytes,
        terms.n_emphasis / n_words,
        terms.n_disguised / n_words,
    ]
    return np.column_stack(columns)


def _find_term_positions(listed: Sequence[str], terms: Terms) -> np.ndarray:
    hashes = pd.Index(Words([" ".join(listed).encode()]).hashes().view(np.int64))
    return np.flatnonzero(hashes.get_indexer(terms.words) >= 0)


def _proximity_scores(
    places: np.ndarray, others: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """1 over the distance from each place to the nearest of `others` in its text, if near."""
    closeness = np.zeros(len(places))
    for distance in range(PROXIMITY_WINDOW_WORDS, 0, -1):
        for neighbours in (places - distance, places + distance):
            same_text = owners.take(neighbours, mode="clip") == owners[places]
            closeness[np.isin(neighbours, others) & same_text] = 1 / distance
    return closeness
