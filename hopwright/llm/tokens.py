"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from hopwright.llm.words import Words, concat_ranges

# Cache limits for distinct words and token ids (about 70 MB). Exceeding either clears the cache.
MAX_REMEMBERED_WORDS = 2_000_000
MAX_CACHED_IDS = 10_000_000

_ENCODE_BATCH_SIZE = 256
_WHITESPACE_PROBE_TEXT = " One two,  three's\n\n4 5\t(é) .\r\nend "


class TextEncoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then tokenized once and cached by its hash, which is many times faster.
    Broadcast the encoder so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, _ = self._tokenize([_WHITESPACE_PROBE_TEXT.encode()])
        per_word_ids, _ = self._tokenize(_WHITESPACE_PROBE_TEXT.encode().split())
        self._drops_spaces = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text as a uint32 array."""
        if not self._drops_spaces:
            ids, counts = self._tokenize(texts)
            return np.split(ids, np.cumsum(counts)[:-1])
        words = Words(texts, lower=False)
        codes, slots = self._slots(words)
        starts = self._starts[slots][codes]
        counts = self._counts[slots][codes]
        token_offsets = np.concatenate([[0], np.cumsum(counts)])
        return np.split(
            self._ids[concat_ranges(starts, counts)], token_offsets[words.bounds[1:-1]]
        )

    def _slots(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Factorize `words` and cache new ones. Return each word's code and each code's cache slot."""
        if len(self._hashes) > MAX_REMEMBERED_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        codes, unique_hashes = pd.factorize(words.hashes(), sort=True)
        slots = np.searchsorted(self._hashes, unique_hashes)
        is_new = slots == np.searchsorted(self._hashes, unique_hashes, "right")
        word_index_by_code = np.empty(len(unique_hashes), np.int64)
        word_index_by_code[codes] = np.arange(len(codes))
        new_indices = word_index_by_code[is_new]
        spans = zip(
            words.starts[new_indices].tolist(), words.lengths[new_indices].tolist()
        )
        ids, counts = self._tokenize(
            [words.data[start : start + length] for start, length in spans]
        )

        insert_at = slots[is_new]
        self._hashes = np.insert(self._hashes, insert_at, unique_hashes[is_new])
        self._starts = np.insert(
            self._starts, insert_at, len(self._ids) + np.cumsum(counts) - counts
        )
        self._counts = np.insert(self._counts, insert_at, counts)
        self._ids = np.concatenate([self._ids, ids])
        return codes, slots + np.cumsum(is_new) - is_new

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        # Spark already runs one task per core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, counts = array("I"), array("i")
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            decoded = [text.decode(errors="replace") for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                counts.append(len(encoding))
        return np.array(ids, np.uint32), np.array(counts, np.int32)

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.uint32)
        self._counts = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)
