"""Finding and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import xxhash


def make_byte_table(members: bytes) -> bytes:
    """A table for `bytes.translate` that turns `members` into 1 and all other bytes into 0."""
    return bytes(byte in members for byte in range(256))


NON_ASCII = bytes(range(0x80, 0x100))

# Two notions of what a word is made of. Both take every non-ASCII character for part of a word.
NON_SPACE = make_byte_table(
    bytes(range(256)).translate(None, string.whitespace.encode())
)
ALPHANUMERIC = make_byte_table(
    (string.ascii_letters + string.digits).encode() + NON_ASCII
)

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Longer spans are hashed one by one rather than all together, eight bytes at a time.
_LONG_SPAN_BYTES = 128


class Words:
    """The words of some texts, in one sequence.

    Attributes:
        data: the texts as `join_texts` lays them out.
        starts, lengths: where each word lies in `data`.
        bounds: the words of text `i` are those from `bounds[i]` up to `bounds[i + 1]`.
        counts: the number of words of each text.
    """

    def __init__(
        self, texts: Sequence[bytes], alphabet: bytes = NON_SPACE, lower: bool = True
    ) -> None:
        data, text_starts = join_texts(texts)
        inside = byte_mask(data, alphabet)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.data = data.lower() if lower else data
        self.starts = edges[0::2] + 1
        self.lengths = edges[1::2] - edges[0::2]
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def join_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts between line feeds, padded for `hash_spans`, and their starts, and one more."""
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return b"\n".join([b"", *texts, b"\n" * 8]), starts


def byte_mask(data: bytes, members: bytes) -> np.ndarray:
    """Whether each byte of `data` is in a `byte_set`."""
    return np.frombuffer(data.translate(members), np.bool_)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one-to-one to numbers that look random."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> shift)
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of `data`, which must go on for eight bytes after the last."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def absorb(
        states: np.ndarray, places: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            states ^ (eights[places] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip"))
        )

    hashes = absorb(lengths.astype(np.uint64) * _GOLDEN_RATIO_64, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - done
        hashes[pending] = absorb(hashes[pending], starts[pending] + done, remaining)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive word hashes, by the place of the first."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.full(count, length, np.uint64)
    for offset in range(length):
        grams *= _GOLDEN_RATIO_64
        grams += hashes[offset : offset + count]
    return mix64(grams)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these starts and lengths, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())
