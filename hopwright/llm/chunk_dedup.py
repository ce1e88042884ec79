"""Passage-level deduplication using content-defined chunking.

A chunk boundary is placed wherever the gear rolling hash (Xia et al., 2014) is the minimum of a
sliding window of bytes. A passage therefore produces the same chunks at any position, from its
first window to its last, and an insertion changes only the nearby chunks. Unlike a hash threshold,
this rule cannot leave a long span without a boundary by chance. Chunks are compared by digest, and
long runs of duplicate chunks are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    struct,
    zip_with,
)

from hopwright.llm.batches import apply_text_udf, slice_by_bytes
from hopwright.llm.frames import (
    document_key,
    materialize,
    to_utf8_bytes,
    join_document_results,
)
from hopwright.llm.words import hash_spans, join_texts, concat_ranges, mix64

MIN_PASSAGE_BYTES = 100

# A 16-bit gear hash depends on the last 16 bytes.
_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Must be a power of two. The average chunk is half this size.
_WINDOW_BYTES = 64

# Upper bound on the bytes of a passage, across both ends, that share chunks with surrounding text.
MAX_MARGIN_BYTES = _HASH_BITS + 2 * _WINDOW_BYTES

# A repeating pattern with a shorter period is split into fixed-size chunks, not at every repeat.
# Every such period divides the chunk size, so the resulting chunks are duplicates of each other.
_MIN_PERIOD_BYTES = 7
MAX_CHUNK_BYTES = 60

# Each end of a removed span moves inwards by up to this many bytes to avoid splitting a word.
_MAX_WORD_BYTES = 24
_WORD_SUFFIX_PATTERN = re.compile(rb"\S{0,%d}(?=\s)" % _MAX_WORD_BYTES)

_CHUNK_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start INT, length SMALLINT, digest BIGINT, copy INT"
_DEDUP_RESULT_SCHEMA = "text BINARY, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, n_removed_bytes BIGINT"


class Chunks(NamedTuple):
    """Parallel arrays of each chunk's text index, byte offset in that text, length and digest."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    digests: np.ndarray


def dedup_passages(
    docs: DataFrame, min_passage_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Remove duplicate passages from `text`, and add `removed` and `n_removed_bytes` columns.

    The first occurrence of a chunk, ordered by `doc_id` (nulls last) and then by offset, is always
    kept. A run of later occurrences is removed if it spans at least `min_passage_bytes`, which
    preserves common phrases. The ends of a passage, about 35 bytes each, share chunks with the
    surrounding text and are kept, as are words and characters that would otherwise be split. Every
    duplicate passage of at least `min_passage_bytes + MAX_MARGIN_BYTES` is detected, unless it
    starts or ends with a repeating pattern whose period is under seven bytes. `removed` lists the
    spans `[start, end)` as byte offsets into the original UTF-8 text.

    Null and empty texts are unchanged, and a later duplicate of an entire text becomes empty. Rows
    with the same id and text count as one document and are not deduplicated against each other.
    Input columns with the same names as the added columns are overwritten.
    """
    duplicate_chunks = _find_duplicate_chunks(docs).select(
        struct("doc_id", "text_hash").alias("doc"),
        "start",
        (col("start") + col("length")).alias("end"),
    )
    starts = collect_set("start")
    ends = collect_set("end")
    merged_spans = zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        lambda start, end: array(start, end),
    )
    passages = F.filter(
        merged_spans, lambda span: span[1] - span[0] >= min_passage_bytes
    )
    passages_by_doc = (
        duplicate_chunks.groupBy("doc")
        .agg(passages.alias("finding"))
        .where(size("finding") > 0)
    )

    def remove_spans(spans: Column) -> Column:
        result = apply_text_udf(_remove_passages, _DEDUP_RESULT_SCHEMA, spans)
        return result.withField(
            "text", coalesce(result["text"].cast("string"), col("text"))
        )

    return join_document_results(
        docs, materialize(passages_by_doc, "repeated-passages"), remove_spans
    )


def chunk_texts(texts: list[bytes]) -> Chunks:
    """Split each text into chunks that cover it, independently of the other texts in the batch.

    Each digest also includes the preceding bytes that determined the chunk's start boundary, so
    even the shortest chunks do not match by chance.
    """
    data, text_starts = join_texts(texts)
    boundaries = np.sort(
        np.concatenate(
            [_find_chunk_boundaries(gear_hashes(data), text_starts), text_starts]
        )
    )
    text_indices = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], text_starts[text_indices + 1] - 1)
    n_parts = -((boundaries[:-1] - ends) // MAX_CHUNK_BYTES)
    text_indices = np.repeat(text_indices, n_parts)
    ends = np.repeat(ends, n_parts)
    starts = np.repeat(boundaries[:-1], n_parts) + MAX_CHUNK_BYTES * concat_ranges(
        0 * n_parts, n_parts
    )
    lengths = np.minimum(ends - starts, MAX_CHUNK_BYTES)
    offsets = starts - text_starts[text_indices]
    prefix_lengths = np.minimum(offsets, _HASH_BITS)
    return Chunks(
        text_indices,
        offsets,
        lengths,
        hash_spans(data, starts - prefix_lengths, lengths + prefix_lengths),
    )


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash `hash = 2 * hash + gear[byte]` at each byte by window doubling."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    width = 1
    while width < _HASH_BITS:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _find_chunk_boundaries(hashes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the offset after the minimum hash of every window that depends on only one text."""
    first_window_starts = text_starts[:-1] + _HASH_BITS - 1
    window_starts = concat_ranges(
        first_window_starts,
        np.maximum(text_starts[1:] - first_window_starts - _WINDOW_BYTES, 0),
    )
    is_minimum = np.zeros(len(hashes), np.bool_)
    is_minimum[window_starts + _sliding_argmin(hashes)[window_starts]] = True
    min_positions = np.flatnonzero(is_minimum)
    is_periodic = (np.diff(min_positions) < _MIN_PERIOD_BYTES) & (
        np.diff(hashes[min_positions]) == 0
    )
    return np.delete(min_positions, np.flatnonzero(is_periodic) + 1) + 1


def _sliding_argmin(hashes: np.ndarray) -> np.ndarray:
    """Compute the offset of the leftmost minimum within each sliding window by window doubling."""
    packed_hash_offset = hashes.astype(np.uint32) * _WINDOW_BYTES
    width = 1
    while width < _WINDOW_BYTES:
        left = packed_hash_offset[:-width]
        right = packed_hash_offset[width:]
        packed_hash_offset = np.minimum(left, right + width)
        width *= 2
    return packed_hash_offset & (_WINDOW_BYTES - 1)


def _find_duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Return every occurrence of each chunk except the first, using a single shuffle.

    Occurrences are numbered within each batch of documents in `copy`. Only copy 0 can be the first
    globally, and the number salts the others, so a window partition has at most one row per batch.
    """
    doc_order = [asc_nulls_last("doc_id"), "text_hash"]
    chunks = (
        docs.select(document_key().alias("doc"), to_utf8_bytes().alias("text"))
        .select("doc.*", "text")
        .sortWithinPartitions(*doc_order)
        .mapInArrow(_chunk_batches, _CHUNK_SCHEMA)
    )
    rank = F.rank().over(
        Window.partitionBy("digest", "copy").orderBy(*doc_order, "start")
    )
    return chunks.withColumn("rank", rank).where("copy > 0 OR rank > 1")


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select(["doc_id", "text_hash"])
        is_duplicate_row = (
            keys.to_pandas(types_mapper=pd.ArrowDtype).duplicated().to_numpy()
        )
        slice_pdfs = []
        for row_slice in slice_by_bytes(batch["text"]):
            chunks = chunk_texts(batch["text"][row_slice].to_pylist())
            chunk_columns = {
                "owner": (chunks.owners + row_slice.start).astype(np.int32),
                "start": chunks.starts.astype(np.int32),
                "length": chunks.lengths.astype(np.int16),
                "digest": chunks.digests.view(np.int64),
            }
            slice_pdfs.append(
                pd.DataFrame(chunk_columns)[~is_duplicate_row[chunk_columns["owner"]]]
            )
        chunks_pdf = pd.concat(slice_pdfs, ignore_index=True)
        chunks_pdf["copy"] = (
            chunks_pdf.groupby("digest", sort=False).cumcount().astype(np.int32)
        )
        doc_keys = keys.take(chunks_pdf.pop("owner").to_numpy())
        columns = [
            *doc_keys.columns,
            *(pa.array(chunks_pdf[name]) for name in chunks_pdf),
        ]
        yield pa.RecordBatch.from_arrays(columns, [*doc_keys.column_names, *chunks_pdf])


def _remove_passages(texts: list[bytes], passages: pa.Array) -> dict[str, Any]:
    deduped_texts, removed_spans = [], []
    for text, raw_spans in zip(texts, passages.to_pylist()):
        spans = [
            _snap_to_word_boundaries(text, start, end) for start, end in raw_spans or ()
        ]
        spans = [(start, end) for start, end in spans if start < end]
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        retained_parts = (
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        deduped_texts.append(b"".join(retained_parts) if spans else None)
        removed_spans.append(spans)
    n_removed_bytes = [
        sum(end - start for start, end in spans) for spans in removed_spans
    ]
    return {
        "text": deduped_texts,
        "removed": removed_spans,
        "n_removed_bytes": n_removed_bytes,
    }


def _snap_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to start and end after whitespace, or else on UTF-8 character boundaries."""
    if start > 0 and (suffix_match := _WORD_SUFFIX_PATTERN.match(text, start - 1, end)):
        start = suffix_match.end() + 1
    if end < len(text) and (
        prefix_match := _WORD_SUFFIX_PATTERN.match(text[start:end][::-1])
    ):
        end -= prefix_match.end()
    while start < end and _is_utf8_continuation_byte(text[start]):
        start += 1
    while start < end < len(text) and _is_utf8_continuation_byte(text[end]):
        end -= 1
    return start, end


def _is_utf8_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80
