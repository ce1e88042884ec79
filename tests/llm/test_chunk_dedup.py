"""Tests for content-defined chunking and passage deduplication, which keeps the first occurrence."""

import numpy as np
import pytest

from hopwright.llm.chunk_dedup import (
    MAX_CHUNK_BYTES,
    MAX_MARGIN_BYTES,
    MIN_PASSAGE_BYTES,
    chunk_texts,
    dedup_passages,
    gear_hashes,
)
from tests.compare import collect_by_key
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


def split_into_chunks(text):
    chunks = chunk_texts([text])
    return [
        text[start : start + length]
        for start, length in zip(chunks.starts, chunks.lengths)
    ]


def test_gear_hashes_match_rolling_hash_recurrence():
    data = generate_text(1, 100).encode()
    state = 0
    expected = []
    for byte in data:
        state = (2 * state + int(gear_hashes(bytes([byte]))[0])) % 2**16
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_are_independent_of_batch():
    texts = [(text or "").encode() for _, text in EDGE_CASE_DOCUMENTS]
    texts += [generate_text(seed, seed).encode() for seed in range(200)]
    batched = chunk_texts(texts)
    for index, text in enumerate(texts):
        chunks = split_into_chunks(text)
        assert b"".join(chunks) == text and all(
            0 < len(c) <= MAX_CHUNK_BYTES for c in chunks
        )
        unbatched = chunk_texts([text])
        assert np.array_equal(
            batched.digests[batched.owners == index], unbatched.digests
        )


@pytest.mark.parametrize("place", [0, 777, 5000])
def test_insertion_changes_only_nearby_chunks(place):
    text = generate_text(2, 2000).encode()
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(text[:place] + b"new" + text[place:]))
        )
        <= 3
    )


@pytest.mark.parametrize("n_words", [3, 80], ids=["a repeated phrase", "prose"])
def test_passage_of_guaranteed_length_yields_long_run_of_duplicate_chunks(n_words):
    for seed in range(1000):
        passage = f"{generate_text(seed, n_words)} {seed:04} ".encode() * 30
        passage = passage[: MIN_PASSAGE_BYTES + MAX_MARGIN_BYTES]
        contexts = (
            generate_text(f"{side} {seed}", seed % 29).encode()
            for side in ("first", "second")
        )
        first, second = (
            chunk_texts([context + passage + context]) for context in contexts
        )
        is_new = ~np.isin(second.digests, first.digests)
        run_lengths = np.bincount(
            np.cumsum(is_new), np.where(is_new, 0, second.lengths)
        )
        assert run_lengths.max() >= MIN_PASSAGE_BYTES


@pytest.mark.parametrize("pattern", [b"x", b"-=", b"again "])
def test_short_repeating_pattern_does_not_produce_tiny_chunks(pattern):
    text = pattern * 5000
    assert len(split_into_chunks(text)) <= len(text) / MAX_CHUNK_BYTES + 2


def test_removes_only_duplicate_passages(spark):
    passages = [generate_text(f"passage {i}", 51) for i in range(60)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 23)} {passages[n % 60]} {generate_text(n + 0.5, 30)}",
        )
        for n in range(180)
    ]
    actual = {
        row["doc_id"]: row
        for row in dedup_passages(make_documents_df(spark, rows)).collect()
    }
    for doc_id, text in rows:
        if doc_id < 60:
            assert (actual[doc_id]["text"], actual[doc_id]["n_removed_bytes"]) == (
                text,
                0,
            )
            continue
        ((start, end),), data = actual[doc_id]["removed"], text.encode()
        assert actual[doc_id]["text"] == (data[:start] + data[end:]).decode()
        assert actual[doc_id]["n_removed_bytes"] == end - start
        assert f" {data[start:end].decode()}" in f" {passages[doc_id % 60]} "


def test_handles_edge_cases_and_high_frequency_passage(spark, large):
    common = generate_text("common", 80)
    unspaced = "".join(chr(0x4E00 + n * n % 997) for n in range(300))
    duplicate_rows = [(doc_id, common) for doc_id in (*range(100), None)]
    other_rows = [
        (200, f"{generate_text(7, 90)} {generate_text(7, 90)}"),
        (201, unspaced),
        (202, f"一二{unspaced}三"),
    ]
    docs = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *duplicate_rows, *other_rows]
    )
    result = dedup_passages(docs)
    assert result.columns == [*docs.columns, "removed", "n_removed_bytes"]
    assert result.count() == docs.count()
    changed = collect_by_key(
        result.filter("n_removed_bytes > 0").select("doc_id", "text"), "doc_id"
    )
    assert set(changed) == {*range(1, 100), None, 200, 202, 9006, 9009}
    assert changed[1] == changed[None] == "" and changed[200].startswith(
        generate_text(7, 90)
    )
    assert len(changed[202]) < 100 and "�" not in changed[202]
    assert result.filter("text IS NULL").count() == 1
