"""Tests that pieces match the tokenizer's ids and are bin-packed into the fewest sequences."""

import math
import random
import zlib
from collections import defaultdict

import pytest

from hopwright.llm import queries, tokens
from hopwright.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from hopwright.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_rows,
)

DOCUMENT_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (1, "It's <|endoftext|> or<|ENDOFTEXT|>, 12 345 ΟΔΟΣ ́x"),
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(2, 60)),
]


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= capacity for bin_items in bins)


def collect_contiguous_sequences(packed_df, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda row: row["offset"]):
        previous_pieces = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(row["length"] for row in previous_pieces)
        assert piece["offset"] + piece["length"] <= capacity
        previous_pieces.append(piece)
    return sequences


def test_pack_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        min_size = rng.choice([1, 6, 8])
        sizes = [
            rng.randint(min_size, rng.choice([14, 16, 30]))
            for _ in range(rng.randint(0, 11))
        ]
        bins = pack(sizes, 30, max_steps=10**6)
        assert_valid_packing(bins, sizes, 30)
        assert (
            bin_count_lower_bound(sizes, 30)
            <= len(bins)
            == brute_force.optimal_bin_count(sizes, 30)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert n_improved > 0


@pytest.mark.parametrize("max_steps", [0, 1, 50, 1000, 20_000])
def test_step_limited_packing_is_valid_and_no_worse_than_best_fit(max_steps):
    sizes = random.Random(1).choices(range(250, 500), k=600)
    bins = pack(sizes, 1000, max_steps)
    assert_valid_packing(bins, sizes, 1000)
    assert len(bins) <= len(best_fit_decreasing(sizes, 1000)) - (max_steps >= 20_000)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 500)
    encoder = tokens.TextEncoder(brute_force.get_tokenizer_path(name))
    for start in range(0, len(DOCUMENT_ROWS), 3):
        rows = DOCUMENT_ROWS[start : start + 3]
        actual = encoder.encode([(text or "").encode() for _, text in rows])
        expected = [piece[-1][:-4] for piece in brute_force.pieces(rows, 10**9, name)]
        assert [ids.tobytes() for ids in actual] == expected


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    pieces = tokenize_and_split(
        make_documents_df(spark, DOCUMENT_ROWS),
        brute_force.get_tokenizer_path(),
        1,
        capacity=64,
    )
    packed_df = pack_pieces(pieces, capacity=64, pool_pieces=300).checkpoint()
    assert_rows_equal(
        packed_df.select(pieces.columns), brute_force.pieces(DOCUMENT_ROWS, 64)
    )
    expected = [
        (
            seq_id,
            b"".join(piece["ids"] for piece in seq_pieces),
            [piece["doc_id"] for piece in seq_pieces],
        )
        for seq_id, seq_pieces in collect_contiguous_sequences(packed_df, 64).items()
    ]
    sequences = assemble_sequences(packed_df)
    assert_rows_equal(
        sequences.select("sequence_id", "ids", "documents.doc_id"), expected
    )


def test_sample_data_packs_into_minimum_number_of_sequences(spark, small_data):
    expected = list(
        brute_force.pieces(read_rows(small_data, "documents", "doc_id", "text"), 4096)
    )
    packed_df = queries.packed_pieces(spark, small_data)
    expected_with_checksums = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in expected
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected_with_checksums)
    n_tokens = sum(piece[3] for piece in expected)
    assert len(collect_contiguous_sequences(packed_df, 4096)) == math.ceil(
        n_tokens / 4096
    )
