"""Tests that winnowing flags the same words as a brute-force search for every benchmark n-gram."""

import hashlib
import random

import pytest

from hopwright.llm import key_filter, queries
from hopwright.llm.decontamination import drop_contaminated, find_contamination
from tests.build import table
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_rows,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"
QUESTION_WORDS = generate_text("question", 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION_WORDS)),
    (1, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:15])),
    (2, "Short Item, é"),
    (3, "ONE"),
    (4, None),
    (5, "?!"),
    (6, "again " * 9),
    (None, generate_text("unnamed", 12)),
]
DOCUMENT_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (
        1,
        f"{generate_text(1, 20)} {'-'.join(QUESTION_WORDS[3:16]).replace('a', 'A')} {generate_text(2, 20)}",
    ),
    (2, " ".join(QUESTION_WORDS[:9])),
    (3, " ".join(QUESTION_WORDS[9:18])),
    (4, " ".join([*QUESTION_WORDS[20:], "gap", *QUESTION_WORDS[:10]])),
    (5, "a short item é; short item É"),
    (6, generate_text("unnamed", 12)),
]


def assert_matches_brute_force(actual, rows, items, window=10):
    expected = []
    for doc_id, n_words, positions, item_ids in brute_force.contamination(
        rows, items, window
    ):
        starts = sorted(pos for pos in positions if pos - 1 not in positions)
        ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
        expected.append(
            (doc_id, n_words, len(positions), bool(positions), item_ids, starts, ends)
        )
    assert_rows_equal(
        actual.select("*", "spans.start", "spans.end").drop("spans"), expected
    )


def test_handles_edge_case_documents_and_items(spark):
    actual = find_contamination(
        make_documents_df(spark, DOCUMENT_ROWS),
        table(spark, ITEM_SCHEMA, BENCHMARK_ITEMS),
    )
    assert_matches_brute_force(actual, DOCUMENT_ROWS, BENCHMARK_ITEMS)


@pytest.mark.parametrize("window, gram", [(10, 7), (6, 2), (4, 4)])
def test_handles_small_vocabulary_with_many_hash_ties(
    spark, large, monkeypatch, window, gram
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", 2)
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("aab", k=rng.randint(0, 40)))) for n in range(80)]
    items = [(n, " ".join(rng.choices("aab", k=window - 2 + n))) for n in range(8)]
    actual = find_contamination(
        make_documents_df(spark, rows), table(spark, ITEM_SCHEMA, items), window, gram
    )
    assert_matches_brute_force(actual, rows, items, window)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_drop_contaminated_keeps_only_clean_rows(spark, items):
    docs = make_documents_df(spark, DOCUMENT_ROWS)
    matches = brute_force.contamination(DOCUMENT_ROWS, items)
    clean_df = drop_contaminated(docs, table(spark, ITEM_SCHEMA, items))
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [r for r, m in zip(DOCUMENT_ROWS, matches) if not m[2]],
    )


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    items = read_rows(medium_data, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, positions, item_ids in brute_force.contamination(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, medium_data), expected)
