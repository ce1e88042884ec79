"""Tests that near-duplicate groups match the all-pairs result using far fewer comparisons."""

import numpy as np
import pytest

from hopwright.llm import link_groups, near_duplicates, queries
from hopwright.llm.lsh_forest import N_TREES, minhash_signatures
from hopwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.build import table
from tests.compare import assert_rows_equal, collect_by_key
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_rows,
)


def make_similar_documents(n_each):
    """Build text variants above and below the similarity threshold, plus boilerplate-heavy texts."""
    original = generate_text("original", 150)
    boilerplate = generate_text("passage", 64)
    variants = [
        replace_random_words(original, seed, 2 + seed % 4) for seed in range(n_each)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, 6 + seed % 30)}" for seed in range(n_each)
    ]
    return list(enumerate([*variants, *boilerplate_texts]))


def test_handles_edge_cases_transitive_matches_and_exact_threshold(
    spark, large, capsys
):
    words = generate_text("chain", 200).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((20 - step, " ".join(words[10 * step :][:100])) for step in range(8)),
        (1, generate_text(1, 34)),
        (2, generate_text(1, 44)),
        (3, generate_text(3, 33)),
        (4, generate_text(3, 43)),
        (5, "ONE"),
        (6, None),
        (7, "one two"),
        (None, "one\n two"),
        (8, "again " * 5),
    ]
    docs = make_documents_df(spark, rows)
    expected = list(brute_force.near_duplicate_groups(rows))
    assert {(2, 40, 1, False), (4, 39, 4, True), (20, 96, 13, False)} <= set(expected)
    assert_rows_equal(find_near_duplicates(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    deduped_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {r for r, result in zip(rows, expected) if result[3]},
    )


def test_dense_clusters_match_brute_force(spark, large):
    rows = make_similar_documents(150)
    actual = find_near_duplicates(make_documents_df(spark, rows))
    assert_rows_equal(actual, brute_force.near_duplicate_groups(rows))


def test_dense_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rows = [*make_similar_documents(3000), (-1, generate_text("original", 150))]
    groups = collect_by_key(
        find_near_duplicates(make_documents_df(spark, rows)), "doc_id"
    )
    original_shingles = brute_force.shingles(rows[-1][1])
    similar_ids = [
        n
        for n, text in rows
        if brute_force.is_similar(brute_force.shingles(text), original_shingles)
    ]
    assert len(similar_ids) > 2000 and {
        groups[doc_id][1] for doc_id in similar_ids
    } == {-1}
    assert sum(pair_counts) < 20 * len(rows)


def test_root_collision_rate_matches_jaccard_prediction():
    hashes = np.random.default_rng(0).integers(0, 2**63, (3000, 80)).astype(np.uint64)
    left, right = (
        minhash_signatures(list(subset))["roots"]
        for subset in (hashes[:, :70], hashes[:, 10:])
    )
    n_shared = (np.array(left.to_pylist()) == np.array(right.to_pylist())).sum(axis=1)
    assert n_shared.min() > 0
    assert n_shared.mean() == pytest.approx(N_TREES * 0.75**4, rel=0.02)
    assert n_shared.var() == pytest.approx(N_TREES * 0.75**4 * (1 - 0.75**4), rel=0.1)


def test_merges_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(link_groups, "LINKS_PER_TASK", 10)
    edges = table(spark, "src BIGINT, dst BIGINT", [(n + 2, n) for n in range(40)])
    assert collect_by_key(link_groups.merge_components(edges), "node") == {
        n: n % 2 for n in range(42)
    }


def test_groups_match_brute_force_on_sample_data(spark, medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    actual = queries.near_duplicate_groups(spark, medium_data)
    assert_rows_equal(actual, brute_force.near_duplicate_groups(rows))
