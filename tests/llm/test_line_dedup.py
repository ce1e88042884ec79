"""Tests that line deduplication matches corpus-wide line counts regardless of batching."""

import hashlib

import pytest

from hopwright.llm import queries
from hopwright.llm.line_dedup import dedup_lines, hash_lines
from hopwright.llm.line_index import LineIndex
from hopwright.sources.versions import VersionedTable
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_rows,
)

BANNER = "Accept all the cookies"


def test_handles_edge_cases_and_threshold_boundaries(spark, large):
    rare_line = "only two documents have this"
    accented_line = "é" * 19
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (
            1,
            f"{BANNER}\n{rare_line}\n \t{BANNER.upper()}\r\n{accented_line}\n{accented_line}é\n",
        ),
        (2, f"{rare_line}\n{rare_line}\n{accented_line}\n{accented_line}é"),
        (2, f"{rare_line}\n{rare_line}\n{accented_line}\n{accented_line}é"),
        (3, f"{accented_line}\n{accented_line}é\n{accented_line}É"),
        (None, BANNER),
        (99, f"{BANNER}\n{BANNER}"),
        *(
            (doc_id, f"{generate_text(doc_id, 9)}\n{BANNER}")
            for doc_id in range(10, 50)
        ),
    ]
    docs = make_documents_df(spark, rows)
    result = dedup_lines(docs, batches=2)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    actual = result.select("doc_id", "text", "n_lines", "n_dropped")
    assert_rows_equal(actual, brute_force.remove_duplicate_lines(rows))


def test_index_compacts_runs_and_counts_retried_batch_once(
    spark, tmp_path, monkeypatch, capsys
):
    def make_batch(doc_id):
        return hash_lines(
            make_documents_df(
                spark, [(doc_id, f"{BANNER}\n{generate_text(doc_id, 9)}")]
            )
        )

    def fail_write(*_):
        raise RuntimeError("stopped before the batch was committed")

    index = LineIndex(spark, str(tmp_path), buckets=2, fan_in=2)
    index.add(make_batch(0), 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(VersionedTable, "write", fail_write)
        index.add(make_batch(1), 1)
    index = LineIndex(spark, str(tmp_path))
    assert index.runs() == [(0, 0)]
    for batch_id in range(3):
        index.add(make_batch(batch_id), batch_id)
    assert index.runs() == [(0, 2), (1, 0)]
    assert_rows_equal(index.frequent(1).drop("line"), [(1, 0), (1, 1), (1, 2), (3, 2)])

    unseen_df = index.unseen(make_batch(3))
    unseen_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert_rows_equal(unseen_df.select("number"), [(1,)])


def test_shared_line_removal_matches_brute_force_on_sample_data(spark, medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in brute_force.remove_duplicate_lines(rows)
    ]
    assert_rows_equal(queries.shared_line_removal(spark, medium_data), expected)
