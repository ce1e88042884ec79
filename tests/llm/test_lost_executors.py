"""Tests that results stay complete when all cached and shuffle data is lost after every step."""

from hopwright.llm.line_dedup import dedup_lines
from hopwright.llm.near_duplicates import find_near_duplicates
from hopwright.llm.warc import read_pages, write_archives
from tests.build import table
from tests.compare import assert_rows_equal
from tests.failures import losing_executors
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text


def test_warc_round_trip_survives_executor_loss(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", generate_text(n % 4, 300)) for n in range(9)
    ]
    pages = table(spark, "page_id BIGINT, url STRING, html STRING", rows).repartition(3)
    with losing_executors(spark):
        index = write_archives(pages, str(tmp_path))
        assert_rows_equal(read_pages(index, index), rows)


def test_line_dedup_survives_executor_loss(spark):
    unique_rows = [(doc_id, generate_text(doc_id, 9)) for doc_id in range(12)]
    rows = [
        (doc_id, f"{generate_text('banner', 8)}\n{text}")
        for doc_id, text in unique_rows
    ]
    with losing_executors(spark):
        actual = dedup_lines(make_documents_df(spark, rows))
        assert_rows_equal(
            actual.select("doc_id", "text"), [*unique_rows[:-1], rows[-1]]
        )


def test_near_duplicate_grouping_survives_executor_loss(spark):
    rows = [
        (
            doc_id,
            replace_random_words(generate_text(doc_id % 5, 150), doc_id, doc_id % 4),
        )
        for doc_id in range(20)
    ]
    expected = list(brute_force.near_duplicate_groups(rows))
    with losing_executors(spark):
        assert_rows_equal(
            find_near_duplicates(make_documents_df(spark, rows)), expected
        )
