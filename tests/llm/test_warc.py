"""Tests for WARC archive round trips, format validity and coalesced range reads."""

import gzip
import hashlib
from pathlib import Path

import pytest

from hopwright.llm import queries
from hopwright.llm.warc import (
    coalesce_reads,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from hopwright.llm.warc_records import CorruptRecordError, parse_record
from tests.build import table
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, read_rows

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *((page_id, f"http://example.org/{page_id}", LARGE) for page_id in (0, 5, 3, 3)),
    (None, "http://example.org/no-id", LARGE),
    (6, "http://example.org/a", SMALL),
    (7, "http://example.org/b", SMALL),
    (8, None, None),
    (9, "http://example.org/ü b\r\nWARC-Type: revisit", ""),
    (10, "http://example.org/c", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (11, "http://example.org/d", generate_text(1, 40_000)),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0 for other_id, _, other_html in pages if other_html == html
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    pages_df = table(
        spark, "page_id BIGINT, url STRING, html STRING, payload INT", PAGES
    )
    archive_dir = str(tmp_path_factory.mktemp("archives"))
    write_archives(pages_df.repartition(2), archive_dir, archive_bytes=1500)
    return read_index(spark, archive_dir)


def test_records_are_read_back_as_responses_and_revisits(index):
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_rows_equal(read_records(index).select(columns), expected_records(PAGES))
    assert_rows_equal(index.select(columns), expected_records(PAGES))


def test_read_pages_resolves_revisits_whose_response_is_not_selected(index):
    selected_df = index.filter("NOT page_id <=> 5")
    expected = [
        (page_id, url, html or "") for page_id, url, html in PAGES if page_id != 5
    ]
    assert_rows_equal(read_pages(selected_df, index), expected)


def test_archive_consists_of_gzip_members_covered_by_index(index):
    entries = index.orderBy("offset").collect()
    assert len({entry["file"] for entry in entries}) > 2
    for file in {entry["file"] for entry in entries}:
        data, file_entries = Path(file).read_bytes(), [
            entry for entry in entries if entry["file"] == file
        ]
        assert b"WARC-Type: warcinfo" in gzip.decompress(
            data[: file_entries[0]["offset"]]
        )
        assert file_entries[0]["offset"] + sum(
            entry["length"] for entry in file_entries
        ) == len(data)
        for entry in file_entries:
            record = gzip.decompress(data[entry["offset"] :][: entry["length"]])
            header, _, block = record.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and header.count(b"\r\nWARC-Type") == 1
            )
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_parse_record_rejects_corrupt_records(index):
    entry = index.filter("page_id = 6").first()
    member = Path(entry["file"]).read_bytes()[entry["offset"] :][: entry["length"]]
    # Deliberately corrupt the record by truncating it or altering its payload.
    for corrupted in (
        member[:-9],
        gzip.compress(gzip.decompress(member).replace(b"xxxx", b"xyxx")),
    ):
        with pytest.raises(CorruptRecordError):
            parse_record(corrupted)


def test_coalesce_reads_merges_nearby_ranges_up_to_max_bytes():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 24, 100, 110, 120, 130, 140)
    ]
    groups = coalesce_reads(entries, max_gap=4, max_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 24],
        [100, 110, 120, 130],
        [140],
    ]


def test_deduplicates_payload_shared_by_most_pages(spark, large, tmp_path):
    pages = [
        (page_id, None, LARGE if page_id % 4 else str(page_id)) for page_id in range(60)
    ]
    index = write_archives(
        table(spark, "page_id INT, url STRING, html STRING", pages), tmp_path
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_rows_equal(index.select(columns), expected_records(pages))


def test_sample_pages_round_trip(spark, small_data):
    pages = read_rows(small_data, "pages", "page_id", "url", "html")
    assert_rows_equal(
        queries.archive_round_trip(spark, small_data).drop("url"),
        expected_records(pages),
    )
