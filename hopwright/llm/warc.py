"""Writing WARC archives and reading them back through an index.

Writing produces an index with the file, offset, length, URL and digest of every record. Readers
select index rows with any DataFrame operation and fetch only those byte ranges.

Each task attempt writes its own files, and the index references only files from attempts that
Spark committed. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, sha1, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from hopwright.llm.batches import slice_by_bytes
from hopwright.llm.frames import materialize, to_utf8_bytes
from hopwright.llm.warc_records import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from hopwright.plans.skew import LookupTable, skewed_join

# Below this size a revisit record saves too little to be worth a second read.
MIN_REVISIT_BYTES = 1000

ARCHIVE_BYTES = 1 << 27

# Reading through a gap of this size is cheaper than issuing another request.
MAX_GAP_BYTES = 1 << 16
MAX_READ_BYTES = 1 << 22

_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_PAGE_FIELDS, ("payload", pa.binary())])
_LOCATION_COLUMNS = ("file", "offset", "length")

IndexEntry = dict[str, Any]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the stored index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. Rows tied for that id are all
    responses, and null ids sort lowest. Null html is written as an empty payload. Other columns are
    ignored, and empty input produces an empty index.

    Args:
        folder: a path or URI accessible to all executors. It must not already contain an index.
        archive_bytes: the size at which a task rolls over to a new file.

    Returns:
        `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest` (SHA-1 in
        hex), and the `file`, `offset` and `length` of the record.
    """
    payloads = pages.select(
        col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
    ).withColumns(
        {"payload_bytes": F.length("payload"), "payload_digest": sha1("payload")}
    )
    duplicates = LookupTable(
        payloads.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    join_keys = {"payload_digest": "payload_digest"}
    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))
    records = duplicates.attach(
        payloads, join_keys, "left", original="original"
    ).withColumns(
        {
            "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "refers_to": when(is_revisit, col("original")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition, folder=f"{folder}/archives", date=date, limit=archive_bytes
    )
    records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `write_archives` wrote to `folder`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(selected: DataFrame, max_gap: int = MAX_GAP_BYTES) -> DataFrame:
    """Fetch the record for each selected index row.

    Returns the first six index columns, parsed from the record itself, and `payload`, which is null
    for a revisit. URLs in records are percent-encoded, or `about:blank` if missing. A corrupt
    record fails the job.
    """
    return _fetch_records(selected.select(*_LOCATION_COLUMNS), max_gap)


def read_pages(
    selected: DataFrame, index: DataFrame, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Return `page_id`, `url` and `html` for the selected rows, resolving revisits via `index`."""
    is_response = col("record_type") == RESPONSE
    originals = (
        index.where(is_response)
        .groupBy("payload_digest")
        .agg(F.min(struct(*_LOCATION_COLUMNS)).alias("place"))
        .select("payload_digest", "place.*")
    )
    revisits = selected.where(~is_response).select("page_id", "url", "payload_digest")
    resolved = skewed_join(revisits, originals, ["payload_digest"]).drop(
        "payload_digest"
    )
    locations = resolved.unionByName(
        selected.where(is_response).select(resolved.columns)
    )
    records = _fetch_records(materialize(locations, "record-places"), max_gap)
    return records.select("page_id", "url", col("payload").cast("string").alias("html"))


def coalesce_reads(
    entries: Iterable[IndexEntry],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_READ_BYTES,
) -> Iterator[list[IndexEntry]]:
    """Group one file's entries, sorted by `offset`, so that each group needs one range read."""
    group: list[IndexEntry] = []
    end = size = 0
    for entry in entries:
        gap = max(entry["offset"] - end, 0)
        if group and (gap > max_gap or size + gap + entry["length"] > max_bytes):
            yield group
            group = []
        size = (size + gap if group else 0) + entry["length"]
        end = entry["offset"] + entry["length"]
        group.append(entry)
    if group:
        yield group


def _fetch_records(locations: DataFrame, max_gap: int) -> DataFrame:
    """Fetch the records at `locations`. Extra input columns override the parsed record fields.

    The extra columns are also range partitioning keys, which spreads a frequently requested
    location across partitions.
    """
    partition_keys = [
        *_LOCATION_COLUMNS,
        *(name for name in locations.columns if name not in _LOCATION_COLUMNS),
    ]
    sorted_locations = locations.repartitionByRange(
        _num_read_partitions(locations), *partition_keys
    ).sortWithinPartitions(*_LOCATION_COLUMNS)
    read = partial(_read_partition, max_gap=max_gap)
    return sorted_locations.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def _num_read_partitions(locations: DataFrame) -> int:
    """Size partitions by the bytes to fetch, which far exceed the index size that Spark sees."""
    n_bytes = locations.agg(F.sum("length")).first()[0] or 0
    return max(
        locations.sparkSession.sparkContext.defaultParallelism, n_bytes // ARCHIVE_BYTES
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, limit: int
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in slice_by_bytes(batch["payload"])
    )
    for first_page in pages:
        file = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        entries = _write_archive(chain([first_page], pages), file, date, limit)
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _write_archive(
    pages: Iterable[IndexEntry], file: str, date: str, limit: int
) -> list[IndexEntry]:
    """Write pages until the file reaches `limit` bytes, and return their index entries."""
    filesystem, path = _resolve_filesystem(file)
    filesystem.create_dir(posixpath.dirname(path))
    entries = []
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as archive:
        offset = archive.write(build_warcinfo_record(posixpath.basename(path), date))
        for page in pages:
            length = archive.write(build_page_record(page, date))
            del page["payload"]
            entries.append(page | {"file": file, "offset": offset, "length": length})
            offset += length
            if offset >= limit:
                break
    return entries


def _read_partition(
    batches: Iterable[pa.RecordBatch], max_gap: int
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file, file_entries in groupby(entries, itemgetter("file")):
        filesystem, path = _resolve_filesystem(file)
        with filesystem.open_input_file(path) as archive:
            for group in coalesce_reads(file_entries, max_gap):
                start = group[0]["offset"]
                data = archive.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                records = []
                for entry in group:
                    pos = entry["offset"] - start
                    records.append(
                        parse_record(data[pos : pos + entry["length"]]) | entry
                    )
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
