"""Encode edge endpoints as integers when there are too many string ids to broadcast.

A join would shuffle each edge twice, including its string ids. Instead, edges are split into
chunks (the `piece` column) and each chunk looks up its distinct ids once. This also prevents
high-degree vertices from causing task skew.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from hopwright.plans.blocks import ROWS_PER_BATCH
from hopwright.plans.lineage import checkpoint
from hopwright.plans.settings import ROWS_PER_SMALL_TASK, choose_partition_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 48 << 20

_PAYLOAD_SCHEMA = "piece BIGINT, bucket BIGINT, data BINARY"

# Sentinel `bucket` for the payload holding a chunk's edges, which bypasses the vertex lookup.
_EDGES_BUCKET = -1


def encode_edge_ids(
    edges: DataFrame, id_mapping: DataFrame, n_vertices: int
) -> DataFrame:
    """Return integer-encoded `src` and `dst`, with the edge count in `copies`.

    Edges are deduplicated per chunk, so a pair has one row for each chunk that contains it.

    Args:
        edges: string `src` and `dst` columns. Edges with a null or unknown endpoint are dropped.
        id_mapping: maps each unique string `id` to its integer `number`.
        n_vertices: row count of `id_mapping`.
    """
    edges = edges.select("src", "dst").dropna()
    n_edges = edges.count()
    n_buckets = choose_partition_count(edges.sparkSession, 4 * n_vertices + 2 * n_edges)

    def hash_bucket(column: str) -> Column:
        return pmod(xxhash64(column), lit(n_buckets)).cast("int")

    bucketed_edges = edges.withColumns(
        {f"{col}_bucket": hash_bucket(col) for col in ("src", "dst")}
    )
    # Chunking depends on row order, so checkpoint to ensure both consumers read the same chunks.
    payloads = checkpoint(
        bucketed_edges.mapInArrow(_build_lookup_requests, _PAYLOAD_SCHEMA)
    )
    is_edge_payload = F.col("bucket") == _EDGES_BUCKET
    vertices = id_mapping.withColumn("bucket", hash_bucket("id").cast("long"))
    grouped_requests, grouped_vertices = (
        df.repartition(n_buckets, "bucket").groupBy("bucket")
        for df in (payloads.filter(~is_edge_payload), vertices)
    )
    responses = grouped_requests.cogroup(grouped_vertices).applyInArrow(
        _resolve_ids, _PAYLOAD_SCHEMA
    )
    # Chunks are hash-partitioned; extra partitions make it less likely that two share a task.
    n_tasks = max(n_buckets, 2 * math.ceil(n_edges / ROWS_PER_SMALL_TASK))
    chunks = (
        payloads.filter(is_edge_payload).union(responses).repartition(n_tasks, "piece")
    )
    return chunks.groupBy("piece").applyInArrow(
        _reindex_edges, "src BIGINT, dst BIGINT, copies BIGINT"
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= PIECE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct ids in bucket order, then its edges as indices into that order."""
    for chunk_id, edges in enumerate(
        _iter_chunks(batches), TaskContext.get().partitionId() << 32
    ):
        endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        encoded = endpoints.cast(pa.large_binary()).combine_chunks().dictionary_encode()
        ids = encoded.dictionary
        codes = encoded.indices.to_numpy()
        buckets = np.empty(len(ids), np.int32)
        buckets[codes] = np.append(
            edges["src_bucket"].to_numpy(), edges["dst_bucket"].to_numpy()
        )
        order = np.argsort(buckets, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            yield _serialize_payload(
                chunk_id, int(buckets[indices[0]]), id=ids.take(indices)
            )
        src, dst = np.split(np.argsort(order)[codes], 2)
        pairs, counts = np.unique(src << 32 | dst, return_counts=True)
        yield _serialize_payload(chunk_id, _EDGES_BUCKET, pair=pairs, copies=counts)


def _resolve_ids(
    key: tuple[pa.Scalar, ...], asked: pa.Table, vertices: pa.Table
) -> pa.Table:
    """Map the string ids in one bucket's lookup requests to integers, using -1 for unknown ids."""
    if not asked.num_rows:
        return asked
    requests = [_deserialize_payload(data) for data in asked["data"]]
    indices = pc.index_in(
        pa.concat_tables(requests)["id"], vertices["id"].cast(pa.large_binary())
    )
    encoded_ids = vertices["number"].take(indices).fill_null(-1).to_numpy()
    responses = zip(
        asked["piece"].to_pylist(),
        np.split(encoded_ids, np.cumsum([*map(len, requests)])),
    )
    payloads = [
        _serialize_payload(chunk_id, key[0].as_py(), number=ids)
        for chunk_id, ids in responses
    ]
    return pa.Table.from_batches(payloads)


def _reindex_edges(bundles: pa.Table) -> pa.Table:
    """Return one chunk's edges with their endpoints replaced by the resolved integer ids."""
    edges, *responses = map(_deserialize_payload, bundles.sort_by("bucket")["data"])
    encoded_ids = pa.concat_tables(responses)["number"].to_numpy()
    src, dst = (
        encoded_ids[indices] for indices in np.divmod(edges["pair"].to_numpy(), 2**32)
    )
    table = pa.table({"src": src, "dst": dst, "copies": edges["copies"]})
    table = table.filter((src >= 0) & (dst >= 0))
    return pa.Table.from_batches(table.to_batches(ROWS_PER_BATCH), table.schema)


def _serialize_payload(
    chunk_id: int, bucket: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Serialize columns into one row as Parquet, which is several times smaller than shuffled rows."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
        column_encoding=(
            "DELTA_LENGTH_BYTE_ARRAY" if "id" in columns else "BYTE_STREAM_SPLIT"
        ),
    )
    data = sink.getvalue().to_pybytes()
    return pa.record_batch({"piece": [chunk_id], "bucket": [bucket], "data": [data]})


def _deserialize_payload(data: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data.as_buffer())).read(use_threads=False)
