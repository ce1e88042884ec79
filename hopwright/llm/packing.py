"""Pack tokenized documents into training sequences with minimal splitting and padding.

Pieces are hash-partitioned into pools of bounded size, each with the length distribution of the
corpus, and each pool is packed by bin completion. The search uses only lengths, not token ids.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hopwright.llm.batches import broadcast, slice_by_bytes
from hopwright.llm.bin_completion import pack
from hopwright.llm.frames import materialize_with_row_ids, to_utf8_bytes
from hopwright.llm.tokens import TextEncoder

SEQUENCE_TOKENS = 4096

# Running out of pieces leaves at most one underfilled sequence per pool, among thousands of full ones.
POOL_PIECES = 20_000
SEARCH_STEPS_PER_PIECE = 10

_MIN_SEARCH_STEPS = 20_000
_ENCODING_SLICE_BYTES = 1 << 21
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only documents longer than `capacity`.

    A null or empty text yields one piece containing only `end_id`. Each row is processed
    independently, including duplicates and rows with a null id. Other columns are ignored. The
    tokenizer file is only required on the driver.

    Returns:
        `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`, and
        `ids` as little-endian unsigned 32-bit integers.
    """
    encoder = broadcast(docs.sparkSession, TextEncoder(tokenizer_path))
    tokenize = partial(
        _tokenize_batches, encoder=encoder, end_id=end_id, capacity=capacity
    )
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length` (1 to `capacity`).

    Sequences are filled contiguously from offset 0. Pieces of equal length are assigned in row
    order, and existing `sequence_id` or `offset` columns are overwritten. `steps_per_piece` limits
    the search for a better packing than best fit; every piece is assigned regardless of its value.
    """
    rows = materialize_with_row_ids(
        pieces.select("length", struct("*").alias("piece")), "pieces"
    )
    n_pools = max(math.ceil(rows.count() / pool_pieces), 1)

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, steps_per_piece)

    assignments = (
        rows.select("row", "length", pmod(xxhash64("row"), lit(n_pools)).alias("pool"))
        .repartition(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, "row BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    packed_piece = col("piece").withField("sequence_id", col("sequence_id"))
    packed_piece = packed_piece.withField("offset", col("offset"))
    return (
        rows.join(assignments, "row")
        .select(packed_piece.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, `ids` and `documents`.

    `documents` lists `offset`, `length` and `doc_id` in order, for cross-document attention masking.
    """
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    ids = aggregate(
        col("parts.ids"), lit(b""), lambda acc, part_ids: concat(acc, part_ids)
    )
    documents = transform("parts", lambda part: part.dropFields("ids"))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select("sequence_id", "length", ids.alias("ids"), documents.alias("documents"))
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: Broadcast[TextEncoder],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Yield tokenized pieces per slice, not per batch, as token ids use more memory than text."""
    eos = np.array([end_id], "<u4")
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _ENCODING_SLICE_BYTES):
            encoded = encoder.value.encode(batch["text"][row_slice].to_pylist())
            pieces = []
            for doc_id, token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                ids = np.concatenate([token_ids, eos], dtype="<u4")
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    pieces.append(
                        (doc_id, piece_index, start, len(piece), piece.tobytes())
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)


def _pack_pool(pool: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Pack one pool, using the row id of each sequence's first piece as its `sequence_id`."""
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in sorted(zip(pool["row"].to_pylist(), lengths), reverse=True):
        rows_by_length[length].append(row)
    assignments = []
    for sequence in pack(
        lengths, capacity, _MIN_SEARCH_STEPS + steps_per_piece * len(lengths)
    ):
        sequence_id = rows_by_length[sequence[0]][-1]
        offset = 0
        for length in sequence:
            assignments.append(
                {
                    "row": rows_by_length[length].pop(),
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )
            offset += length
    return pa.Table.from_pylist(assignments)
