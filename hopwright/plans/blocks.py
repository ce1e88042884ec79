"""Sparse block matrix of edges, for loops in which every vertex sends a message in each iteration.

Indexed vertices are partitioned into blocks. The routing between blocks is the same in every
iteration, so it is precomputed and a message is a plain array without ids. Each edge is stored
with either its source or its destination block: edges with a common destination are pre-aggregated
before the shuffle, and a high-degree source is sent once and fanned out by the receiver. This
distributes the edges of a hub vertex across all blocks.

A vector DataFrame has one row per `block` and vector `name`, with the block's values in `data`.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    pmod,
)

from hopwright.plans.lineage import checkpoint, checkpoint_edges
from hopwright.plans.loops import split_iterations
from hopwright.plans.settings import (
    create_loop_session,
    rebind_to_session,
    choose_partition_count,
    derive_session,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges or vector entries per block; each uses about ten bytes of task memory.
MIN_BLOCK_SIZE = 200_000
MAX_BLOCK_SIZE = 16_000_000

# Every job here ends in a checkpoint, so its shuffle files are safe to delete afterwards.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

ARRAY_SCHEMA = "block BIGINT, peer BIGINT, name STRING, dtype STRING, data BINARY"
ROWS_PER_BATCH = 32_768

# Sentinel `peer` values for arrays that are local to a block.
_VECTOR, _OFFSET = -1, -2

# The arrays that a block needs to aggregate incoming messages into vectors.
_RECEIVER_ARRAY_NAMES = ("degree", "summed", "fan_targets", "fan_cells", "fan_copies")

# Byte layout of a double. The last two bytes (sign, exponent, top mantissa bits) vary little.
_DOUBLE_BYTES_DTYPE = np.dtype([("low", "V6"), ("middle", "u1"), ("high", "u1")])

Vectors = Mapping[str, np.ndarray]
ArraysByPeer = dict[int, dict[str, np.ndarray]]


class LinkMatrix:
    """Multiplies vectors by the transition matrix of a graph. See `link_matrix`.

    Attributes:
        degrees: the `degree` vector, holding the out-degree of each vertex.
        max_width: how many vectors can be propagated at once within the block size limit.
    """

    def __init__(self, links: DataFrame, n_vertices: int, width: int) -> None:
        self._caller = links.sparkSession
        n_links = links.count()
        self._blocks = choose_block_keys(self._caller, max(n_links, n_vertices * width))
        n_blocks = len(self._blocks)
        self._sizes = {
            block: len(range(index, n_vertices, n_blocks))
            for index, block in enumerate(self._blocks)
        }
        self._loop = create_block_session(self._caller, n_blocks)
        self.max_width = max(1, MAX_BLOCK_SIZE * n_blocks // max(n_links, 1))

        by_source = links.groupBy(col("src").alias("id"))
        self.degrees = self.pack(
            checkpoint(by_source.agg(F.sum("copies").alias("degree")))
        )
        block_links = links.select(
            self._block_of("src").alias("sender"),
            self._block_of("dst").alias("receiver"),
            *(self._slot_of(endpoint).alias(endpoint) for endpoint in ("src", "dst")),
            "copies",
        ).repartition(
            choose_partition_count(self._caller, n_links * 5), "sender", "receiver"
        )
        by_block_pair = block_links.groupBy("sender", "receiver")
        routes = checkpoint_edges(
            by_block_pair.applyInArrow(_build_routing_table, ARRAY_SCHEMA)
        )
        degrees = checkpoint_edges(self.degrees.coalesce(n_blocks))
        self._routes = self._dealt(degrees.union(routes)).sortWithinPartitions("block")

    def constant(self, values: Mapping[str, float]) -> DataFrame:
        """Create one constant vector for each name and value in `values`."""

        def fill_constants(vectors: Vectors) -> Vectors:
            return {
                name: np.full_like(vectors["degree"], value)
                for name, value in values.items()
            }

        return self.combine(fill_constants, self.degrees)

    def pack(self, rows: DataFrame) -> DataFrame:
        """Pack each column except the unique `id` into a vector, with 0 for null or missing ids."""
        value_cols = (col(name).cast("double") for name in rows.columns if name != "id")
        block_rows = rebind_to_session(self._loop, rows).select(
            self._block_of("id").alias("block"),
            self._slot_of("id").alias("id"),
            *value_cols,
        )
        all_blocks = self._loop.range(1, numPartitions=1).select(
            explode(lit(self._blocks).cast("array<bigint>")).alias("block")
        )
        grouped = block_rows.groupBy("block").cogroup(all_blocks.groupBy("block"))
        return self._stored(
            grouped.applyInArrow(partial(_pack_vectors, self._sizes), ARRAY_SCHEMA)
        )

    def unpack(self, names: Sequence[str], *vectors: DataFrame) -> DataFrame:
        """Unpack vectors into `id` and one column per name, in the session of the input links."""
        schema = ", ".join(["id BIGINT", *(f"{name} DOUBLE" for name in names)])
        grouped = rebind_to_session(
            self._caller, reduce(DataFrame.union, vectors)
        ).groupBy("block")
        blocks = self._blocks
        return grouped.applyInArrow(
            lambda key, table: _unpack_vectors(blocks, names, key, table), schema
        )

    def combine(
        self, compute: Callable[[Vectors], Vectors], *vectors: DataFrame
    ) -> DataFrame:
        """Derive new vectors by applying the element-wise function `compute` to `vectors`."""
        return _apply_per_block(partial(_combine, compute), *vectors)

    def spread(
        self,
        vectors: DataFrame,
        iterations: int,
        damping: float = 1.0,
        offset: float | DataFrame = 0.0,
    ) -> DataFrame:
        """Update each value to `offset + damping * inflow` for the given number of iterations.

        The inflow is the sum of source value / source out-degree over incoming edges. `offset` is
        a scalar, or a DataFrame with a vector for each name in `vectors`.
        """
        offsets = []
        if isinstance(offset, DataFrame):
            offsets = [offset.withColumn("peer", lit(_OFFSET).cast("long"))]
            offset = 0.0
        send = partial(_process_block_messages, damping, offset, True)
        receive = partial(_process_final_messages, damping, offset)
        inbound_routes = self._routes.filter(col("name").isin(*_RECEIVER_ARRAY_NAMES))
        for interval in split_iterations(iterations):
            for _ in range(interval):
                inbox = reduce(DataFrame.union, offsets, vectors).groupBy("block")
                vectors = self._dealt(
                    inbox.cogroup(self._routes.groupBy("block")).applyInArrow(
                        send, ARRAY_SCHEMA
                    )
                )
            inbox = reduce(DataFrame.union, offsets, vectors).withColumn(
                "is_route", lit(False)
            )
            vectors = _apply_per_block(
                receive, inbox, inbound_routes.withColumn("is_route", lit(True))
            )
        return vectors

    def _block_of(self, column: str) -> Column:
        index = (col(column) % len(self._blocks)).cast("int")
        return lit(self._blocks).cast("array<bigint>")[index]

    def _slot_of(self, column: str) -> Column:
        return expr(f"int({column} DIV {len(self._blocks)})")

    def _dealt(self, arrays: DataFrame) -> DataFrame:
        return arrays.repartition(len(self._blocks), "block")

    def _stored(self, vectors: DataFrame) -> DataFrame:
        return checkpoint(self._dealt(vectors))


@contextmanager
def link_matrix(
    links: DataFrame, n_vertices: int, width: int = 1
) -> Iterator[LinkMatrix]:
    """Build the matrix of `links` and cache it until exit. Its vectors remain valid afterwards.

    Args:
        links: `src`, `dst` and `copies`, read from files or from a checkpoint.
        n_vertices: the vertex count; ids range from 0 to `n_vertices - 1`.
        width: the number of vectors held at once; blocks shrink accordingly.
    """
    matrix = LinkMatrix(links, n_vertices, width)
    matrix._routes.persist()
    try:
        yield matrix
    finally:
        matrix._routes.unpersist()


def select_vectors(
    vectors: DataFrame, names: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Select vectors by name and append `suffix` to their names."""
    name_col = col("name")
    return vectors.filter(name_col.isin(*names)).withColumn(
        "name", concat(name_col, lit(suffix))
    )


def create_block_session(spark: SparkSession, n_blocks: int) -> SparkSession:
    """Create a loop session with one shuffle partition per block."""
    return derive_session(
        create_loop_session(spark, n_blocks), _SHUFFLE_CLEANUP_SETTINGS
    )


def choose_block_keys(spark: SparkSession, size: int) -> list[int]:
    """Choose one key per block such that each block hashes to a different partition.

    Fewer blocks shuffle less data, and each block uses both a JVM thread and a Python worker. The
    default is therefore one block per two cores, unless that makes blocks too small or too large.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism // 2, math.ceil(size / MIN_BLOCK_SIZE)
    )
    n_blocks = max(2, parallelism, math.ceil(size / MAX_BLOCK_SIZE))
    candidates = spark.range(64 * n_blocks, numPartitions=1)
    keys = candidates.groupBy(pmod(F.hash("id"), lit(n_blocks))).agg(
        F.min("id").alias("key")
    )
    return sorted(row["key"] for row in keys.collect())


def arrays_to_table(arrays: Sequence[tuple[int, int, str, np.ndarray]]) -> pa.Table:
    """Serialize (block, peer, name, array) tuples to an Arrow table, one row per record batch."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    schema = pa.schema(zip(["block", "peer", "name", "dtype", "data"], types))
    batches = [
        pa.record_batch(
            [[block], [peer], [name], [array.dtype.str], [array.tobytes()]], schema
        )
        for block, peer, name, array in arrays
    ]
    return pa.Table.from_batches(batches, schema)


def table_to_arrays(table: pa.Table) -> ArraysByPeer:
    """Deserialize the arrays of one block, keyed by peer and name."""
    arrays: ArraysByPeer = {}
    metadata = (table[column].to_pylist() for column in ("peer", "name", "dtype"))
    for peer, name, dtype, data in zip(*metadata, table["data"]):
        arrays.setdefault(peer, {})[name] = np.frombuffer(data.as_buffer(), dtype)
    return arrays


def _apply_per_block(compute: Callable[..., pa.Table], *tables: DataFrame) -> DataFrame:
    """Apply `compute` to each block's rows without a shuffle and checkpoint the resulting vectors.

    Uses an aggregate because, unlike a grouped map, it preserves the output partitioning.
    """
    rows = reduce(DataFrame.union, tables)
    names = rows.columns

    @arrow_udf("ARRAY<STRUCT<peer BIGINT, name STRING, dtype STRING, data BINARY>>")
    def compute_block_vectors(*columns: pa.Array) -> list:
        table = pa.table(list(columns), names)
        return compute((table["block"][0],), table).drop_columns("block").to_pylist()

    aggregated = rows.groupBy("block").agg(
        compute_block_vectors(*names).alias("vectors")
    )
    return checkpoint(aggregated.select("block", inline("vectors")))


def _build_routing_table(key: tuple[pa.Scalar, ...], links: pa.Table) -> pa.Table:
    """Split a block pair's edges between sender and receiver, and define their message layout.

    A message holds the contributions of the `shipped` sources, followed by a partial sum for each
    `summed` destination.
    """
    sender, receiver = (part.as_py() for part in key)
    src, dst, copies = (links[name].to_numpy() for name in ("src", "dst", "copies"))
    order = np.argsort(src.astype(np.int64) << 32 | dst)
    src = src[order]
    dst = dst[order]
    copies = copies[order]
    if np.array_equal(copies, copies.astype(np.uint8)):
        copies = copies.astype(np.uint8)
    is_fan_out = np.bincount(src)[src] > np.bincount(dst)[dst]
    # If a source is already being sent, fan out all of its edges.
    is_fan_out = np.isin(src, src[is_fan_out])
    # Likewise, a partial sum can cover all edges to its destination, so fewer sources are sent.
    is_fan_out = ~np.isin(dst, dst[~is_fan_out])
    fan_sources, fan_indices = np.unique(src[is_fan_out], return_inverse=True)
    sum_targets, sum_indices = np.unique(dst[~is_fan_out], return_inverse=True)
    return arrays_to_table(
        [
            (sender, receiver, "shipped", fan_sources),
            (sender, receiver, "sum_sources", src[~is_fan_out]),
            (sender, receiver, "sum_cells", sum_indices.astype(np.int32)),
            (sender, receiver, "sum_copies", copies[~is_fan_out]),
            (receiver, sender, "summed", sum_targets),
            (receiver, sender, "fan_targets", dst[is_fan_out]),
            (receiver, sender, "fan_cells", fan_indices.astype(np.int32)),
            (receiver, sender, "fan_copies", copies[is_fan_out]),
        ]
    )


def _process_block_messages(
    damping: float,
    offset: float,
    goes_on: bool,
    key: tuple[pa.Scalar, ...],
    inbox: pa.Table,
    route_table: pa.Table,
) -> pa.Table:
    """Aggregate a block's messages into vectors. If `goes_on`, return the next messages instead."""
    block = key[0].as_py()
    received = table_to_arrays(inbox)
    routes = table_to_arrays(route_table)
    degree = np.maximum(routes.pop(_VECTOR)["degree"], 1)
    vectors = received.pop(_VECTOR, {})
    offsets = received.pop(_OFFSET, {})
    for name in received.get(block, ()):
        inflow = np.zeros(len(degree))
        for peer, route in sorted(routes.items()):
            if "summed" in route:
                message = _decompress_doubles(received[peer][name])
                fan_values = message[route["fan_cells"]] * route["fan_copies"]
                np.add.at(inflow, route["fan_targets"], fan_values)
                np.add.at(
                    inflow,
                    route["summed"],
                    message[len(message) - len(route["summed"]) :],
                )
        vectors[name] = offsets.get(name, offset) + damping * inflow
    if not goes_on:
        return arrays_to_table(
            [(block, _VECTOR, name, values) for name, values in vectors.items()]
        )

    outbox = []
    for name, values in vectors.items():
        # Always send a message to self, so that a block with no incoming edges keeps its vectors.
        contributions, messages = values / degree, {block: np.zeros(0)}
        for peer, route in routes.items():
            if "shipped" in route:
                edge_values = contributions[route["sum_sources"]] * route["sum_copies"]
                partial_sums = np.bincount(route["sum_cells"], edge_values)
                messages[peer] = np.concatenate(
                    [contributions[route["shipped"]], partial_sums]
                )
        outbox += [
            (peer, block, name, _compress_doubles(message))
            for peer, message in messages.items()
        ]
    return arrays_to_table(outbox)


def _compress_doubles(doubles: np.ndarray) -> np.ndarray:
    """Encode doubles as a count and a zstd payload, byte-shuffled for better compression."""
    byte_view = doubles.astype("<f8", copy=False).view(_DOUBLE_BYTES_DTYPE)
    data = b"".join(
        byte_view[field].copy().tobytes() for field in _DOUBLE_BYTES_DTYPE.names
    )
    header = len(doubles).to_bytes(8, "little")
    return np.frombuffer(header + pa.compress(data, "zstd", asbytes=True), np.uint8)


def _decompress_doubles(message: np.ndarray) -> np.ndarray:
    doubles = np.empty(
        int.from_bytes(message[:8].tobytes(), "little"), _DOUBLE_BYTES_DTYPE
    )
    data = pa.decompress(message[8:], doubles.nbytes, "zstd", asbytes=True)
    for field, (dtype, byte_offset) in _DOUBLE_BYTES_DTYPE.fields.items():
        doubles[field] = np.frombuffer(
            data, dtype, len(doubles), byte_offset * len(doubles)
        )
    return doubles.view("<f8")


def _process_final_messages(
    damping: float, offset: float, key: tuple[pa.Scalar, ...], rows: pa.Table
) -> pa.Table:
    """Run the last `_process_block_messages` before a checkpoint; `rows` has messages and routes."""
    is_route = pc.field("is_route")
    return _process_block_messages(
        damping, offset, False, key, rows.filter(~is_route), rows.filter(is_route)
    )


def _pack_vectors(
    sizes: Mapping[int, int], key: tuple[pa.Scalar, ...], rows: pa.Table, _: pa.Table
) -> pa.Table:
    block, vectors = key[0].as_py(), []
    for name in rows.drop_columns(["block", "id"]).column_names:
        values = np.zeros(sizes[block])
        values[rows["id"].to_numpy()] = rows[name].fill_null(0.0).to_numpy()
        vectors.append((block, _VECTOR, name, values))
    return arrays_to_table(vectors)


def _unpack_vectors(
    blocks: Sequence[int],
    names: Sequence[str],
    key: tuple[pa.Scalar, ...],
    table: pa.Table,
) -> pa.Table:
    vectors = table_to_arrays(table)[_VECTOR]
    ids = blocks.index(key[0].as_py()) + len(blocks) * np.arange(len(vectors[names[0]]))
    rows = pa.table({"id": ids, **{name: vectors[name] for name in names}})
    return pa.Table.from_batches(rows.to_batches(ROWS_PER_BATCH), rows.schema)


def _combine(
    compute: Callable[[Vectors], Vectors], key: tuple[pa.Scalar, ...], table: pa.Table
) -> pa.Table:
    vectors = compute(table_to_arrays(table)[_VECTOR])
    return arrays_to_table(
        [(key[0].as_py(), _VECTOR, name, values) for name, values in vectors.items()]
    )
