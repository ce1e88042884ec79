"""Approximate k-hop reachability counts using sketches (Boldi, Rosa and Vigna's HyperANF).

Each vertex holds a HyperLogLog sketch of its reachable set and merges in the sketches of its
out-neighbours once per hop. Sketch size is bounded, so vertex pairs are never materialized.

Spark's sketch functions hash the vertices and compute the final estimates. In between, sketches are
shuffled in compressed batches, at most once to each block. Each vertex hashes to a coupon: a register
index and a value. A sparse sketch also lists its coupons, which makes its count exact; a dense sketch
has an empty list. A sparse sketch is sent as its list only, and the receiver rebuilds the registers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit

from hopwright.functions.aggregates import distinct_sketch
from hopwright.graph import Graph
from hopwright.plans.blocks import ArraysByPeer
from hopwright.plans.exchange import (
    OWN,
    RESTING,
    Block,
    exchange_over,
    expanded,
    squeezed,
)
from hopwright.plans.loops import iterate
from hopwright.plans.sparse import (
    from_message,
    parts_of,
    to_message,
    vectors_of,
    weighted_sums,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 1,024 registers give a standard error of about 3% and take at most a kilobyte per sketch.
PRECISION = 10

# Maximum number of registers per sketch that a task decompresses at a time.
_REGISTERS_PER_CHUNK = 128
_SMALL_FAN_IN = 32

# Spark serializes sketches in the Apache DataSketches format. A single-value sketch stores its
# coupon in the third word, and a dense sketch's estimate can be computed from its header alone.
_COUPON_EXPR = "bigint(conv(hex(concat({})), 16, 10)) AS coupon".format(
    ", ".join(f"substring(sketch, {byte_pos}, 1)" for byte_pos in (12, 11, 10, 9))
)
_ADDRESS_BITS = 26
_HEADER_DTYPE = np.dtype(
    {
        "names": ["preamble", "inverse_sum", "n_zeros"],
        "formats": ["8u1", "<f8", "<i8"],
        "offsets": [0, 16, 32],
    }
)


def reach_counts(graph: Graph, max_hops: int, precision: int = PRECISION) -> DataFrame:
    """Return the vertices with `reach`, the estimated vertex count within `max_hops`, including itself."""
    counts = _estimate_reach_by_hops(graph, max_hops, precision)
    return graph.numbering.restore(counts.withColumn("reach", col("reach")[max_hops]))


def hop_profile(graph: Graph, max_hops: int, precision: int = PRECISION) -> DataFrame:
    """Estimate the number of vertex pairs (`n_pairs`) within each distance `hops` from 1 to `max_hops`."""
    reach_by_vertex = _estimate_reach_by_hops(graph, max_hops, precision)
    counts = reach_by_vertex.selectExpr("posexplode_outer(reach) AS (hops, reach)")
    distances = graph.spark.range(1, max_hops + 1).selectExpr(
        "int(id) AS hops", "0L AS reach"
    )
    return (
        distances.unionByName(counts.filter(col("hops") > 0))
        .groupBy("hops")
        .agg(F.sum("reach").alias("n_pairs"))
    )


def _estimate_reach_by_hops(graph: Graph, max_hops: int, precision: int) -> DataFrame:
    """Return `id` and `reach`, an array with the estimate for each distance from 0 to `max_hops`."""
    initial_sketches = graph.numbering.ids.groupBy("id").agg(
        distinct_sketch("id", precision).alias("sketch")
    )
    reversed_links = graph.links.selectExpr("dst AS src", "src AS dst", "0Y AS weight")
    size = max(
        graph.links.count(), graph.numbering.n_vertices * max(2**precision // 16, 1)
    )
    with exchange_over(
        reversed_links, initial_sketches.selectExpr("id", _COUPON_EXPR), size
    ) as exchange:
        hop_fns = (
            partial(_run_hop, precision, hops, hops < max_hops)
            for hops in range(max_hops + 1)
        )

        def step(inbox: DataFrame) -> DataFrame:
            return exchange.relay(next(hop_fns), inbox, exchange.seeds)

        summaries = iterate(step, exchange.seeds.limit(0), max_hops + 1)

    distances = range(1, max_hops + 1)
    schema = ", ".join(
        ["id BIGINT", *(f"listed_{h} BIGINT, header_{h} BINARY" for h in distances)]
    )
    rows = exchange.rows(
        partial(_iter_sketch_headers, precision, distances), summaries, schema
    )
    sketch_template = (
        f"rpad(header_{{0}}, {_HEADER_DTYPE.itemsize + 2**precision}, x'00')"
    )
    estimate_template = (
        f"coalesce(listed_{{0}}, hll_sketch_estimate({sketch_template})) AS reach_{{0}}"
    )
    estimates = rows.selectExpr("id", *map(estimate_template.format, distances))
    # Reachable sets only grow, so keep estimates monotonic when a sketch goes from sparse to dense.
    running_max = (
        greatest(lit(1), *estimates.columns[1 : hops + 1]) for hops in distances
    )
    return estimates.select(
        "id", array(lit(1).cast("long"), *running_max).alias("reach")
    )


class _SketchUnion:
    """Merges the sketches of each target's sources. Every target must have at least one source."""

    def __init__(self, sources: np.ndarray, targets: np.ndarray) -> None:
        self._sources, self._targets = sources, targets
        counts = np.bincount(targets)
        fan_in_order = np.argsort(-counts, kind="stable")
        self._places = np.argsort(fan_in_order)
        grouped_sources = sources[np.argsort(targets, kind="stable")]
        offsets, counts = (np.cumsum(counts) - counts)[fan_in_order], counts[
            fan_in_order
        ]
        self._nth_sources = [
            grouped_sources[offsets[counts > i] + i] for i in range(_SMALL_FAN_IN)
        ]
        high_fan_in = zip(offsets, counts[counts > _SMALL_FAN_IN])
        self._further = [
            grouped_sources[offset + _SMALL_FAN_IN : offset + count]
            for offset, count in high_fan_in
        ]

    def of_registers(self, registers: np.ndarray) -> np.ndarray:
        """Return the element-wise maximum of each target's source registers."""
        merged = registers.take(self._nth_sources[0], axis=0)
        for sources in self._nth_sources[1:]:
            target_rows = merged[: len(sources)]
            np.maximum(target_rows, registers.take(sources, axis=0), out=target_rows)
        for row, sources in zip(merged, self._further):
            np.maximum(row, registers.take(sources, axis=0).max(axis=0), out=row)
        return merged.take(self._places, axis=0)

    def of_lists(self, coupon_lists: pa.Array, max_coupons: int) -> pa.Array:
        """Return each target's distinct coupons, or an empty list if it has more than `max_coupons`."""
        sources = self._sources
        targets = self._targets
        n_targets = len(self._places)
        is_dense = coupon_lists.value_lengths().to_numpy() == 0
        sparse_mask = (np.bincount(targets, is_dense[sources]) == 0)[targets]
        sums = weighted_sums(
            coupon_lists,
            sources[sparse_mask],
            targets[sparse_mask],
            sparse_mask[sparse_mask],
            n_targets,
        )
        lengths, coupons, _ = parts_of(sums)
        within_limit = lengths <= max_coupons
        return _build_coupon_lists(
            lengths * within_limit, coupons[np.repeat(within_limit, lengths)]
        )


class _SparseRegisters:
    """Expands coupon lists into registers, in chunks of `chunk_size` registers."""

    def __init__(
        self, coupon_lists: pa.Array, n_registers: int, chunk_size: int
    ) -> None:
        lengths, coupons, _ = parts_of(coupon_lists)
        self._shape = (len(coupon_lists), chunk_size)
        self._large = _find_dense_sketches(coupon_lists)
        self._owners = np.repeat(np.arange(len(coupon_lists), dtype=np.int32), lengths)
        self._coupons = coupons.astype(np.uint32)
        self._parts = (self._coupons % n_registers // chunk_size).astype(np.uint16)

    def completed(self, chunk: int, dense_batches: Iterator[np.ndarray]) -> np.ndarray:
        """Return one register chunk for all sketches. `dense_batches` supplies the dense rows, in order."""
        registers = np.zeros(self._shape, np.uint8)
        chunk_size = self._shape[1]
        in_chunk = np.flatnonzero(self._parts == chunk)
        sketch_indices = self._owners[in_chunk].astype(np.int64)
        coupons = self._coupons[in_chunk]
        values = (coupons >> _ADDRESS_BITS).astype(np.uint8)
        np.maximum.at(
            registers.ravel(),
            sketch_indices * chunk_size + coupons % chunk_size,
            values,
        )
        remaining_rows = self._large
        for batch in dense_batches:
            rows, remaining_rows = np.split(remaining_rows, [len(batch)])
            registers[rows] = batch
        return registers


def _find_dense_sketches(coupon_lists: pa.Array) -> np.ndarray:
    return np.flatnonzero(coupon_lists.value_lengths().to_numpy() == 0)


def _build_coupon_lists(lengths: np.ndarray, coupons: np.ndarray) -> pa.Array:
    return vectors_of(lengths, coupons, np.zeros(len(coupons), np.float32))


def _run_hop(
    precision: int, hops: int, goes_on: bool, block: Block, inbox: ArraysByPeer
) -> ArraysByPeer:
    """Build one block's sketches for distance `hops`, record their statistics, and send them if `goes_on`."""
    coupons = expanded(inbox[RESTING]["coupon"])
    n_registers = 2**precision
    senders = list(block.inward) if hops else []
    incoming_union = _build_incoming_union(block, senders)
    outgoing_unions = _build_outgoing_unions(block) if goes_on else {}

    # Match the threshold at which Spark's sketches switch from a coupon list to dense registers.
    max_coupons = 3 * n_registers // 32 if precision >= 8 else 7
    coupon_lists = [
        _build_coupon_lists(np.ones_like(coupons), coupons),
        *(from_message(inbox[p]) for p in senders),
    ]
    coupon_lists = pa.concat_arrays(coupon_lists)
    chunk_size = min(_REGISTERS_PER_CHUNK, n_registers)
    received = _SparseRegisters(coupon_lists, n_registers, chunk_size)
    coupon_lists = incoming_union.of_lists(coupon_lists, max_coupons)
    outbox = {}
    dense_rows_by_peer = {}
    sort_orders = {}
    for peer, union in outgoing_unions.items():
        outgoing_lists = union.of_lists(coupon_lists, max_coupons)
        outbox[peer], dense_rows_by_peer[peer] = to_message(
            outgoing_lists
        ), _find_dense_sketches(outgoing_lists)

    positions = {
        peer: _ordinal_ranks(expanded(inbox[peer]["fullness"])) for peer in senders
    }
    n_coupons = coupon_lists.value_lengths().to_numpy()
    dense_rows = _find_dense_sketches(coupon_lists)
    inverse_sums = np.zeros(len(dense_rows))
    n_zeros = np.zeros(len(dense_rows), np.int64)
    inverse_sum_lookup = np.add.outer(
        0.5 ** np.arange(256), 0.5 ** np.arange(256)
    ).ravel()
    for chunk in range(n_registers // chunk_size):
        name = f"registers {chunk}"
        dense_batches = (
            _unpack_registers(inbox[peer][name], chunk_size, positions[peer])
            for peer in senders
        )
        registers = incoming_union.of_registers(
            received.completed(chunk, dense_batches)
        )
        dense_registers = registers.take(dense_rows, axis=0)
        inverse_sums += inverse_sum_lookup[dense_registers.view(np.uint16)].sum(axis=1)
        n_zeros += (dense_registers == 0).sum(axis=1, dtype=np.uint8)
        for peer, union in outgoing_unions.items():
            sketches = union.of_registers(registers)
            if peer not in sort_orders:
                register_sums = sketches[dense_rows_by_peer[peer]].sum(
                    axis=1, dtype=np.int16
                )
                outbox[peer]["fullness"] = squeezed(register_sums)
                sort_orders[peer] = dense_rows_by_peer[peer][
                    np.argsort(register_sums, kind="stable")
                ]
            outbox[peer][name] = _bundled(sketches, sort_orders[peer])

    stats = {"listed": n_coupons, "inverse_sum": inverse_sums, "n_zeros": n_zeros}
    compressed_stats = {
        f"{name} {hops}": squeezed(values) for name, values in stats.items()
    }
    return outbox | {OWN: inbox.get(OWN, {}) | compressed_stats}


def _build_incoming_union(block: Block, senders: list[int]) -> _SketchUnion:
    """Build the union that merges local sketches, followed by the `senders`' messages, per vertex."""
    offset = len(block.ids)
    sources = [np.arange(offset)]
    targets = [np.arange(offset)]
    for side in map(block.inward.get, senders):
        sources += [
            offset + side.cells,
            offset + side.n_cells + np.arange(len(side.bare)),
        ]
        targets += [side.slots, side.bare]
        offset += side.n_cells + len(side.bare)
    return _SketchUnion(np.concatenate(sources), np.concatenate(targets))


def _build_outgoing_unions(block: Block) -> dict[int, _SketchUnion]:
    """Build, for each peer, the union that merges the block's vertex sketches into its message."""
    return {
        peer: _SketchUnion(
            np.append(side.bare, side.slots),
            np.append(np.arange(len(side.bare)), len(side.bare) + side.cells),
        )
        for peer, side in block.outward.items()
    }


def _bundled(sketches: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compress `sketches` in the given `order`.

    Sketches with equal register sums tend to contain the same hubs, so they compress well when adjacent.
    """
    return squeezed(sketches.take(order, axis=0))


def _unpack_registers(
    compressed: np.ndarray, chunk_size: int, positions: np.ndarray
) -> np.ndarray:
    return expanded(compressed).reshape(-1, chunk_size).take(positions, axis=0)


def _ordinal_ranks(values: np.ndarray) -> np.ndarray:
    return np.argsort(np.argsort(values, kind="stable"))


def _iter_sketch_headers(
    precision: int, distances: range, ids: np.ndarray, kept: ArraysByPeer
) -> Iterator[dict[str, Any]]:
    """Yield columns per distance: a sparse sketch's coupon count (`listed`) or a dense sketch's `header`."""
    columns = {"id": ids}
    for hops in distances:
        n_coupons = expanded(kept[OWN][f"listed {hops}"])
        headers = np.zeros(len(ids), _HEADER_DTYPE)
        # 10-word preamble, serial version 1, HLL family; flagged as a union result; one byte per register.
        headers["preamble"] = [10, 1, 7, precision, 0, 16, 0, 10]
        for name in ("inverse_sum", "n_zeros"):
            headers[name][n_coupons == 0] = expanded(kept[OWN][f"{name} {hops}"])
        buffers = [None, pa.py_buffer(headers.view(np.uint8))]
        binary = pa.Array.from_buffers(
            pa.binary(_HEADER_DTYPE.itemsize), len(ids), buffers
        )
        columns[f"listed_{hops}"] = pa.array(n_coupons, mask=n_coupons == 0)
        columns[f"header_{hops}"] = binary.cast(pa.binary())
    yield columns
