"""A size-capped Bloom filter for dropping unmatched rows before a join's shuffle."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# Maximum number of 64-bit blocks (32 MB). Additional keys only raise the false positive rate.
MAX_BLOCKS = 1 << 22

# A key's low bits select three bits within a block; the remaining bits select the block.
_BIT_SHIFTS = (0, 6, 12)
_BLOCK_SHIFT = 18


def broadcast_bloom_filter(keys: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter from a materialized single-column table of 64-bit hashes."""
    n_blocks = min(keys.count() + 1, MAX_BLOCKS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    block_masks = (
        keys.toDF("key")
        .groupBy((shiftrightunsigned("key", _BLOCK_SHIFT) % n_blocks).alias("block"))
        .agg(bit_or(expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    keys = keys.view(np.uint64)
    key_blocks = blocks[((keys >> _BLOCK_SHIFT) % len(blocks)).view(np.int64)]
    present = np.ones(len(keys), np.uint64)
    for shift in _BIT_SHIFTS:
        present &= key_blocks >> ((keys >> shift) & 63)
    return present.astype(np.bool_)
