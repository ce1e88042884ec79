"""Generate candidate pairs of similar sets with an LSH forest (Bawa et al., 2005).

Each tree sorts the sets by a sequence of their MinHash values, so sets with a long common prefix
are neighbours. The required prefix length adapts to the region (the sets under one root): it is the
shortest prefix of at least `ROOT_DEPTH` values that at most `LEAF_SIZE` sets share. This bounds the
number of candidates per set and tree, regardless of how many sets are similar to it.

Two sets with similarity 0.75 share no root in any tree with probability (1 - 0.75^4)^32, about
5e-6. At similarity 0.8 it is about 5e-8.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    desc,
    every,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from hopwright.llm.frames import materialize
from hopwright.llm.shingles import JaccardSimilarity
from hopwright.llm.words import hash_ngrams, mix64
from hopwright.plans.skew import skewed_join

N_TREES = 32
ROOT_DEPTH = 4
LEAF_SIZE = 8

# Below the root, each level branches on one byte of a MinHash value reused from the next trees' roots.
_PATH_DEPTH = 8

# Larger regions are salted into multiple blocks so that they can be sorted in parallel.
_MAX_BLOCK_SIZE = 256

# In crowded regions, a set is initially compared with only this many nearest neighbours.
_N_NEAREST = 3

# Multiplying by an odd number permutes the 32-bit integers.
_N_MINHASHES = N_TREES * ROOT_DEPTH
_PERMUTATIONS = (
    mix64(np.arange(1, _N_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def minhash_signatures(sets: Sequence[np.ndarray]) -> dict[str, Any]:
    """Return each set's prefix hash per tree (`roots`) and one byte per MinHash value (`labels`)."""
    sizes = np.array([len(elements) for elements in sets])
    non_empty = np.flatnonzero(sizes)
    elements = np.concatenate(sets).astype(np.uint32)
    offsets = (np.cumsum(sizes) - sizes)[non_empty]
    minhashes = np.zeros((len(sets), _N_MINHASHES), np.uint32)
    for index, multiplier in enumerate(_PERMUTATIONS):
        minhashes[non_empty, index] = np.minimum.reduceat(
            elements * multiplier, offsets
        )
    position_bits = np.arange(_N_MINHASHES, dtype=np.uint64) << 32
    mixed_hashes = mix64(position_bits | minhashes)
    roots = hash_ngrams(mixed_hashes.ravel(), ROOT_DEPTH).view(np.int64)[::ROOT_DEPTH]
    return {
        "roots": pa.FixedSizeListArray.from_arrays(roots, N_TREES),
        "labels": [row.tobytes() for row in mixed_hashes.astype(np.uint8)],
    }


def find_neighbours(sets: DataFrame) -> DataFrame:
    """Find the neighbours that follow each set in sort order, in every tree where it shares a root.

    Args:
        sets: a materialized table of `node`, `size` and the two columns from `minhash_signatures`.

    Returns:
        `root`, `node`, `size`, `partners` (`node`, `size` and the `depth` of the common prefix),
        and `crowded`, which marks regions split below the root, where not all pairs are listed.
    """
    path_start = (col("tree") + 1) * ROOT_DEPTH + 1
    path = substring(concat("labels", "labels"), path_start, _PATH_DEPTH)
    entries = sets.select(
        "node", "size", "labels", posexplode("roots").alias("tree", "root")
    )
    entries = entries.select("root", "node", "size", path.alias("path"))
    regions = materialize(
        entries.groupBy("root").count().filter("count > 1"), "forest-regions"
    )

    salt = pmod(xxhash64("root", "node"), ceil(col("count") / _MAX_BLOCK_SIZE))
    path_window = Window.partitionBy("root", "piece").orderBy("path", "node")
    following = collect_list(struct("node", "size", "path"))

    def with_prefix_depth(neighbour: Column) -> Column:
        return neighbour.withField(
            "depth", _common_prefix_depth(neighbour["path"])
        ).dropFields("path")

    def is_candidate(neighbour: Column, index: Column) -> Column:
        return (index == 0) | (neighbour["depth"] > zeroifnull("too_shallow"))

    return (
        skewed_join(entries, regions, ["root"])
        .withColumn("piece", salt)
        .withColumn("following", following.over(path_window.rowsBetween(1, LEAF_SIZE)))
        .withColumn("partners", transform("following", with_prefix_depth))
        # Rows are sorted, so a prefix shared with the row LEAF_SIZE ahead covers more than LEAF_SIZE sets.
        .withColumn("spanning", get("partners", LEAF_SIZE - 1)["depth"])
        .withColumn(
            "too_shallow",
            F.max("spanning").over(path_window.rowsBetween(-LEAF_SIZE, 0)),
        )
        .select(
            "root",
            "node",
            "size",
            F.filter("partners", is_candidate).alias("partners"),
            (col("count") > LEAF_SIZE).alias("crowded"),
        )
    )


def candidate_pairs(neighbours: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return `src`, `dst` pairs: all neighbours in uncrowded regions, and the nearest in crowded ones."""
    size, neighbour = col("size"), col("partner")
    closeness_window = Window.partitionBy("src").orderBy(desc("closeness"), "dst")
    return (
        neighbours.select(
            "node", "size", "crowded", explode("partners").alias("partner")
        )
        .filter(
            similarity.is_met(least(size, neighbour["size"]), size, neighbour["size"])
        )
        .groupBy(
            greatest("node", neighbour["node"]).alias("src"),
            least("node", neighbour["node"]).alias("dst"),
        )
        .agg(
            every("crowded").alias("only_crowded"),
            F.sum(neighbour["depth"]).alias("closeness"),
        )
        .withColumn("place", row_number().over(closeness_window))
        .filter(~col("only_crowded") | (col("place") <= _N_NEAREST))
        .select("src", "dst")
    )


def _common_prefix_depth(other_path: Column) -> Column:
    prefix_matches = (
        (substring("path", 1, length) == substring(other_path, 1, length)).cast("int")
        for length in range(1, _PATH_DEPTH + 1)
    )
    return sum(prefix_matches, lit(ROOT_DEPTH))
