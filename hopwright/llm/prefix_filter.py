"""Candidate pairs for a set similarity join, by prefix and positional filtering (Xiao et al., 2008).

Shingles are ordered globally by ascending frequency. The first shingle that two sets share bounds
their overlap by each set's suffix length from that position. Only a short prefix of each set can
therefore produce a match, and a very frequent passage produces no candidates unless it makes up
nearly all of a text.

Each set is labeled with its known connected `component`. Pairs within a component are redundant
and are never generated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
)

from hopwright.llm.frames import materialize
from hopwright.llm.shingles import JaccardSimilarity
from hopwright.plans.skew import skewed_join


def build_prefix_index(
    shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the prefix shingles of each set, which can be its first match with a similar set.

    Args:
        shingle_sets: a materialized DataFrame of `node`, `size` and binary-encoded `shingles`.

    Returns:
        `node`, `size`, `shingle`, and `rest`: the suffix length, including this shingle.
    """

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        arrays = [np.frombuffer(blob.as_py(), np.int64) for blob in packed]
        return pa.array(arrays, pa.list_(pa.int64()))

    shingle_array = arrow_udf(unpack_shingles, "ARRAY<BIGINT>")("shingles")
    postings = shingle_sets.select(
        "node", "size", explode_outer(shingle_array).alias("shingle")
    )
    postings = materialize(postings, "crowd-shingles")
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    min_overlap = ceil(col("size") * similarity.percent / 100)
    return (
        skewed_join(
            postings, materialize(shared_shingles, "shared-shingles"), ["shingle"]
        )
        .groupBy("node", "size")
        .agg(sorted_shingles.alias("shared"), count("*").alias("n_shared"))
        .filter(col("n_shared") >= min_overlap)
        .withColumn("prefix", F.slice("shared", 1, col("n_shared") - min_overlap + 1))
        .select(
            "node", "size", "n_shared", posexplode("prefix").alias("place", "shingle")
        )
        .select(
            "node", "size", "shingle", (col("n_shared") - col("place")).alias("rest")
        )
    )


def likeliest_pairs(entries: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Pair each set with only the highest-scoring candidate for each shingle in its prefix.

    If a cluster of variants derives from one source text, that text is the top candidate. Verifying
    these pairs first leaves few for `remaining_pairs`. `entries` is the materialized output of
    `build_prefix_index` with a `component` column added.
    """
    score = (100 + similarity.percent) * col("rest") - similarity.percent * col("size")
    best = F.max(struct(score.alias("promise"), "node", "size", "rest", "component"))
    top_candidates = (
        _filter_indexing_prefix(entries, similarity)
        .groupBy("shingle")
        .agg(best.alias("other"))
    )
    joined = skewed_join(
        entries, materialize(top_candidates, "shingle-leaders"), ["shingle"]
    )
    return _distinct_pairs(joined.filter(_candidate_join_condition(similarity)))


def remaining_pairs(entries: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return `src` and `dst` for all candidate pairs across different components.

    Each set is first checked against the best-case bounds of every other component, and is joined
    to a component's members only if that check passes.
    """
    index_entries = _filter_indexing_prefix(entries, similarity)
    bounds = struct(
        "component", F.min("size").alias("size"), F.max("rest").alias("rest")
    )
    component_bounds = index_entries.groupBy("shingle", "component").agg(
        bounds.alias("other")
    )
    probe_entries = (
        skewed_join(
            entries,
            materialize(component_bounds.drop("component"), "best-cases"),
            ["shingle"],
        )
        .filter(_candidate_join_condition(similarity))
        .select(*entries.columns, col("other.component").alias("target"))
    )
    members = index_entries.select(
        "shingle",
        col("component").alias("target"),
        struct("node", "size", "rest", "component").alias("other"),
        col("node").alias("member"),
    )
    joined = skewed_join(
        members, materialize(probe_entries, "open-cases"), ["shingle", "target"]
    )
    return _distinct_pairs(joined.filter(_candidate_join_condition(similarity)))


def _filter_indexing_prefix(
    entries: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the entries that can be the first match with a similar set of equal or larger size."""
    return entries.filter(similarity.is_met(col("rest"), col("size"), col("size")))


def _candidate_join_condition(similarity: JaccardSimilarity) -> Column:
    size, other = col("size"), col("other")
    is_cross_component = col("component") != other["component"]
    can_meet_threshold = similarity.is_met(
        least("rest", other["rest"]), size, other["size"]
    )
    return is_cross_component & (other["size"] <= size) & can_meet_threshold


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    node_cols = ("node", "other.node")
    return matches.select(
        greatest(*node_cols).alias("src"), least(*node_cols).alias("dst")
    ).distinct()
