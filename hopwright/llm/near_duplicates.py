"""Cluster exact and near-duplicate documents.

1. A single scan computes a MinHash signature per text. Texts with identical shingle sets are
   collapsed into one node.
2. An LSH forest generates candidate pairs of nodes. Only those nodes' texts are read again, and
   each pair is verified against the full shingle sets.
3. In crowded regions of the forest, only nearest neighbours are paired. If such a region still
   spans multiple components, a prefix filter finds every pair in it that could add an edge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    isnull,
    length,
    struct,
    xxhash64,
)

from hopwright.llm.batches import apply_text_udf, slice_by_bytes
from hopwright.llm.frames import (
    document_key,
    materialize_with_row_ids,
    temp_column_name,
    materialize,
    to_utf8_bytes,
)
from hopwright.llm.key_filter import broadcast_bloom_filter, may_contain
from hopwright.llm.link_groups import merge_components, with_component
from hopwright.llm.lsh_forest import (
    candidate_pairs,
    find_neighbours,
    minhash_signatures,
)
from hopwright.llm.prefix_filter import (
    likeliest_pairs,
    build_prefix_index,
    remaining_pairs,
)
from hopwright.llm.shingles import JaccardSimilarity, intersection_size
from hopwright.plans.skew import skewed_join

_SKETCH_SCHEMA = "size BIGINT, digest BINARY, roots ARRAY<BIGINT>, labels BINARY"


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Assign each row of `docs` to a duplicate group: a connected component of the similarity graph.

    A text with no words, including null, has no shingles and matches nothing. Duplicate rows each
    get their document's result. Null ids sort last, and different texts with the same id are treated
    as separate documents. Other columns are ignored. The LSH forest is tuned for similarity
    thresholds of 0.75 or higher; recall falls as the threshold drops below that.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (the group's smallest id), and `kept`, which marks
        that canonical document.
    """
    groups = _assign_duplicate_groups(docs, similarity)
    return groups.selectExpr(
        "doc.doc_id",
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "doc = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return one row per document that `find_near_duplicates` keeps, with its columns unchanged."""
    join_key = temp_column_name()
    canonical_keys = _assign_duplicate_groups(docs, similarity).select(
        col("keeper").alias(join_key)
    )
    distinct_keys = materialize(canonical_keys.distinct(), "keepers")
    # Cast to the exact materialized key type so that the join reuses the dropDuplicates shuffle.
    keyed_docs = docs.withColumn(
        join_key, document_key().cast(distinct_keys.schema[join_key].dataType)
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(distinct_keys, join_key)
        .drop(join_key)
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `doc`, `size` and `keeper` (the group's canonical document) for every row."""
    sketch = apply_text_udf(
        partial(_sketch_texts, similarity=similarity), _SKETCH_SCHEMA
    )
    sketched_docs = docs.select(
        document_key().alias("doc"), sketch.alias("own")
    ).select("doc", "own.*")
    sketches = materialize_with_row_ids(sketched_docs, "sketches")
    nulls_last = struct(isnull("doc.doc_id").alias("unnamed"), "doc")
    sketch_aggs = (first(name).alias(name) for name in ("size", "roots", "labels"))
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"), F.min(nulls_last).alias("first"), *sketch_aggs
        ),
        "distinct-sets",
    )
    clustered = nodes.select("node", "digest", "first").join(
        _cluster_similar_nodes(docs, nodes, similarity), "node"
    )
    clustered = materialize(clustered, "linked-sets")
    canonical_by_component = clustered.groupBy("component").agg(
        F.min("first").alias("overall")
    )
    canonical_by_digest = (
        skewed_join(
            clustered.select("digest", "component"),
            canonical_by_component,
            ["component"],
        )
        .join(nodes, "digest", "right")
        .select("digest", coalesce("overall", "first")["doc"].alias("keeper"))
    )
    doc_digests = sketches.select("doc", "size", "digest")
    assignments = skewed_join(
        doc_digests,
        materialize(canonical_by_digest, "group-keepers"),
        ["digest"],
        "left",
    )
    return assignments.select("doc", "size", coalesce("keeper", "doc").alias("keeper"))


def _cluster_similar_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `node` and `component` for each node that is similar to at least one other."""
    neighbours = materialize(find_neighbours(nodes), "forest-neighbours")
    candidate_nodes = nodes.join(neighbours.select("node").distinct(), "node").select(
        "node", "first.doc"
    )
    sets = _fetch_shingle_sets(
        docs, materialize(candidate_nodes, "involved-sets"), similarity
    )
    candidates = materialize(candidate_pairs(neighbours, similarity), "candidates")
    components = merge_components(_confirm(candidates, sets, similarity))

    sets = materialize(
        sets.join(_find_unresolved_nodes(neighbours, components), "node"),
        "unsettled-sets",
    )
    if sets.isEmpty():
        return components
    prefix_index = build_prefix_index(sets, similarity)
    for find_pairs in (likeliest_pairs, remaining_pairs):
        prefix_index = materialize(
            with_component(prefix_index.drop("component"), components), "prefixes"
        )
        candidates = materialize(find_pairs(prefix_index, similarity), "candidates")
        if not candidates.isEmpty():
            components = merge_components(
                _confirm(candidates, sets, similarity), components
            )
    return components


def _find_unresolved_nodes(found: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes in crowded regions that span more than one component."""
    crowded_nodes = found.filter("crowded").select("root", "node")
    mixed_regions = (
        with_component(crowded_nodes, components)
        .groupBy("root")
        .agg((F.min("component") < F.max("component")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved = skewed_join(
        crowded_nodes, materialize(mixed_regions, "mixed-regions"), ["root"]
    )
    return materialize(unresolved.select("node").distinct(), "unsettled")


def _fetch_shingle_sets(
    docs: DataFrame, candidate_nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `node`, `size` and `shingles` for each (`node`, `doc`) row of `candidate_nodes`.

    A Bloom filter drops most other documents during the scan, before the shuffle.
    """
    bloom_filter = broadcast_bloom_filter(candidate_nodes.select(xxhash64("doc")))
    sets = (
        docs.select(document_key().alias("doc"), to_utf8_bytes().alias("text"))
        .withColumn("key", xxhash64("doc"))
        .mapInArrow(
            partial(
                _shingle_matching_batches, known=bloom_filter, similarity=similarity
            ),
            "doc STRUCT<doc_id: BIGINT, text_hash: BIGINT>, shingles BINARY",
        )
        .dropDuplicates(["doc"])
    )
    size = (length("shingles") / 8).cast("long").alias("size")
    return materialize(
        sets.join(candidate_nodes, "doc").select("node", size, "shingles"),
        "shingle-sets",
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Filter the materialized `pairs` to those whose full shingle sets meet the similarity threshold."""
    endpoints = pairs.select("src", "dst", explode(array("src", "dst")).alias("node"))
    paired_sets = (
        skewed_join(endpoints, sets, ["node"])
        .groupBy("src", "dst")
        .agg(collect_list(struct("size", "shingles")).alias("sets"))
    )
    left, right = col("sets")[0], col("sets")[1]
    overlap = intersection_size(left["shingles"], right["shingles"])
    return paired_sets.filter(
        similarity.is_met(overlap, left["size"], right["size"])
    ).select("src", "dst")


def _sketch_texts(texts: list[bytes], similarity: JaccardSimilarity) -> dict[str, Any]:
    sets = similarity.shingle_sets(texts)
    return {
        "size": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        **minhash_signatures(sets),
    }


def _shingle_matching_batches(
    batches: Iterable[pa.RecordBatch],
    known: Broadcast[np.ndarray],
    similarity: JaccardSimilarity,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(may_contain(known.value, batch["key"].to_numpy()))
        for chunk in slice_by_bytes(batch["text"]):
            sets = similarity.shingle_sets(batch["text"][chunk].to_pylist())
            serialized = pa.array(
                [shingles.tobytes() for shingles in sets], pa.binary()
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc"][chunk], serialized], ["doc", "shingles"]
            )
