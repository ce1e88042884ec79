"""Exact top-k link prediction by common neighbours, with skew handling for hubs.

A non-hub vertex has few neighbours, so they are paired directly. That is too expensive for hubs,
so their neighbours are assigned to buckets (the `shelf` column): one per subset of the vertex's
largest hubs, and one for its hub group (the `circle` column), which is all vertices with exactly
the same hubs. A candidate that shares only hubs with a vertex can reach its top k only from the
top of a bucket, so only those candidates are generated. The remaining, unindexed hubs are joined
per group rather than per vertex, so vertices with identical hubs cost no more than a single
vertex, however many hubs they have. If that would produce many group pairs, more hubs are indexed
instead. Common neighbours are then counted exactly for every candidate pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_position,
    array_prepend,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    every,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from hopwright.graph import Graph, add_reverse_edges
from hopwright.operators.degrees import undirected_degrees
from hopwright.plans.lineage import checkpoint
from hopwright.plans.ordering import top_k_per_group, with_preceding_count
from hopwright.plans.settings import get_shuffle_partitions
from hopwright.plans.skew import LookupTable, skewed_join

# A vertex with more neighbours than this is a hub.
HUB_DEGREE = 256

# A vertex is indexed under every subset of its largest hubs. The number of indexed hubs affects
# only the plan, not the result; at the maximum, one vertex's subsets take about 300 KB.
MIN_INDEXED_HUBS = 6
MAX_LISTED_HUBS = 12

# Cost of a group overlap relative to a candidate pair: twice the shuffles, in both directions.
_CANDIDATES_PER_OVERLAP = 4

# Maximum number of list positions that a single row is exploded into.
_POSITIONS_PER_ROW = 1024


class CandidateRanking:
    """Scores a candidate as the sum of three integer terms. By default only the first is used."""

    def of_common(self, n_common: Column) -> Column:
        """Return the score term for the common neighbour count. Must be non-decreasing."""
        return n_common

    def of_degree(self, degree: Column) -> Column:
        """Return the score term for the candidate's degree."""
        return lit(0)

    def of_kinds(self, own: Column, other: Column) -> Column:
        """Return the score term for the `kind` of the vertex and that of the candidate."""
        return lit(0)


def suggest_neighbours(graph: Graph, k: int = 10) -> DataFrame:
    """Return `id`, `position`, `candidate` and `n_common` for each vertex's top `k` candidates.

    Edges are treated as undirected. Ties are broken by the smallest candidate id.
    """
    vertices = undirected_degrees(graph.ties).withColumn("kind", lit(0))
    pairs = generate_candidates(graph.ties, vertices, k, CandidateRanking())
    top_candidates = top_k_per_group(
        pairs, ["src"], [desc("n_common"), "dst"], k
    ).selectExpr("src AS id", "position", "dst AS candidate", "n_common")
    return graph.numbering.decode(checkpoint(top_candidates), "id", "candidate")


def generate_candidates(
    edges: DataFrame, vertices: DataFrame, k: int, ranking: CandidateRanking
) -> DataFrame:
    """Return `src`, `dst` and `n_common` for non-adjacent pairs with a common neighbour.

    A pair is pruned only if `k` other candidates of `src` are guaranteed to rank above `dst`,
    with either a higher score or an equal score and a smaller id.

    Args:
        edges: checkpointed bidirectional edges between vertex indices.
        vertices: `id`, `degree`, and a non-null, low-cardinality `kind`.
    """
    vertex_lookup = LookupTable(vertices, n_hubs=count_if(col("degree") > HUB_DEGREE))
    if not vertex_lookup.measures["n_hubs"]:
        return _count_common_neighbours(_generate_neighbour_pairs(edges), edges)

    enriched_edges = checkpoint(vertex_lookup.attach_to_ends(edges, "degree", "kind"))
    src_is_hub = col("src_degree") > HUB_DEGREE
    hub_edges = enriched_edges.filter(src_is_hub).selectExpr(
        "src AS hub",
        "src_degree",
        "dst AS id",
        "dst_degree AS degree",
        "dst_kind AS kind",
    )
    hub_profiles = LookupTable(_build_hub_profiles(hub_edges), widest=F.max("width"))
    overlaps = None
    n_indexed = _choose_indexed_hub_count(hub_edges, hub_profiles, k)
    if n_indexed < hub_profiles.measures["widest"]:
        hub_profiles = LookupTable(
            hub_profiles.table.withColumn("hubs", F.slice("hubs", 1, n_indexed))
        )
        overlaps = _circle_overlaps(hub_edges, hub_profiles)
    hub_candidates = _top_candidates_per_bucket(
        hub_profiles.table, overlaps, k, ranking
    ).withColumn("shared", lit(0))
    pair_counts = checkpoint(
        _count_common_neighbours(
            _generate_neighbour_pairs(enriched_edges.filter(~src_is_hub)).unionByName(
                hub_candidates
            ),
            edges,
        )
    )

    pairs = hub_profiles.attach_to_ends(pair_counts, "hubs", "circle", how="left")
    n_hubs = _count_common_indexed_hubs()
    if overlaps is not None:
        pairs = skewed_join(
            pairs, overlaps, ["src_circle", "dst_circle"], "left", costly=True
        )
        n_hubs = coalesce("n_hubs", n_hubs)
    return pairs.select("src", "dst", (col("n_common") + n_hubs).alias("n_common"))


def _generate_neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Emit a row with `shared` = 1 per pair of neighbours of each `src`, which must not be a hub."""
    return (
        edges.repartition(get_shuffle_partitions(edges.sparkSession), "src")
        .groupBy("src")
        .agg(collect_list("dst").alias("around"))
        .select(explode("around").alias("src"), "around")
        .select("src", explode("around").alias("dst"), lit(1).alias("shared"))
    )


def _count_common_neighbours(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum `shared` for each pair of distinct, non-adjacent vertices."""
    return (
        pairs.filter(col("src") != col("dst"))
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.sum("shared").alias("n_common"), every(isnotnull("shared")).alias("apart")
        )
        .filter("apart")
        .drop("apart")
    )


def _build_hub_profiles(hub_edges: DataFrame) -> DataFrame:
    """Return each hub neighbour's largest `hubs` in order, hub count (`width`) and group key.

    The group key, `circle`, is the digest of all the vertex's hubs, prefixed with -1 so that it
    cannot collide with a hub subset.
    """
    top_hubs = (
        top_k_per_group(hub_edges, ["id"], [desc("src_degree"), "hub"], MAX_LISTED_HUBS)
        .groupBy("id", "degree", "kind")
        .agg(sort_array(collect_list(struct("position", "hub")))["hub"].alias("hubs"))
    )
    group_keys = hub_edges.groupBy("id").agg(
        array_prepend(_set_digest("hub"), -1).alias("circle"), count("*").alias("width")
    )
    return top_hubs.join(group_keys, "id")


def _choose_indexed_hub_count(
    hub_edges: DataFrame, hub_profiles: LookupTable, k: int
) -> int:
    """Return the number of hubs to index that minimizes the estimated cost.

    Each extra indexed hub doubles a vertex's buckets, but avoids comparing its group with every
    other group adjacent to that hub. Indexing all hubs is linear in the number of hub neighbours,
    which bounds the cost.
    """
    max_indexed = min(hub_profiles.measures["widest"], MAX_LISTED_HUBS)
    if max_indexed <= MIN_INDEXED_HUBS:
        return max_indexed
    choices = range(MIN_INDEXED_HUBS, max_indexed + 1)
    hub_position = array_position("hubs", col("hub"))
    n_groups = count("*").cast("double")
    pair_count_exprs = {
        f"pairs_{n}": n_groups * count_if(~hub_position.between(1, n)) for n in choices
    }
    pair_counts = (
        _get_representative_hub_edges(
            _get_group_representatives(hub_profiles), hub_edges
        )
        .groupBy("hub")
        .agg(*(expr.alias(name) for name, expr in pair_count_exprs.items()))
        .agg(*map(F.sum, pair_count_exprs))
        .first()
    )
    candidate_count_exprs = (
        (col("degree") + k) * 2 ** least("width", lit(n)) for n in choices
    )
    candidate_counts = hub_profiles.table.agg(
        *map(F.sum, candidate_count_exprs)
    ).first()
    costs = [
        _CANDIDATES_PER_OVERLAP * n_pairs + n_candidates
        for n_pairs, n_candidates in zip(pair_counts, candidate_counts)
    ]
    return choices[costs.index(min(costs))]


def _get_group_representatives(hub_profiles: LookupTable) -> LookupTable:
    """Return `id` and `hubs` of each hub group's representative, the member with the lowest id."""
    representative = F.min(struct("id", "hubs")).alias("first")
    return LookupTable(
        hub_profiles.table.groupBy("circle")
        .agg(representative)
        .select("first.*", "circle")
    )


def _get_representative_hub_edges(
    representatives: LookupTable, hub_edges: DataFrame
) -> DataFrame:
    """Return one row per representative `id` and adjacent `hub`, with its indexed `hubs`."""
    return representatives.attach(
        hub_edges.select("hub", "id"), {"id": "id"}, hubs="hubs"
    )


def _set_digest(column: str) -> Column:
    """Aggregate a column into an order-independent 128-bit hash. Its values must be distinct."""
    return array(*(bit_xor(xxhash64(lit(seed), column)) for seed in (0, 1)))


def _find_closed_subsets(hub_profiles: DataFrame) -> LookupTable:
    """Map each `hubs` list to its closed `subsets`: those with no superset of the same members."""
    all_subsets_expr = (
        "explode(transform(sequence(1, shiftleft(1, size(hubs)) - 1),"
        " mask -> filter(hubs, (hub, bit) -> getbit(mask, bit) = 1))) AS subset"
    )
    subsets = checkpoint(
        hub_profiles.select("hubs").distinct().selectExpr("hubs", all_subsets_expr)
    )
    largest_subsets = (
        subsets.groupBy("subset")
        .agg(_set_digest("hubs").alias("holders"))
        .groupBy("holders")
        .agg(max_by("subset", size("subset")).alias("subset"))
    )
    closed_subsets = skewed_join(
        subsets, largest_subsets.select("subset"), ["subset"], "semi"
    )
    return LookupTable(
        closed_subsets.groupBy("hubs").agg(collect_list("subset").alias("subsets"))
    )


def _count_common_indexed_hubs() -> Column:
    return zeroifnull(array_size(array_intersect("src_hubs", "dst_hubs")))


def _circle_overlaps(hub_edges: DataFrame, hub_profiles: LookupTable) -> DataFrame:
    """Return `src_circle`, `dst_circle` and their number of common hubs, `n_hubs`.

    Only includes pairs of groups with a common hub that at least one of them does not index.
    """
    representatives = _get_group_representatives(hub_profiles)
    is_indexed_expr = "array_contains(hubs, hub) AS is_listed"
    hub_edges = checkpoint(
        _get_representative_hub_edges(representatives, hub_edges).selectExpr(
            "hub", "id", is_indexed_expr
        )
    )
    unindexed_edges = hub_edges.filter("NOT is_listed").selectExpr("hub", "id AS src")
    pairs = skewed_join(
        hub_edges.withColumnRenamed("id", "dst"), unindexed_edges, ["hub"]
    )
    counts = (
        add_reverse_edges(pairs.filter("is_listed OR src < dst").select("src", "dst"))
        .unionByName(unindexed_edges.selectExpr("src", "src AS dst"))
        .groupBy("src", "dst")
        .count()
    )
    return checkpoint(
        representatives.attach_to_ends(counts, "hubs", "circle", costly=True).select(
            "src_circle",
            "dst_circle",
            (col("count") + _count_common_indexed_hubs()).alias("n_hubs"),
        )
    )


def _top_candidates_per_bucket(
    hub_profiles: DataFrame,
    overlaps: DataFrame | None,
    k: int,
    ranking: CandidateRanking,
) -> DataFrame:
    """Pair each hub neighbour (`src`) with the top candidates (`dst`) for each of its buckets.

    A hub subset draws candidates from its own bucket, and a hub group from the buckets of the
    groups it overlaps. Each vertex needs `k` candidates besides itself and its existing neighbours.
    """
    buckets = "subsets" if overlaps is None else array_append("subsets", col("circle"))
    with_subsets = _find_closed_subsets(hub_profiles).attach(
        hub_profiles, {"hubs": "hubs"}, subsets="subsets"
    )
    bucketed = with_subsets.select(
        "id",
        "kind",
        (col("degree") + k).alias("need"),
        ranking.of_degree(col("degree")).alias("merit"),
        explode(buckets).alias("shelf"),
    )
    members = checkpoint(
        with_preceding_count(bucketed, [desc("merit"), "id"], by=["shelf", "kind"])
    )
    candidate_lists = _merge_candidate_lists(members, overlaps, ranking)

    join_keys = {"shelf": "shelf", "kind": "kind"}
    last_positions = LookupTable(
        candidate_lists.groupBy(*join_keys).agg(F.max("n_before").alias("last"))
    )
    sources = last_positions.attach(
        members.selectExpr("id AS src", *join_keys, "need"), join_keys, last="last"
    )
    positions = _places(sources, least("need", "last"))
    return skewed_join(positions, candidate_lists, [*join_keys, "n_before"]).select(
        "src", "dst"
    )


def _merge_candidate_lists(
    members: DataFrame, overlaps: DataFrame | None, ranking: CandidateRanking
) -> DataFrame:
    """Return as many candidates (`dst`) as each source bucket and `kind` needs, ranked by score.

    The members of one kind in one bucket form a sorted run, whose order is the same for every
    source. A run whose head ranks below `n` other heads can fill `n` fewer positions, so most runs
    are pruned entirely.
    """
    head = min_by(struct("merit", "id"), "n_before").alias("head")
    sorted_runs = checkpoint(
        members.groupBy("shelf", "kind").agg(
            F.max("need").alias("need"), F.max("n_before").alias("last"), head
        )
    )
    subsets = sorted_runs.filter("shelf[0] >= 0").select("shelf").distinct()
    bucket_pairs = subsets.selectExpr(
        "shelf AS own_shelf", "shelf", "size(shelf) AS n_hubs"
    )
    if overlaps is not None:
        bucket_pairs = bucket_pairs.union(overlaps)
    sources = sorted_runs.selectExpr("shelf AS own_shelf", "kind AS own_kind", "need")
    source_pairs = skewed_join(bucket_pairs, sources, ["own_shelf"], costly=True)
    pair_score = ranking.of_common(col("n_hubs")) + ranking.of_kinds(
        col("own_kind"), col("kind")
    )
    candidate_runs = skewed_join(
        source_pairs, sorted_runs.drop("need"), ["shelf"]
    ).withColumn("bonus", pair_score)

    source_keys = ["own_shelf", "own_kind"]
    head_order = [(col("bonus") + col("head.merit")).desc(), col("head.id")]
    top_runs = with_preceding_count(candidate_runs, head_order, source_keys).filter(
        "n_before <= need"
    )
    positions = _places(top_runs, least(col("need") - col("n_before"), "last"))
    candidates = skewed_join(
        positions, members.drop("need"), ["shelf", "kind", "n_before"]
    ).selectExpr(*source_keys, "id AS dst", "bonus + merit AS merit")
    ranked = with_preceding_count(candidates, [desc("merit"), "dst"], source_keys)
    return checkpoint(
        ranked.drop("merit").withColumnsRenamed(
            dict(zip(source_keys, ("shelf", "kind")))
        )
    )


def _places(rows: DataFrame, last: Column) -> DataFrame:
    """Explode each row into one row per `n_before` from 0 to `last`, inclusive.

    Long ranges are split into chunks and repartitioned to spread the work across tasks.
    """
    chunk_starts = explode(sequence(lit(0), col("_last"), lit(_POSITIONS_PER_ROW)))
    chunks = rows.withColumn("_last", last).withColumn("_first", chunk_starts)
    repartitioned = checkpoint(
        chunks.repartition(get_shuffle_partitions(rows.sparkSession))
    )
    positions = sequence(
        "_first", least("_last", col("_first") + _POSITIONS_PER_ROW - 1)
    )
    return repartitioned.withColumn("n_before", explode(positions)).drop(
        "_first", "_last"
    )
