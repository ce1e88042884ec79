"""Weakly and strongly connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    every,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hopwright.graph import Graph, add_reverse_edges, duplicate_with_direction_flag
from hopwright.operators.block_relaxation import least_sums
from hopwright.operators.degrees import endpoint_degrees
from hopwright.operators.relaxation import (
    RelaxationStep,
    mark_active,
    run_to_completion,
    relax,
    iterate_relaxation,
)
from hopwright.plans.adjacency import adjacency_of
from hopwright.plans.lineage import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_measure,
    checkpoint_edges,
)
from hopwright.plans.skew import LookupTable, skewed_join

_ITERATIONS_PER_CONTRACTION = 10


def connected_components(graph: Graph) -> DataFrame:
    """Return `id`, `component` (its smallest id) and `size`, ignoring edge direction.

    Labels propagate for a few iterations, which is enough for a small-world graph. If they have not
    converged, vertices sharing a label are contracted into one and the smaller graph is labelled
    recursively. Long chains therefore take a logarithmic number of iterations.
    """
    if dict(graph.vertices.dtypes)["id"] == "bigint":
        labels = component_labels(graph.known_edges.select("src", "dst"))
    else:
        labels = graph.numbering.decode(
            component_labels(graph.links.drop("copies")), "id"
        )
    return _labels_to_components(graph.vertices.select("id"), labels)


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return the vertices with `component` (its smallest id), `size` and `is_trap`.

    A trap is a component with at least one internal edge and no outgoing edges.
    """
    if dict(graph.vertices.dtypes)["id"] == "bigint":
        components = _compute_scc_with_traps(
            graph.vertices.select("id"), graph.known_edges
        )
        attributes = graph.vertices.drop(*components.drop("id").columns)
        return attributes.join(components, "id", "left")
    numbering = graph.numbering
    components = _compute_scc_with_traps(numbering.ids, graph.links)
    return numbering.restore(numbering.decode(components, "component"))


def bow_tie_regions(graph: Graph) -> DataFrame:
    """Return the vertices with their bow-tie `region` (Broder et al.).

    The `core` is the largest strongly connected component, with ties broken by the smallest id.
    Vertices in `in` can reach the core, those in `out` are reachable from it, and those in `apart`
    have no path to or from it.
    """
    numbering = graph.numbering
    membership = _compute_scc_membership(numbering.ids, graph.links)
    core_vertex = membership.table.orderBy(desc("size"), "id").limit(1)
    seeds = duplicate_with_direction_flag(
        checkpoint(core_vertex.selectExpr("id", "true AS reached"))
    )
    edges = add_reverse_edges(graph.links.drop("copies"), flag="backward")
    with adjacency_of(edges, ["backward"]) as adjacency:
        reached = relax(RelaxationStep(adjacency, {"reached": col("reached")}), seeds)
    region = (
        when(count("*") == 2, "core").when(bool_or("backward"), "in").otherwise("out")
    )
    regions = reached.groupBy("id").agg(region.alias("region"))
    return numbering.restore(regions).fillna({"region": "apart"})


def _compute_scc_with_traps(ids: DataFrame, edges: DataFrame) -> DataFrame:
    membership = _compute_scc_membership(ids, edges)
    traps = LookupTable(
        membership.attach_to_ends(edges.select("src", "dst"), "component")
        .groupBy(col("src_component").alias("component"))
        .agg(every(col("src_component") == col("dst_component")).alias("is_trap"))
        .filter("is_trap")
    )
    flagged = traps.attach(
        membership.table, {"component": "component"}, "left", is_trap="is_trap"
    )
    return flagged.fillna({"is_trap": False}).select(
        "id", "component", "size", "is_trap"
    )


def _compute_scc_membership(ids: DataFrame, edges: DataFrame) -> LookupTable:
    """Return a lookup table of `id`, `component` and `size` for all the 64-bit `ids`.

    Each pass assigns a vertex its minimum upstream label and its minimum downstream label. If the
    two match, the vertex belongs to that label's component. All members of a component share the
    same label pair, so the next pass keeps only edges between unresolved vertices with equal pairs.
    """
    edges = edges.filter(col("src") != col("dst")).select("src", "dst")
    resolved_batches = []
    while True:
        labels = LookupTable(
            _propagate_labels_bidirectional(edges, seed=len(resolved_batches))
        )
        is_resolved = col("upstream") == col("downstream")
        label = struct(lit(len(resolved_batches)).alias("seed"), "upstream").alias(
            "label"
        )
        resolved_batches.append(labels.table.filter(is_resolved).select("id", label))
        unresolved_labels = LookupTable(labels.table.filter(~is_resolved), stored=True)
        unresolved_edges = unresolved_labels.attach_to_ends(
            edges, "upstream", "downstream"
        ).filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
        remaining_edges = _trim_sources_and_sinks(
            checkpoint(unresolved_edges.select("src", "dst"))
        )
        edges, n_edges = checkpoint_and_count(remaining_edges)
        if n_edges == 0:
            return LookupTable(
                _labels_to_components(
                    ids, reduce(DataFrame.unionByName, resolved_batches)
                )
            )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return `id` and a `label` unique to its component for each 64-bit endpoint of `edges`."""
    with adjacency_of(add_reverse_edges(edges)) as adjacency:
        step = RelaxationStep(adjacency, {"label": col("label")})
        seeds = mark_active(_init_hash_labels(adjacency.sources()))
        progress = run_to_completion(
            iterate_relaxation(step, seeds, _ITERATIONS_PER_CONTRACTION)
        )
        labels = progress.states.drop("active")
        if progress.n_active == 0:
            return labels
        # Neighbours can differ only if the one with the smaller label has not sent it yet.
        messages = adjacency.follow(progress.states.filter("active"))
        messages = messages.selectExpr("edge.dst AS id", "label AS src")
        contracted_edges, _ = checkpoint_and_count(
            skewed_join(messages, labels, ["id"], costly=True)
            .filter(col("src") < col("label"))
            .selectExpr("src", "label AS dst")
        )
    label_mapping = LookupTable(
        component_labels(
            checkpoint_edges(adjacency.hand_back(contracted_edges).distinct())
        )
    )
    relabelled = label_mapping.attach(labels, {"label": "id"}, "left", merged="label")
    return checkpoint(
        relabelled.select("id", coalesce("merged", "label").alias("label"))
    )


def _init_hash_labels(vertices: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `id` with its hash, so that the ordering of ids cannot slow down convergence.

    For a given seed, hashing a 64-bit integer is collision-free.
    """
    return (
        vertices.select("id").distinct().withColumn("label", xxhash64(lit(seed), "id"))
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges incident to vertices with zero in- or out-degree, which cannot be on a cycle."""
    candidate_ids = (
        endpoint_degrees(edges).filter("in_degree > 0 AND out_degree > 0").select("id")
    )
    return LookupTable(candidate_ids).attach_to_ends(edges, how="semi")


def _propagate_labels_bidirectional(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `id` with its minimum `upstream` and `downstream` labels, including its own.

    Vertices with zero in- or out-degree cannot be on a cycle and get no initial label. The pivot,
    the vertex with the highest min(in-degree, out-degree), gets the smallest label, which usually
    resolves the largest component in a single pass.
    """
    degrees, metrics = checkpoint_and_measure(
        endpoint_degrees(edges).withColumn("busy", least("in_degree", "out_degree")),
        n_edges=zeroifnull(F.sum("out_degree")),
        busiest=max_by("id", struct("busy", "id")),
    )
    pivot_hash = xxhash64(lit(seed), lit(metrics["busiest"]).cast("long"))
    label = xxhash64(lit(seed), "id").bitwiseXOR(pivot_hash).bitwiseXOR(lit(-(2**63)))
    seeds = degrees.filter("busy > 0").select("id", label.alias("label"))
    zero_weight_arcs = edges.selectExpr("src", "dst", "0Y AS weight")
    labels = run_to_completion(
        least_sums(zero_weight_arcs, seeds, two_way=True, n_arcs=metrics["n_edges"])
    ).states
    return labels.groupBy("id").agg(
        F.min(when(~col("backward"), col("label"))).alias("upstream"),
        F.min(when(col("backward"), col("label"))).alias("downstream"),
    )


def _labels_to_components(ids: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `id` with its `component` (the smallest id sharing its label) and its `size`.

    An unlabelled id forms a singleton component.
    """
    component_lookup = LookupTable(
        labels.groupBy("label").agg(
            F.min("id").alias("component"), count("*").alias("size")
        )
    )
    membership = component_lookup.attach(
        labels, {"label": "label"}, component="component", size="size"
    )
    return ids.join(membership, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
    )
