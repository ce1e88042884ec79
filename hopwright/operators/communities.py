"""Community detection, triangle counting and k-core decomposition on the undirected simple graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
)

from hopwright.functions.scores import safe_divide
from hopwright.graph import Graph
from hopwright.operators.degrees import undirected_degrees
from hopwright.plans.adjacency import adjacency_of
from hopwright.plans.lineage import checkpoint_and_measure
from hopwright.plans.loops import iterate, chain_steps
from hopwright.plans.skew import LookupTable

_CORE_STRIDE = 4


def detect_communities(graph: Graph, iterations: int = 5) -> DataFrame:
    """Return the vertices with their `community` and its `size`, using label propagation.

    Each label is initialized to the vertex id. In each iteration, every vertex adopts the most
    frequent label among itself and its neighbours, breaking ties by the smallest label.
    """
    numbering = graph.numbering
    self_loops = numbering.ids.selectExpr("id AS src", "id AS dst")
    receiver_id = col("edge.dst").alias("id")
    most_frequent_label = min_by("label", struct(-col("count"), "label")).alias("label")

    labels = numbering.ids.withColumn("label", col("id"))
    with adjacency_of(graph.ties.unionByName(self_loops)) as adjacency:

        def update_labels(states: DataFrame) -> DataFrame:
            label_counts = (
                adjacency.follow(states).groupBy(receiver_id, "label").count()
            )
            return label_counts.groupBy("id").agg(most_frequent_label)

        labels = adjacency.hand_back(iterate(update_labels, labels, iterations))

    sizes = labels.groupBy("label").agg(count("*").alias("size"))
    community_lookup = LookupTable(
        numbering.decode(sizes.withColumn("community", col("label")), "community")
    )
    membership = community_lookup.attach(
        labels, {"label": "label"}, community="community", size="size"
    )
    return numbering.restore(membership.drop("label"))


def triangle_counts(graph: Graph) -> DataFrame:
    """Return the vertices with their `degree`, `n_triangles` and `clustering` coefficient.

    Each edge is oriented towards its higher-degree endpoint. A vertex then has at most sqrt(2 * E)
    out-neighbours regardless of its degree, and each triangle is found exactly once, as a common
    out-neighbour of an edge's endpoints. Each edge is shuffled in one direction only, and carries
    only those neighbours of its source that rank above both endpoints.
    """
    undirected_edges = graph.ties
    degrees = LookupTable(undirected_degrees(undirected_edges))
    oriented_edges = degrees.attach_to_ends(
        undirected_edges.filter("src < dst"), "degree"
    ).selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS id",
        "if(src_degree <= dst_degree, dst, src) AS neighbour",
        "greatest(src_degree, dst_degree) AS degree",
    )
    sorted_neighbours = sort_array(collect_list(struct("degree", "neighbour")))[
        "neighbour"
    ]
    # Repartition first: partially aggregated lists take more shuffle space than the raw rows.
    out_neighbours = LookupTable(
        oriented_edges.repartition("id")
        .groupBy("id")
        .agg(sorted_neighbours.alias("above"))
    )
    candidate_edges = (
        out_neighbours.table.selectExpr(
            "id AS src", "above", "posexplode(above) AS (place, dst)"
        )
        .filter("place + 1 < size(above)")
        .selectExpr("src", "dst", "slice(above, place + 2, size(above)) AS src_above")
    )
    triangles = out_neighbours.attach(
        candidate_edges, {"dst": "id"}, dst_above="above"
    ).select(
        "src", "dst", explode(array_intersect("src_above", "dst_above")).alias("apex")
    )
    counts = (
        triangles.select(explode(array("src", "dst", "apex")).alias("id"))
        .groupBy("id")
        .agg(count("*").alias("n_triangles"))
    )
    n_neighbour_pairs = col("degree").cast("double") * (col("degree") - 1) / 2
    return (
        graph.numbering.restore(degrees.table.join(counts, "id", "left"))
        .fillna(0, ["degree", "n_triangles"])
        .withColumn("clustering", safe_divide(col("n_triangles"), n_neighbour_pairs))
    )


def community_quality(graph: Graph, communities: DataFrame) -> DataFrame:
    """Compute quality metrics for `communities` (`id`, `community`), which must cover every vertex.

    Returns one row per `community` with its `size`, its internal (`n_inside`) and cut (`n_leaving`)
    edge counts, its `conductance` (cut edges divided by total degree), and its contribution to the
    graph's `modularity`.
    """
    membership = LookupTable(
        graph.numbering.encode(communities.select("id", "community"))
    )
    endpoints = membership.attach_to_ends(graph.ties, "community").selectExpr(
        "src_community AS community", "src_community = dst_community AS inside"
    )
    counts, metrics = checkpoint_and_measure(
        membership.table.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            count("id").alias("size"),
            count("inside").alias("n_ends"),
            count_if("inside").alias("n_inner_ends"),
        ),
        n_ends=F.sum("n_ends"),
    )
    volume = col("n_ends")
    internal_volume = col("n_inner_ends")
    total_volume = lit(metrics["n_ends"])
    return counts.select(
        "community",
        "size",
        (internal_volume / 2).cast("long").alias("n_inside"),
        (volume - internal_volume).alias("n_leaving"),
        safe_divide(volume - internal_volume, volume).alias("conductance"),
        (
            safe_divide(internal_volume, total_volume)
            - safe_divide(volume, total_volume) ** 2
        ).alias("modularity"),
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Return the vertices with their `core`: the largest k for which they are in the k-core.

    The k-core is the subgraph left after repeatedly removing vertices with fewer than k neighbours.
    Instead of peeling, each vertex starts at its degree and is repeatedly updated to the h-index of
    its neighbours' values (Montresor, De Pellegrini and Miorandi). Equal values are pre-aggregated
    into counts before the window, so even a hub has at most sqrt(2 * E) rows.
    """
    receiver_id = expr("edge.dst AS id")
    cumulative_count_sql = (
        "sum(count) OVER (PARTITION BY id ORDER BY core DESC) AS n_at_least"
    )
    h_index = expr("max(least(core, n_at_least)) AS core")

    cores = undirected_degrees(graph.ties).withColumnRenamed("degree", "core")
    previous_total = -1
    with adjacency_of(graph.ties) as adjacency:

        def update_cores(states: DataFrame) -> DataFrame:
            counts = adjacency.follow(states).groupBy(receiver_id, "core").count()
            return (
                counts.selectExpr("id", "core", cumulative_count_sql)
                .groupBy("id")
                .agg(h_index)
            )

        while True:
            cores, metrics = checkpoint_and_measure(
                chain_steps(update_cores, cores, _CORE_STRIDE), total=F.sum("core")
            )
            # Values never increase, so an unchanged sum means they have all converged.
            if metrics["total"] == previous_total:
                return graph.numbering.restore(cores).fillna({"core": 0})
            previous_total = metrics["total"]
