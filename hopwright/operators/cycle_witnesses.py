"""One negative cycle from each strong component that has any, spelled out so it can be repaired.

As in `negative_cycles`, walks start at the negative arcs and go on only while they cost less than
nothing. Here they remember their whole path, and one that comes back to a vertex of it more cheaply
has closed a cycle. A component's search ends with its first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from hopwright.graph import Graph
from hopwright.operators.components import strongly_connected_components
from hopwright.operators.negative_cycles import filter_weighted_arcs
from hopwright.operators.relaxation import SHORT_STRIDE, RelaxationStep, mark_active
from hopwright.plans.adjacency import adjacency_of
from hopwright.plans.lineage import checkpoint_and_measure, checkpoint_edges
from hopwright.plans.loops import chain_steps
from hopwright.plans.skew import LookupTable

_EMPTY_WALK_SQL = (
    "struct(true AS open, 0L AS cost, 0 AS hops, array(id) AS path, array(0L) AS costs)"
)

# `costs` holds the cumulative cost at each vertex of the path. Closed walks sort before open ones.
_NEW_COST = "walk.cost + edge.weight"
_COST_AT_LAST_VISIT = "get(walk.costs, int(array_position(walk.path, edge.dst)) - 1)"
_EXTENDED_WALK = f"""struct(
    {_COST_AT_LAST_VISIT} IS NULL AS open, {_NEW_COST} AS cost, walk.hops + 1 AS hops,
    array_append(walk.path, edge.dst) AS path, array_append(walk.costs, {_NEW_COST}) AS costs
)"""
_SHOULD_CONTINUE = (
    f"edge IS NULL OR (walk.open AND {_NEW_COST} < coalesce({_COST_AT_LAST_VISIT}, 0))"
)


def negative_cycles_by_component(graph: Graph) -> DataFrame:
    """Return `component` (its smallest id), `size`, and one cycle's `path`, `weights` and `cost`.

    The path starts and ends at the cycle's smallest id. Parallel arcs are deduplicated, keeping the
    minimum weight.
    """
    min_weight_arcs = (
        filter_weighted_arcs(graph.known_edges)
        .groupBy("src", "dst")
        .agg(F.min("weight"))
    )
    arcs = checkpoint_edges(min_weight_arcs.toDF("src", "dst", "weight"))
    membership = LookupTable(strongly_connected_components(Graph.from_edges(arcs)))
    internal_arcs = checkpoint_edges(
        membership.attach_to_ends(arcs, "component")
        .filter("src_component = dst_component")
        .selectExpr("src_component AS component", *arcs.columns)
    )
    sizes = membership.table.filter("id = component").select("component", "size")
    weight_type = arcs.schema["weight"].dataType.simpleString()
    return _extract_cycles(
        _find_cycle_walks(internal_arcs).join(sizes, "component"), weight_type
    )


def explode_cycle_arcs(cycles: DataFrame) -> DataFrame:
    """Explode the cycles into one row per arc, with `component`, `src`, `dst` and `weight`."""
    exploded = cycles.selectExpr(
        "component", "path", "posexplode(weights) AS (place, weight)"
    )
    return exploded.selectExpr(
        "component", "path[place] AS src", "path[place + 1] AS dst", "weight"
    )


def _find_cycle_walks(arcs: DataFrame) -> DataFrame:
    """`component` and a `walk` that ends with a negative cycle."""
    start_vertices = (
        arcs.filter("weight < 0").selectExpr("component", "src AS id").distinct()
    )
    walks = mark_active(start_vertices.withColumn("walk", expr(_EMPTY_WALK_SQL)))
    result_batches = []
    with adjacency_of(arcs, ["component"]) as adjacency:
        step = RelaxationStep(
            adjacency, {"walk": expr(_EXTENDED_WALK)}, only_if=expr(_SHOULD_CONTINUE)
        )
        while True:
            walks, metrics = checkpoint_and_measure(
                chain_steps(step, walks, SHORT_STRIDE), n_active=count_if("active")
            )
            closed_walks = adjacency.hand_back(walks).filter("NOT walk.open")
            best_walks = LookupTable(
                closed_walks.groupBy("component").agg(F.min("walk").alias("walk"))
            )
            result_batches.append(best_walks.table)
            if metrics["n_active"] == 0:
                return reduce(DataFrame.unionByName, result_batches)
            walks = best_walks.attach(walks, {"component": "component"}, "anti")


def _extract_cycles(walks: DataFrame, weight_type: str) -> DataFrame:
    """Trim each walk to its cycle and rotate the cycle to start at its smallest id."""
    entry_index_sql = "int(array_position(walk.path, element_at(walk.path, -1))) - 1"
    min_id_sql = "array_min(slice(path, entry + 1, n_arcs))"
    rotation_sql = f"int(array_position(path, {min_id_sql})) - 1 - entry"
    return (
        walks.selectExpr("component", "size", "walk.*", f"{entry_index_sql} AS entry")
        .selectExpr("*", "hops - entry AS n_arcs")
        .selectExpr("*", f"sequence({rotation_sql}, {rotation_sql} + n_arcs) AS steps")
        .selectExpr("*", "transform(steps, step -> entry + step % n_arcs) AS places")
        .selectExpr(
            "component",
            "size",
            "transform(places, place -> path[place]) AS path",
            "transform(slice(places, 1, n_arcs),"
            f" place -> (costs[place + 1] - costs[place])::{weight_type}) AS weights",
            "cost - costs[entry] AS cost",
        )
    )
