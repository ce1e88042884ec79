"""Cached adjacency lists for iterative algorithms, with hub vertices salted across tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    min_by,
    struct,
)

from hopwright.plans.lanes import MAX_LANES
from hopwright.plans.lineage import checkpoint_edges
from hopwright.plans.settings import (
    create_loop_session,
    rebind_to_session,
    choose_partition_count,
    derive_session,
)
from hopwright.plans.skew import SALT_COLUMN, HotKeys, KeyCounts

# Below this degree, scanning a list is faster than the extra shuffle needed to salt it.
MIN_HUB_DEGREE = 50_000
MAX_HUB_SHARE_OF_PARTITION = 0.25

# Memory needed to sort a partition's edges into lists, in numeric values per edge.
_GROUPING_LOAD_FACTOR = 2

# Force sort-based aggregation, so that a single sort deduplicates and groups the edges and leaves
# the lists ordered for sort-merge joins.
_SORT_AGGREGATE_SETTINGS = {
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}

# Lists are never empty, and `explode_outer` avoids a non-empty filter in every iteration.
_EXPLODE_EDGES = "explode_outer(edges) AS edge"


class Adjacency:
    """Adjacency lists that are joined with the vertex states once per iteration.

    The lists are partitioned and sorted by `keys`, like messages aggregated by receiver, so the
    join needs no shuffle. If there are hubs, the states take one extra shuffle to replicate each
    hub's state to every shard of its list.

    Each `follow` method returns the state columns, `degree`, and `edge`: a struct of `dst` and the
    edge attributes. It references `states` only once, so the query plan grows linearly with the
    number of iterations.

    The returned DataFrames are bound to the loop's private session; see `hand_back`.
    """

    def __init__(
        self,
        adjacency_lists: DataFrame,
        layers: Sequence[str],
        hubs: HotKeys | None,
        loop_session: SparkSession,
        caller_session: SparkSession,
    ) -> None:
        self.layers = list(layers)
        self.keys = [*layers, "id"]
        self._lists = adjacency_lists.hint("merge")
        self._hubs = hubs
        self._loop = loop_session
        self._caller = caller_session

    def adopt(self, rows: DataFrame) -> DataFrame:
        """Rebind `rows` to the loop session so that its settings apply."""
        return rebind_to_session(self._loop, rows)

    def hand_back(self, rows: DataFrame) -> DataFrame:
        """Rebind checkpointed `rows` from the loop session to the caller's session."""
        return rebind_to_session(self._caller, rows)

    def has_edge(self, condition: Column) -> bool:
        """Return whether any `edge` satisfies `condition`."""
        return (
            not self.adopt(self._lists)
            .selectExpr(_EXPLODE_EDGES)
            .filter(condition)
            .isEmpty()
        )

    def sources(self) -> DataFrame:
        """Return the keys of the vertices that have out-edges."""
        return self.adopt(self._lists).select(*self.keys).distinct()

    def follow(self, states: DataFrame) -> DataFrame:
        """Return one row per state row and out-edge of its vertex."""
        return self._join(states, "inner").selectExpr("*", _EXPLODE_EDGES)

    def follow_all(self, states: DataFrame) -> DataFrame:
        """Return one row per edge, with null state columns where the source has no state."""
        return self._join(states, "right").selectExpr("*", _EXPLODE_EDGES)

    def follow_active(self, states: DataFrame) -> DataFrame:
        """Return the out-edges of `active` rows, plus every state row with a null `edge`.

        A hub's state row is returned once per shard.
        """
        edges_and_self_expr = (
            "explode_outer(if(active, array_append(edges, NULL), NULL)) AS edge"
        )
        return self._join(states, "left").selectExpr("*", edges_and_self_expr)

    def _join(self, states: DataFrame, how: str) -> DataFrame:
        states = self.adopt(states)
        if self._hubs is None:
            return states.join(self._lists, self.keys, how)
        return self._hubs.replicate(states, self.keys).join(
            self._lists, [*self.keys, SALT_COLUMN], how
        )


@contextmanager
def adjacency_of(
    edges: DataFrame,
    layers: Sequence[str] = (),
    load: int = 1,
    n_vertices: int = 0,
    least: str | None = None,
) -> Iterator[Adjacency]:
    """Build and cache the adjacency lists of `edges` for the duration of a `with` block.

    Any result needed after the block must be checkpointed inside it.

    Args:
        edges: `src`, `dst` and any attributes, read from files or from `checkpoint_edges`. An
            optional `copies` column gives the number of edges a row counts as in `degree`.
        layers: columns that identify independent graphs, so that one loop can process them all.
        load: approximate number of values sent per edge per iteration. A higher load results in
            fewer edges per partition.
        n_vertices: number of vertices that have a state, with or without an incoming edge.
        least: an attribute by which to deduplicate parallel edges, keeping its minimum. This
            needs no extra shuffle, but `degree` is then no longer exact.
    """
    spark = edges.sparkSession
    keys = [*layers, "id"]
    edges = edges.withColumnRenamed("src", "id")
    edge = struct(*(name for name in edges.columns if name not in keys))
    degree = F.sum("copies") if "copies" in edges.columns else count("*")

    key_counts = KeyCounts(edges, keys)
    n_values = max(
        key_counts.total * max(load, _GROUPING_LOAD_FACTOR), n_vertices * load
    )
    n_partitions = choose_partition_count(spark, n_values)
    hubs = key_counts.over(hub_degree(spark, key_counts.total, load))
    partition_keys = keys
    if hubs is not None:
        # Safe to broadcast: this table has the same keys as `hubs`, whose size was measured.
        hub_degrees = checkpoint_edges(
            hubs.select(edges, keys).groupBy(*keys).agg(degree.alias("hub_degree"))
        )
        edges = hubs.scatter(edges, keys).join(broadcast(hub_degrees), keys, "left")
        degree = coalesce(F.max("hub_degree"), degree)
        partition_keys = [*keys, SALT_COLUMN]

    loop_session = create_loop_session(spark, n_partitions)
    partitioned = rebind_to_session(
        derive_session(loop_session, _SORT_AGGREGATE_SETTINGS), edges
    )
    partitioned = partitioned.repartition(n_partitions, *partition_keys)
    if least is not None:
        dedup_keys = [
            *partition_keys,
            *partitioned.drop(*partition_keys, least).columns,
        ]
        # With a plain `min`, Spark would drop the sort and build two hash tables of all edges.
        min_value = min_by(least, least).alias(least)
        partitioned = (
            partitioned.sortWithinPartitions(*dedup_keys)
            .groupBy(*dedup_keys)
            .agg(min_value)
        )
    adjacency_lists = (
        partitioned.groupBy(*partition_keys)
        .agg(collect_list(edge).alias("edges"), degree.alias("degree"))
        .persist()
    )
    try:
        yield Adjacency(adjacency_lists, layers, hubs, loop_session, spark)
    finally:
        adjacency_lists.unpersist()


def hub_degree(spark: SparkSession, n_edges: float, load: int = 1) -> float:
    """Return the out-degree above which a vertex's adjacency list is salted.

    `load` is capped at the maximum row width: any excess adds rows for all vertices equally, so it
    causes no skew.
    """
    row_width = min(load, MAX_LANES)
    edges_per_partition = n_edges / choose_partition_count(spark, n_edges * row_width)
    return max(
        MIN_HUB_DEGREE / row_width, MAX_HUB_SHARE_OF_PARTITION * edges_per_partition
    )
