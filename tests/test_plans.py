"""Tests for query plan scalability: shuffles, broadcasts and hot key handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from hopwright.graph import Graph, add_reverse_edges
from hopwright.operators.degrees import endpoint_degrees
from hopwright.operators.maximum import propagate_maximum
from hopwright.operators.pagerank import advance, pagerank, init_ranks
from hopwright.operators.relaxation import (
    RelaxationStep,
    mark_active,
    iterate_relaxation,
)
from hopwright.plans import skew
from hopwright.plans.adjacency import adjacency_of, hub_degree
from hopwright.plans.lanes import LaneAssignment
from hopwright.plans.lineage import checkpoint
from hopwright.plans.loops import chain_steps
from hopwright.plans.numbering import IdIndexer
from hopwright.plans.ordering import top_k_per_group, with_preceding_count, with_rank
from hopwright.plans.settings import (
    get_broadcast_threshold,
    create_loop_session,
    choose_partition_count,
    get_shared_dir,
)
from hopwright.plans.skew import KeyCounts, LookupTable, skewed_join
from hopwright.session import start_session
from hopwright.sources.tables import read_table
from tests.build import make_graph, held_settings, random_edges, table
from tests.compare import assert_rows_equal, collect_by_key


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_pagerank_iteration_shuffles_once_and_reads_cached_edges(spark, plan_of):
    graph = make_graph(spark, random_edges(1, 30, 90))
    reset_probs = {"rank": 0.1}
    with adjacency_of(graph.links) as adjacency:
        ranks = checkpoint(
            advance(
                adjacency, init_ranks(graph.numbering.ids, reset_probs), reset_probs, 1
            )
        )
        plan = plan_of(advance(adjacency, ranks, reset_probs, 4))
    assert plan.count("ENSURE_REQUIREMENTS") == 4
    assert plan.count("InMemoryTableScan") == 4
    assert "Python" not in plan and "Broadcast" not in plan


def test_relaxation_iteration_shuffles_once_and_reads_cached_edges(spark, plan_of):
    graph = make_graph(spark, random_edges(2, 30, 90))
    with adjacency_of(graph.links) as adjacency:
        step = RelaxationStep(adjacency, {"label": col("label")})
        states = checkpoint(
            step(mark_active(graph.numbering.ids.withColumn("label", col("id"))))
        )
        plan = plan_of(chain_steps(step, states, 3))
    assert plan.count("ENSURE_REQUIREMENTS") == 3
    assert plan.count("InMemoryTableScan") == 3


def test_hub_edges_are_spread_across_partitions(spark, plan_of):
    edges = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS src", "id % 2 AS dst"
    )
    with adjacency_of(edges) as adjacency:
        first_hop = adjacency.follow(spark.range(5000))
        assert first_hop.count() == 300_000
        assert largest_partition_fraction(first_hop) < 2 / choose_partition_count(
            spark, 300_000
        )
        assert collect_by_key(
            first_hop.filter("id = 0").select("id", "degree").distinct()
        ) == {0: 100_040}
        second_hop = adjacency.follow(first_hop.selectExpr("edge.dst AS id"))
        assert plan_of(second_hop).count("InMemoryTableScan") == 2


def test_parallel_edges_are_deduplicated_without_extra_shuffle(spark, plan_of):
    edges = spark.range(600).selectExpr(
        "id % 2 AS src", "id % 3 AS dst", "id - 2 AS weight"
    )
    with adjacency_of(edges, least="weight") as adjacency:
        out_edges = adjacency.follow(spark.range(2)).select("id", "edge.*")
        assert plan_of(out_edges).count("Exchange hashpartitioning") == 2
        assert_rows_equal(out_edges, [(n % 2, n % 3, n - 2) for n in range(6)])


def test_parallel_edges_are_deduplicated_with_one_sort_and_no_hash_aggregate(
    spark, plan_of
):
    edges = spark.range(600).selectExpr(
        "id % 2 AS src", "id % 3 AS dst", "id AS weight"
    )
    with adjacency_of(
        add_reverse_edges(edges, "backward"), ["backward"], least="weight"
    ) as adjacency:
        cached_plan = plan_of(adjacency.sources()).partition("InMemoryRelation")[2]
    assert cached_plan.count("Sort [") == 1
    assert "HashAggregate" not in cached_plan


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_join_spreads_duplicate_hot_key_rows_across_partitions(spark, large, hot_key):
    skewed_df = spark.range(0, 9000, numPartitions=24).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS id"
    )
    names_df = spark.range(9000).selectExpr("id", "-id AS name")
    with held_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        for joined_df in (
            skewed_join(skewed_df, names_df, ["id"], "left"),
            LookupTable(names_df).attach(skewed_df, {"id": "id"}, "left", name="name"),
        ):
            assert joined_df.filter("name <=> -id").count() == joined_df.count() == 9000
            assert largest_partition_fraction(joined_df) < 0.25


def test_lookup_broadcasts_only_when_selected_columns_fit_threshold(spark, plan_of):
    columns = ["id", "id AS small", "array_repeat(id, 500) AS wide"]
    lookup = LookupTable(spark.range(100).selectExpr(*columns))
    df = spark.range(10**5)
    with held_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert get_broadcast_threshold(spark) == 16_384
        assert "BroadcastHashJoin" in plan_of(
            lookup.attach(df, {"id": "id"}, found="small")
        )
        assert "Broadcast" not in plan_of(lookup.attach(df, {"id": "id"}, found="wide"))


def test_scan_prunes_unused_columns(spark, small_data, plan_of):
    plan = plan_of(endpoint_degrees(read_table(spark, small_data, "arcs")))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert plan.count("Exchange") == 1


def test_only_expensive_inputs_are_materialized(spark, small_data, plan_of):
    edges = read_table(spark, small_data, "arcs")
    ids = spark.range(5).toDF("src")
    assert "FileScan" in plan_of(skewed_join(edges, ids, ["src"]))
    assert "FileScan" not in plan_of(
        skewed_join(edges.distinct(), ids, ["src"], costly=True)
    )
    lookup = LookupTable(edges, stored=True)
    assert lookup.table is edges and lookup.n_rows == edges.count()


def test_top_k_per_group_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", col("id") % 3)
    plan = plan_of(top_k_per_group(df, ["group"], ["id"], 2))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_id_indexer_assigns_dense_indices_in_id_order(spark, large):
    ids = [f"v{i}" for i in range(50)]
    ids += ["", " ", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
    vertices = table(spark, "id STRING, name STRING", zip(ids, ids))
    assert_rows_equal(IdIndexer(vertices).vertices, enumerate(sorted(ids)))


def test_preceding_count_and_rank_span_range_partitions(spark, large):
    df = spark.range(60).selectExpr("id", "if(id < 50, 'big', 'small') AS team")
    counts_df = with_preceding_count(df, ["id"], by=["team"]).drop("team")
    assert collect_by_key(counts_df) == {n: n if n < 50 else n - 50 for n in range(60)}
    ranked_df = with_rank(df.drop("team"), floor(col("id") / 10), "place")
    assert collect_by_key(ranked_df) == {n: 51 - n // 10 * 10 for n in range(60)}


@pytest.mark.parametrize("n_runs", [3, 40])
def test_lane_pack_and_unpack_round_trip(spark, large, n_runs):
    rows = [
        (f"run {run}", run % 7 + offset, run + 0.5)
        for run in range(n_runs)
        for offset in (0, 1)
    ]
    df = table(spark, "run STRING, id BIGINT, value DOUBLE", rows)
    lanes = LaneAssignment(df, "run")
    assert_rows_equal(lanes.unpack(lanes.pack(df, "value"), "value"), rows)


def test_partition_count_scales_with_graph_size(spark):
    assert choose_partition_count(spark, 0) == 2
    assert choose_partition_count(spark, 10**12) >= 10**5


def test_large_sparse_graph_uses_all_cores(spark):
    vertices = spark.range(2_000_000).selectExpr("id", "int(id % 7) AS value")
    edges = spark.range(100).selectExpr("id AS src", "id + 1000 AS dst")
    values = propagate_maximum(Graph(vertices, edges, closed=True))
    assert (
        largest_partition_fraction(values) < 1.1 / spark.sparkContext.defaultParallelism
    )


def test_hub_degree_threshold_stays_high_with_many_sources(spark):
    assert (
        hub_degree(spark, 10**10, load=30_000)
        == hub_degree(spark, 10**10, load=16)
        > 100_000
    )
    assert hub_degree(spark, 10**4, load=30_000) > 3_000


def test_hot_key_broadcast_respects_size_limit(spark, large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEY_BYTES", 100)
    df = spark.range(1000).selectExpr("if(id < 500, -1, id % 50) AS id")
    hot_keys = KeyCounts(df, ["id"]).over(5)
    assert_rows_equal(hot_keys.select(df, ["id"]).distinct(), [(-1,)])


def test_overlapping_loops_do_not_modify_parent_session_conf(spark):
    original_conf = spark.conf.getAll
    edges = make_graph(spark, [(1, 2)]).edges
    contexts = [adjacency_of(edges), adjacency_of(edges, n_vertices=10**9)]
    for context in contexts:
        loop_session = context.__enter__().follow(spark.range(3)).sparkSession
        assert loop_session.conf.get("spark.sql.adaptive.enabled") == "false"
        assert spark.conf.getAll == original_conf
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.getAll == original_conf


def test_loop_session_inherits_parent_sql_conf(spark):
    start_session("settings that come too late", {"spark.executor.memory": "2g"})
    with held_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            create_loop_session(spark, 5).conf.get("spark.sql.session.timeZone")
            == "Asia/Tokyo"
        )


def test_loop_preserves_session_conf_on_success_and_failure(spark):
    original_conf = spark.conf.getAll
    pagerank(make_graph(spark, [(1, 2)]), iterations=1)
    with pytest.raises(ValueError, match="reset probability"):
        pagerank(make_graph(spark, [(1, 2)]), reset_prob=0)
    assert spark.conf.getAll == original_conf


def test_loop_tolerates_cache_eviction(spark, large):
    graph = make_graph(spark, [(n, n + 1) for n in range(10)])
    seeds = mark_active(graph.id_table(0).withColumn("hops", lit(0)))
    with adjacency_of(graph.edges) as adjacency:
        for progress in iterate_relaxation(
            RelaxationStep(adjacency, {"hops": col("hops") + 1}), seeds
        ):
            spark.catalog.clearCache()
    assert collect_by_key(progress.states.drop("active")) == {n: n for n in range(11)}


def test_shared_dir_uses_configured_checkpoint_dir():
    checkpoint_dirs = ["file:/elsewhere/1"]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(f"{path}2"),
    )
    spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(spark) == get_shared_dir(spark) == "hdfs:///shared/2"
    assert len(checkpoint_dirs) == 2


def test_shared_dir_raises_on_cluster_without_shared_storage():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    local_warehouse_conf = {
        "spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf=local_warehouse_conf))


def test_shared_dir_falls_back_to_shared_warehouse_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
        master="yarn",
    )
    spark = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///w"}
    )
    assert get_shared_dir(spark) == "hdfs:///w/_checkpoints"


def test_file_backed_edges_are_read_from_cache_in_every_iteration(
    spark, small_data, large, plan_of
):
    edges = add_reverse_edges(read_table(spark, small_data, "arcs"), flag="backward")
    with adjacency_of(edges, ["backward"], load=100) as adjacency:
        step = RelaxationStep(adjacency, {"label": col("label")})
        states = checkpoint(
            mark_active(adjacency.sources().withColumn("label", col("id")))
        )
        plan = plan_of(chain_steps(step, states, 3))
    assert "_shard" in plan
    assert plan.count("InMemoryTableScan") == 3
