"""Tests for streaming jobs: correct output after each batch and exactly-once failure recovery."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hopwright.plans.numbering import IdIndexer
from hopwright.queries import loading_sql, streams, streams_sql
from hopwright.sources.runs import (
    BroadcastVertices,
    SortedRunStore,
    get_live_run_versions,
)
from hopwright.sources.versions import VersionedTable
from hopwright.streaming.changing_costs import DynamicShortestCostsJob
from hopwright.streaming.edges import (
    EdgeFileIngestJob,
    DegreeCountJob,
    TripletEnrichmentJob,
)
from hopwright.streaming.fixpoints import MaxPropagationJob, ShortestCostsJob
from hopwright.streaming.link_events import DailyLinkActivityJob, LinkStateJob
from hopwright.streaming.ranks import IncrementalPageRankJob
from tests import brute_force
from tests.build import write_data_dir, random_edges, table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_by_key, run_sql
from tests.odd_rows import EDGE_CASE_TABLES


def run_batch(job, schema, rows, crash=False):
    """Run one micro-batch. With `crash`, fail between the write and the commit, then retry."""
    landing_dir = f"{job.folder}/landing"
    input_df = table(job.spark, schema, rows)
    input_df.write.mode("append").parquet(landing_dir)
    stream_df = job.spark.readStream.schema(input_df.schema).parquet(landing_dir)
    if crash:
        original_process = job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(job, "process", process_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped before"):
                job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


def make_event(event_id, day, op, hours_late=0):
    event_ts = datetime(2025, 3, day, 23, 30)
    return event_id, event_ts, event_ts + timedelta(hours=hours_late), op, "a", "b"


def test_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    job = EdgeFileIngestJob(spark, str(tmp_path))
    run_batch(job, "link_lines", [("1\t2",), ("1\t2",), ("",)], crash=True)
    run_batch(
        EdgeFileIngestJob(spark, str(tmp_path)), "link_lines", [("1\t2",), ("3",)]
    )
    assert_rows_equal(job.table(), [("1", "2", "links")] * 3)
    assert_rows_equal(job.quarantine(), [("",), ("3",)])


def test_degrees_are_correct_across_compaction_and_failures(spark, tmp_path):
    for n in range(1, 5):
        job = DegreeCountJob(spark, str(tmp_path), compact_every=2)
        run_batch(job, "arcs", [(1, 2, None), (2, 2, 1)], crash=n in (2, 3))
        assert collect_by_key(job.table()) == {1: (n, 0), 2: (n, 2 * n)}


def test_edges_with_unmatched_endpoints_are_quarantined(spark, tmp_path):
    job = TripletEnrichmentJob(
        table(spark, "people", [("a", None, None), ("b", "Bo", 3)]), str(tmp_path)
    )
    run_batch(
        job,
        "relations",
        [("a", "b", None), ("a", "x", "friend"), (None, "b", "friend")],
        True,
    )
    assert_rows_equal(job.table(), [("a", None, None, None, "b", "Bo", 3)])
    assert_rows_equal(job.quarantine(), [("a", "x", "friend"), (None, "b", "friend")])


def test_edge_batch_is_read_from_source_once(spark, large, tmp_path):
    people_df = table(spark, "people", [("a", None, None), ("", "Bo", 3)])
    job = TripletEnrichmentJob(people_df, str(tmp_path / "job"))
    landing_dir = str(tmp_path / "landing")
    unmatched = [
        ("a", "x", "friend"),
        ("A", "a", None),
        (None, "", None),
        *[("a", None, None)] * 5,
    ]
    edges_df = table(
        spark, "relations", [*[("a", "", None)] * 9, ("a", "a", "follow"), *unmatched]
    )
    edges_df.write.parquet(landing_dir)
    query = job.start(spark.readStream.schema(edges_df.schema).parquet(landing_dir))
    query.awaitTermination()
    job.process(edges_df.limit(0), 1)
    self_loop = ("a", None, None, "follow", "a", None, None)
    assert_rows_equal(
        job.table(), [*[("a", None, None, None, "", "Bo", 3)] * 9, self_loop]
    )
    assert_rows_equal(job.quarantine(), unmatched)
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == edges_df.count()
    )


def test_out_of_order_event_does_not_overwrite_newer_state(spark, tmp_path):
    job = LinkStateJob(spark, str(tmp_path), compact_every=1)
    run_batch(
        job, "link_events", [make_event(1, 9, "remove"), make_event(2, 20, "touch")]
    )
    run_batch(job, "link_events", [make_event(3, 2, "add", hours_late=500)], crash=True)
    assert_rows_equal(job.table().select("present", "last_event_id"), [(False, 1)])
    assert_rows_equal(job.quarantine().select("event_id"), [(2,)])


def test_events_are_deduplicated_regardless_of_arrival_delay(spark, tmp_path):
    job = DailyLinkActivityJob(spark, str(tmp_path))
    run_batch(
        job,
        "link_events",
        [make_event(1, 1, "add"), make_event(2, 1, "add", hours_late=25)],
        crash=True,
    )
    run_batch(
        job, "link_events", [make_event(3, 28, "remove"), make_event(4, 28, "ADD")]
    )
    run_batch(
        job,
        "link_events",
        [make_event(1, 1, "add"), make_event(5, 1, "add", hours_late=24)],
    )
    assert_rows_equal(
        job.table(),
        [(date(2025, 3, 1), "b", 2, 0, 2), (date(2025, 3, 28), "b", 0, 1, -1)],
    )
    assert_rows_equal(
        job.quarantine().select("event_id", "reason"), [(2, "late"), (4, "invalid")]
    )


def test_arc_is_relaxed_when_its_source_becomes_reachable(spark, tmp_path):
    job = ShortestCostsJob(spark, str(tmp_path), source=1)
    run_batch(job, "arcs", [(2, 3, 1), (3, 4, 1), (1, 4, 50), (1, 5, None)])
    assert collect_by_key(job.table()) == {1: 0, 4: 50}
    run_batch(job, "arcs", [(1, 2, -1)], crash=True)
    assert collect_by_key(job.table()) == {1: 0, 2: -1, 3: 0, 4: 1}
    with pytest.raises(StreamingQueryException, match="negative cycle"):
        run_batch(job, "arcs", [(4, 2, -3)])
    assert collect_by_key(job.table())[4] == 1


def test_max_value_propagates_along_new_arcs(spark, large, tmp_path):
    job = MaxPropagationJob(
        table(spark, "nodes", [(1, 9), (2, None), (3, -4)]), str(tmp_path), default=1
    )
    run_batch(job, "arcs", [(2, 3, None), (3, 4, 1)])
    assert collect_by_key(job.table()) == {1: 9, 2: None, 3: -4, 4: 1}
    run_batch(job, "arcs", [(1, 2, 1)], crash=True)
    assert collect_by_key(job.table()) == {1: 9, 2: 9, 3: 9, 4: 9}


def test_refreshed_ranks_are_within_one_percent_of_exact_pagerank(spark, small_data):
    expected = brute_force.exact_pagerank(*brute_force.load_link_graph(small_data))
    ranks = collect_by_key(streams.stream_rank_refresh(spark, small_data))
    assert ranks == pytest.approx(expected, rel=0.01)
    assert sum(ranks.values()) == pytest.approx(len(ranks))


@pytest.mark.parametrize(
    "query, sql, stop_at",
    [
        (streams.stream_degrees, streams_sql.ARC_END_DEGREES, "table/v1"),
        (streams.stream_edge_file_ingest, loading_sql.EDGE_TABLE, "landing/v1"),
        (streams.stream_shortest_costs, streams_sql.REACHED_COSTS, "states/v1"),
    ],
    ids=["in a batch", "while landing", "between edges and states"],
)
def test_interrupted_query_resumes_from_output_directory(
    spark, tmp_path, monkeypatch, query, sql, stop_at
):
    data_dir = write_data_dir(tmp_path / "data", EDGE_CASE_TABLES)
    output_dir = tmp_path / "out"
    original_write = VersionedTable.write

    def write_uncommitted_then_fail(versioned_table, df, version, *options):
        original_write(versioned_table, df, version, *options)
        if versioned_table.folder(version).endswith(stop_at):
            (output_dir / stop_at / "_SUCCESS").unlink()
            raise RuntimeError("stopped halfway")

    def get_part_file_mtimes():
        return {file: file.stat().st_mtime_ns for file in output_dir.rglob("part-*")}

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped halfway"
    ):
        patch.setattr(VersionedTable, "write", write_uncommitted_then_fail)
        query(spark, data_dir, str(output_dir))
    assert_matches_sql(query(spark, data_dir, str(output_dir)), sql, data_dir)
    mtimes_after_recovery = get_part_file_mtimes()
    assert_matches_sql(query(spark, data_dir, str(output_dir)), sql, data_dir)
    assert get_part_file_mtimes() == mtimes_after_recovery


def fail_on_full_regroup(job, monkeypatch):
    monkeypatch.setattr(
        job, "settle", lambda *_: pytest.fail("all edges were regrouped")
    )


def test_small_batches_lower_costs_without_full_regroup(spark, tmp_path, monkeypatch):
    job, arcs = ShortestCostsJob(spark, str(tmp_path), 1), random_edges(
        1, 60, 300, range(5, 30)
    )
    job.process(table(spark, "arcs", arcs), 0)
    fail_on_full_regroup(job, monkeypatch)
    batches = [
        random_edges(2, 70, 10, range(3)),
        [],
        [(1, 99, 0), (99, 7, -1), (98, 1, 1)],
    ]
    for batch_id, batch in enumerate(batches, 1):
        job.process(table(spark, "arcs", batch), batch_id)
        arcs += batch
        assert collect_by_key(job.table()) == {
            v: r[0] for v, r in brute_force.routes(arcs, 1).items()
        }
    assert spark.read.parquet(f"{tmp_path}/states/v2").isEmpty()


def test_small_batch_propagates_values_and_adds_new_vertices(
    spark, tmp_path, monkeypatch
):
    job = MaxPropagationJob(
        table(spark, "nodes", [(1, 9), (2, None), (3, -4)]), str(tmp_path), default=1
    )
    job.process(table(spark, "arcs", [(2, 3), *((n, 10) for n in range(11, 99))]), 0)
    fail_on_full_regroup(job, monkeypatch)
    job.process(table(spark, "arcs", [(1, 4), (4, 2), (5, 6)]), 1)
    assert collect_by_key(job.table().filter("id <= 10")) == {
        1: 9,
        2: 9,
        3: 9,
        4: 9,
        5: 1,
        6: 1,
        10: 1,
    }


def test_ranks_are_correct_after_each_batch_and_crash_recovery(
    spark, tmp_path, monkeypatch
):
    ids = [f"a{n}" for n in range(60)]
    links = []
    encoded_counts = []
    job = IncrementalPageRankJob(
        table(spark, "id STRING", zip(ids)), str(tmp_path), 0.01, reset_prob=0.3
    )
    original_encode = IdIndexer.encode_edges

    def count_and_encode(indexer, edges):
        encoded_counts.append(edges.count())
        return original_encode(indexer, edges)

    monkeypatch.setattr(IdIndexer, "encode_edges", count_and_encode)
    for batch_id, batch_size in enumerate([150, 150, 10]):
        batch = [
            (ids[src], ids[dst])
            for src, dst, _ in random_edges(batch_id, 60, batch_size)
        ]
        if batch_size == 10:
            fail_on_full_regroup(job, monkeypatch)
        run_batch(job, "link_lines", zip(map("\t".join, batch)), crash=batch_id > 0)
        links += batch
        expected = brute_force.exact_pagerank(ids, links, reset_prob=0.3)
        assert collect_by_key(job.table()) == pytest.approx(expected, rel=0.01)
    assert encoded_counts == [150, 150, 10]


def test_compaction_bounds_live_runs_and_lookups_avoid_shuffle(spark, tmp_path, capsys):
    assert max(len(get_live_run_versions(n_batches)) for n_batches in range(4**5)) == 15
    store = SortedRunStore(
        VersionedTable(spark, str(tmp_path)), "id", lambda df: df.distinct()
    )
    for batch_id in range(6):
        store.append(spark.range(batch_id, batch_id + 2), batch_id)
    assert (store.versions.count(), get_live_run_versions(6)) == (6, [5, 4, 3])
    result_df = store.read().of(BroadcastVertices(table(spark, "depots", [(1,), (5,)])))
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "In(_bucket" in plan and "hashpartitioning" not in plan
    assert_rows_equal(result_df, [(1,), (5,), (5,)])


def expected_costs_after_events(arcs, events):
    """Return the costs from vertex 1 after applying valid events in order (None if unbounded)."""
    weighted_arcs = sorted((arc for arc in arcs if arc[2] is not None), reverse=True)
    weights = {(src, dst): weight for src, dst, weight in weighted_arcs}
    valid_events = [
        e
        for e in events
        if e[3] in ("add", "remove") and None not in (e[1], e[4], e[5])
    ]
    for *_, op, src, dst, weight in sorted(
        valid_events, key=lambda event: (event[1], event[0])
    ):
        weights[src, dst] = weight if op == "add" else None
    active_arcs = [
        (*pair, weight) for pair, weight in weights.items() if weight is not None
    ]
    reachable = brute_force.bfs_distances(
        brute_force.build_adjacency_list(active_arcs), 1
    )
    unbounded = brute_force.find_negative_cycle_reachable(
        [arc for arc in active_arcs if arc[0] in reachable]
    )
    routes = brute_force.routes(
        [arc for arc in active_arcs if arc[1] not in unbounded], 1
    )
    return {vertex: route[0] for vertex, route in routes.items()} | dict.fromkeys(
        unbounded
    )


def test_small_batches_handle_cost_increases_and_negative_cycle_recovery(
    spark, tmp_path, monkeypatch
):
    arcs = [(1, 2, 1), (1, 2, 3), (2, 3, 0), (3, 2, 0), (3, 4, 1), (1, 4, 9), (4, 5, 1)]
    job = DynamicShortestCostsJob(table(spark, "arcs", arcs), str(tmp_path), source=1)
    events = []
    job.large_batch_share = 1
    batches = [
        [(5, "add", 1, 6, 2)],
        [(5, "remove", 1, 2, None), (1, "remove", 1, 6, None)],
        [(6, "add", 6, 3, -1), (6, "add", 1, 4, 20), (9, "touch", 4, 5, 7)],
        [(7, "add", 3, 2, -1)],
        [(8, "add", 6, 3, None)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            (batch_id, datetime(2025, 3, day), None, *change) for day, *change in batch
        ]
        events += rows
        with monkeypatch.context() as patch:
            patch.setattr("hopwright.streaming.fixpoints.MAX_LOCAL_STEPS", 5)
            if batch_id not in (0, 3):
                fail_on_full_regroup(job, patch)
            job.process(table(spark, "arc_events", rows), batch_id)
        assert collect_by_key(job.table()) == expected_costs_after_events(arcs, events)


def test_costs_match_brute_force_on_sample_change_feed(spark, small_data):
    columns = "event_id, event_ts, received_ts, op, src, dst, weight"
    _, events = run_sql(f"SELECT {columns} FROM arc_events", small_data)
    expected = expected_costs_after_events(run_sql("FROM arcs", small_data)[1], events)
    assert (
        collect_by_key(streams.stream_costs_with_removals(spark, small_data))
        == expected
    )
