"""Tests for graph file loading, report writing, versioned tables and the edge store."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from hopwright.jobs.edge_store import EdgeStore
from hopwright.operators.sweep import SWEEP_LOG_SCHEMA
from hopwright.sources.file_checks import MalformedFileError, load_graph_strict
from hopwright.sources.graph_files import load_file, parse_vertices
from hopwright.sources.outputs import write_report, write_sweep_report
from hopwright.sources.versions import VersionedTable
from tests.build import table, read_text_lines
from tests.compare import assert_rows_equal


def write_text_file(path, content):
    path.write_bytes(content.encode())
    return str(path)


def make_event(event_id, day, op, src, dst):
    return event_id, datetime(2025, 3, day), datetime(2025, 3, day), op, src, dst


def test_every_line_is_loaded_or_quarantined_and_rerun_overwrites_both(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    load_file(
        spark,
        write_text_file(tmp_path / "old", "9\tOld\nold\n"),
        parse_vertices,
        output_dir,
    )
    # The malformed lines are synthetic test data.
    path = write_text_file(tmp_path / "new", '1\t"Q" x\r\n2\t\n3\ta\tb\n4\n\n#5\t\\é')
    loaded_df = load_file(spark, path, parse_vertices, output_dir)
    assert_rows_equal(loaded_df, [("1", '"Q" x'), ("2", ""), ("3", "a"), ("#5", "\\é")])
    assert_rows_equal(spark.read.parquet(f"{output_dir}/quarantine"), [("4",), ("",)])


def test_strict_load_rejects_lines_without_tab_delimiter(spark, tmp_path):
    vertices_path = write_text_file(tmp_path / "vertices", "1\tA\n1\tB\n")
    edges_path = write_text_file(tmp_path / "edges", "1\t2\n1\t2\n1 2\n")
    with pytest.raises(MalformedFileError, match="1 in the edges file"):
        load_graph_strict(spark, vertices_path, edges_path, str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["findings"]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/findings")),
        [
            ("vertices", "repeated", "1\tB", 1),
            ("edges", "repeated", "1\t2", 1),
            ("edges", "unknown_dst", "1\t2", 2),
            ("edges", "no_tab", "1 2", 1),
        ],
    )


def test_strict_load_allows_non_fatal_findings(spark, tmp_path):
    paths = write_text_file(tmp_path / "vertices", "1\tA\n"), write_text_file(
        tmp_path / "edges", "1\t2\tx\n"
    )
    assert_rows_equal(
        load_graph_strict(spark, *paths, str(tmp_path / "out")).edges,
        [("1", "2", "links")],
    )


def test_sweep_report_uses_decimal_notation_and_sweep_order(spark, tmp_path):
    rows = [
        (0.05, 0, 5, 12, 1234567890123.5, 0.0, False),
        (0.7, 1, 10, 2500, 1e-7, 100.0, True),
        (0.7, 0, 5, 12, 1.5e-27, 1e-40, False),
    ]
    write_sweep_report(
        table(spark, SWEEP_LOG_SCHEMA, rows * 2), str(tmp_path / "report")
    )
    write_sweep_report(table(spark, SWEEP_LOG_SCHEMA, rows), str(tmp_path / "report"))
    assert read_text_lines(tmp_path / "report") == [
        "0.7\t0\t5\t12\t0.0000000000000000000000000015\t0",
        "0.7\t1\t10\t2500\t0.0000001\t100",
        "0.05\t0\t5\t12\t1234567890123.5\t0",
    ]


def test_report_is_sorted_across_part_files(spark, large, tmp_path):
    lines_df = spark.range(199, -1, -1).selectExpr("id", "nullif(id, 7) || '' AS line")
    write_report(lines_df, str(tmp_path / "report"), order="id")
    assert len(list((tmp_path / "report").glob("part-*"))) > 1
    assert read_text_lines(tmp_path / "report") == [
        str(n) for n in range(200) if n != 7
    ]


def test_partially_written_version_is_ignored_and_overwritten(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert versioned_table.latest() is None
    versioned_table.write(spark.range(1), 9)
    (tmp_path / "v10").mkdir()
    # Simulate a partial file left by an interrupted writer.
    (tmp_path / "v10/part-0.parquet").write_text("cut off")
    assert_rows_equal(versioned_table.read_latest(), [(0,)])
    versioned_table.publish(spark.range(5, 6))
    versioned_table.write(spark.range(100), 10)
    assert versioned_table.numbers() == [9, 10]
    assert_rows_equal(versioned_table.read_all(), [(0,), (5,)])


def test_merge_is_idempotent_and_handles_out_of_order_events(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.load(
        table(spark, "src STRING, dst STRING", [("a", "b"), ("a", "b"), ("a", "c")])
    )
    newer_events = [
        make_event(5, 9, "remove", "a", "b"),
        make_event(6, 9, "add", "x", "y"),
        make_event(7, 9, "?", "a", "c"),
    ]
    for batch in (newer_events, [make_event(8, 2, "add", "a", "b")], newer_events):
        store.merge(table(spark, "link_events", batch))
        assert_rows_equal(store.edges(), [("a", "c", None), ("x", "y", 6)])
    assert_rows_equal(store.quarantine().select("event_id"), [(7,)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path / "store"))
    store.load(table(spark, "src STRING, dst STRING", [("a", "b")]))
    table(spark, "link_events", [make_event(1, 1, "remove", "a", "b")]).write.parquet(
        f"{tmp_path}/feed"
    )
    failing_id_expr = expr("if(op = 'remove', raise_error('stopped'), event_id)")
    with pytest.raises(Exception, match="stopped"):
        store.merge(
            spark.read.parquet(f"{tmp_path}/feed").withColumn(
                "event_id", failing_id_expr
            )
        )
    assert_rows_equal(
        EdgeStore(spark, str(tmp_path / "store")).edges(), [("a", "b", None)]
    )
