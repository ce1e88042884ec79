"""Tests for CLI commands and resumable jobs."""

from pathlib import Path

import pytest

from hopwright import GraphSchemaError
from hopwright.cli import main, discover_queries
from hopwright.jobs.property_graph import property_graph_build
from hopwright.operators.pagerank import pagerank
from tests.build import write_data_dir, table, read_text_lines
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on a small dataset and returns the output directory."""
    data_dir = write_data_dir(
        tmp_path / "data",
        {
            "nodes": [(1, 4), (2, -9), (10, 6)],
            "arcs": [(1, 10, 2), (10, 2, 3), (1, 3, None)],
            "node_labels": [(1, "A"), (2, "B")],
            "people": [("a", "Ann", 30)],
        },
    )

    def run_command(*args):
        main([*args, "--data", data_dir, "--output", str(tmp_path / "out")])
        return tmp_path / "out"

    return run_command


def get_checkpoint_mtimes(folder):
    markers = folder.glob("progress/*/*/_SUCCESS")
    return {marker.parent.name: marker.stat().st_mtime_ns for marker in markers}


@pytest.mark.parametrize(
    "words", [[], ["no-such-job"], ["max-value"], ["query", "no_such_query"]]
)
def test_cli_rejects_missing_or_unknown_arguments(words):
    with pytest.raises(SystemExit) as exc_info:
        main(words)
    assert exc_info.value.code == 2


def test_query_catalogue_lists_every_query():
    catalogue = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in catalogue
    ] == []


def test_time_budget_is_forwarded_if_supported_and_rejected_otherwise(spark, run):
    output_dir = run("query", "sweep_parameter_choice", "--time-budget-ms", "0")
    recommended_df = spark.read.parquet(str(output_dir / "result")).filter(
        "recommended"
    )
    assert_rows_equal(recommended_df.select("in_time"), [(False,)])
    with pytest.raises(ValueError, match="no time budget"):
        run("query", "in_degrees", "--time-budget-ms", "5")


def test_max_value_command(run):
    assert read_text_lines(run("max-value") / "summary") == [
        "6 is the maximum value in the graph"
    ]


def test_shortest_costs_command(spark, run):
    output_dir = run("shortest-costs")
    assert read_text_lines(output_dir / "report") == [
        "Minimum cost to get from A to A is 0",
        "Minimum cost to get from A to B is 5",
        "Minimum cost to get from A to null is 2",
    ]
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "unusable_arcs")), [(1, 3, None)]
    )


def test_shortest_paths_command(run):
    assert read_text_lines(run("shortest-paths", "--source", "10") / "report") == [
        "Shortest path to get from null to B is [null, B] with cost 3",
        "Shortest path to get from null to null is [null] with cost 0",
    ]


def test_property_graph_command(run):
    assert read_text_lines(run("property-graph") / "summary") == [
        "Vertex schema: id STRING,name STRING,age INT",
        "Edge schema: src STRING,dst STRING,relationship STRING",
    ]


def test_query_command(spark, run):
    output_dir = run("query", "graph_size_stats")
    assert_rows_equal(spark.read.parquet(str(output_dir / "result")), [(1, 0, None)])


def test_rank_study_command(spark, tmp_path):
    (tmp_path / "v.txt").write_text("1\tOne\n2\tTwo\n\n")
    (tmp_path / "e.txt").write_text("1\t2\n1\t3\n")
    file_args = [
        "--vertices",
        str(tmp_path / "v.txt"),
        "--edges",
        str(tmp_path / "e.txt"),
    ]
    main(["rank-study", *file_args, "--output", str(tmp_path)])
    summary = read_text_lines(tmp_path / "summary")
    assert summary == ["vertex_count: 2", "edge_count: 2", "max_out_degree: 2"]
    report = [line.split("\t") for line in read_text_lines(tmp_path / "sweep_report")]
    assert [len(fields) for fields in report] == [6] * 16
    assert (report[0][:3], report[-1][:3]) == (["0.7", "0", "5"], ["0.01", "1", "10"])
    top_articles_df = spark.read.parquet(str(tmp_path / "top_articles"))
    assert_rows_equal(
        top_articles_df.select("position", "name"), [(1, "Two"), (2, "One")]
    )


@pytest.mark.parametrize(
    "people", ["key STRING, name STRING", "id BIGINT, name STRING"]
)
def test_property_graph_rejects_missing_or_mismatched_id_column(
    spark, tmp_path, people
):
    table(spark, people, []).write.parquet(str(tmp_path / "people.parquet"))
    table(spark, "relations", []).write.parquet(str(tmp_path / "relations.parquet"))
    with pytest.raises(GraphSchemaError):
        property_graph_build(spark, str(tmp_path))
