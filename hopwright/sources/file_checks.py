"""Validation of vertex and edge files, and a strict loader that rejects malformed input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index, when

from hopwright.graph import Graph
from hopwright.plans.skew import LookupTable
from hopwright.sources.graph_files import (
    get_field,
    has_tab,
    load_file,
    parse_edges,
    parse_vertices,
    read_lines,
)
from hopwright.sources.outputs import write_table

FATAL_PROBLEM = "no_tab"
_COMMON_PROBLEMS = (FATAL_PROBLEM, "extra_fields", "empty_id", "repeated")
PROBLEMS = {
    "vertices": _COMMON_PROBLEMS,
    "edges": (*_COMMON_PROBLEMS, "unknown_src", "unknown_dst", "self_link"),
}


class MalformedFileError(ValueError):
    """Raised when a strict load finds a fatal validation problem in a file."""


def find_invalid_lines(vertex_lines: DataFrame, edge_lines: DataFrame) -> DataFrame:
    """Return `file`, `problem`, `line` and `n_lines` for each problem of each distinct line.

    `n_lines` counts the occurrences of the line that have the problem. Among lines with the same
    key (`id`, or `src` and `dst`), one occurrence of the lexicographically smallest line is the
    original and the rest are duplicates.
    """
    vertex_id = col("id")
    src = col("src")
    dst = col("dst")
    vertices = _count_distinct_lines(vertex_lines, id=get_field(1))
    id_lookup = LookupTable(
        parse_vertices(vertex_lines).select("id", lit(True).alias("known")).distinct()
    )
    edge_line_counts = _count_distinct_lines(
        edge_lines, src=get_field(1), dst=get_field(2)
    )
    edges = id_lookup.attach_to_ends(edge_line_counts, "known", how="left", costly=True)
    return _build_findings(vertices, "vertices", empty_id=vertex_id == "").unionByName(
        _build_findings(
            edges,
            "edges",
            empty_id=(src == "") | (dst == ""),
            unknown_src=col("src_known").isNull(),
            unknown_dst=col("dst_known").isNull(),
            self_link=src == dst,
        )
    )


def validate_files(
    spark: SparkSession, vertex_path: str, edge_path: str, output_dir: str
) -> DataFrame:
    """Write invalid lines to `output_dir/findings` and count them per file and problem.

    Returns `file`, `problem`, `n_lines` and `fatal` for every problem type, including zero counts.
    """
    invalid_lines = find_invalid_lines(
        read_lines(spark, vertex_path), read_lines(spark, edge_path)
    )
    findings = write_table(invalid_lines, f"{output_dir}/findings").drop("line")
    zero_counts = spark.createDataFrame(
        [
            (file_type, problem, 0)
            for file_type, problems in PROBLEMS.items()
            for problem in problems
        ],
        findings.schema,
    )
    return (
        findings.unionByName(zero_counts)
        .groupBy("file", "problem")
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn("fatal", (col("problem") == FATAL_PROBLEM) & (col("n_lines") > 0))
    )


def load_graph_strict(
    spark: SparkSession, vertex_path: str, edge_path: str, output_dir: str
) -> Graph:
    """Validate and load both files, or raise `MalformedFileError` without loading either."""
    fatal_findings = (
        validate_files(spark, vertex_path, edge_path, output_dir)
        .filter("fatal")
        .collect()
    )
    if fatal_findings:
        summary = ", ".join(
            f"{row.n_lines} in the {row.file} file" for row in sorted(fatal_findings)
        )
        raise MalformedFileError(
            f"Lines without a tab: {summary}. See {output_dir}/findings."
        )
    return Graph(
        load_file(spark, vertex_path, parse_vertices, f"{output_dir}/vertices"),
        load_file(spark, edge_path, parse_edges, f"{output_dir}/edges"),
    )


def _count_distinct_lines(lines: DataFrame, **key_cols: Column) -> DataFrame:
    """Return distinct lines with their key columns, a `copies` count and an `is_original` flag."""
    line_counts = (
        lines.groupBy("line").agg(count("*").alias("copies")).withColumns(key_cols)
    )
    originals = (
        line_counts.filter(has_tab())
        .groupBy(*key_cols)
        .agg(F.min("line").alias("line"))
    )
    original_flags = originals.select("line", lit(True).alias("is_original"))
    return line_counts.join(original_flags, "line", "left").fillna(
        {"is_original": False}
    )


def _build_findings(
    line_counts: DataFrame, file_type: str, **checks: Column
) -> DataFrame:
    copies = col("copies")
    checks = {"extra_fields": substring_index("line", "\t", 2) != col("line"), **checks}
    problem_counts = {
        FATAL_PROBLEM: when(~has_tab(), copies),
        "repeated": when(has_tab(), copies - col("is_original").cast("int")),
        **{
            problem: when(has_tab() & failed, copies)
            for problem, failed in checks.items()
        },
    }
    return (
        line_counts.withColumns(problem_counts)
        .unpivot("line", list(problem_counts), "problem", "n_lines")
        .filter(col("n_lines") > 0)
        .select(lit(file_type).alias("file"), "problem", "line", "n_lines")
    )
