"""Tab-separated vertex and edge files: UTF-8 text with no header, quoting or escaping.

The files are read as plain text because a CSV reader would convert empty fields to nulls, skip
blank lines and interpret quotes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    substring_index,
    when,
)

from hopwright.graph import Graph
from hopwright.sources.outputs import write_table

LINK_RELATIONSHIP = "links"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_IDS_PER_PARTITION = 2**33


def has_tab() -> Column:
    """Return whether `line` contains a tab, and therefore the two required fields."""
    return col("line").contains("\t")


def get_field(position: int) -> Column:
    """Extract the field of `line` at the 1-based `position`. Assumes the field exists."""
    return substring_index(substring_index("line", "\t", position), "\t", -1)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into a `line` column."""
    return spark.read.schema("line STRING").text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Append the `line` column to a directory as text that round-trips through `read_lines`."""
    prepare_lines_for_write(lines).write.mode("append").text(path)


def prepare_lines_for_write(lines: DataFrame) -> DataFrame:
    """Escape the `line` column so it round-trips when written as one text file per partition."""
    # The reader strips a byte order mark at the start of a file, so double one that is data.
    line = col("line")
    is_first_line = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    prefix = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    return lines.select(concat(prefix, line).alias("line"))


def parse_vertices(lines: DataFrame) -> DataFrame:
    """Parse `id` and `name` verbatim from each line with a tab, ignoring extra fields."""
    return lines.filter(has_tab()).select(
        get_field(1).alias("id"), get_field(2).alias("name")
    )


def parse_edges(lines: DataFrame, relationship: str = LINK_RELATIONSHIP) -> DataFrame:
    """Parse `src` and `dst` from each line with a tab and add a constant `relationship`."""
    return lines.filter(has_tab()).select(
        get_field(1).alias("src"),
        get_field(2).alias("dst"),
        lit(relationship).alias("relationship"),
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines the parsers skip: those without a tab, including blank lines."""
    return lines.filter(~has_tab())


def load_file(
    spark: SparkSession,
    path: str,
    parser: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Load a graph file with `parse_vertices` or `parse_edges` and return the stored table.

    Every line is written to either `output_dir/table` or `output_dir/quarantine`. A rerun
    overwrites both.
    """
    lines = read_lines(spark, path)
    write_table(filter_malformed_lines(lines), f"{output_dir}/quarantine")
    return write_table(parser(lines), f"{output_dir}/table")


def build_article_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph from parsed files, deduplicating vertices to the smallest name per id."""
    return Graph(vertices.groupBy("id").agg(F.min("name").alias("name")), edges)
