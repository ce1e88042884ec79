"""Helpers for building small test tables and graphs."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopwright import Graph
from hopwright.operators import relaxation
from hopwright.plans import adjacency, skew
from hopwright.sources.tables import SCHEMAS, table_path

Rows = Iterable[Sequence[Any]]

LARGE_GRAPH_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def held_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large data: disable broadcast joins and lower the skew and row-pruning thresholds."""
    with pytest.MonkeyPatch.context() as patch, held_settings(
        spark, LARGE_GRAPH_SPARK_CONF
    ):
        patch.setattr(adjacency, "MIN_HUB_DEGREE", 2)
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(relaxation, "SHORT_STRIDE", 3)
        patch.setattr(relaxation, "MIN_ROWS_TO_SET_ASIDE", 4)
        patch.setattr(relaxation, "MAX_ACTIVE_SHARE_TO_SET_ASIDE", 0.7)
        yield


def table(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or the name of an input table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def make_graph(spark: SparkSession, edges: Rows, isolated: Iterable[Any] = ()) -> Graph:
    """Build a graph from `(src, dst)` or `(src, dst, weight)` rows with integer or string ids."""
    edges = [(*edge, 1)[:3] for edge in edges]
    ids = sorted({*isolated, *(endpoint for edge in edges for endpoint in edge[:2])})
    id_type = "STRING" if ids and isinstance(ids[0], str) else "BIGINT"
    vertices = table(spark, f"id {id_type}", [(vertex,) for vertex in ids])
    return Graph(
        vertices,
        table(spark, f"src {id_type}, dst {id_type}, weight INT", edges),
        closed=True,
    )


def write_data_dir(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write the input tables to `folder` as Parquet; those missing from `tables` are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = _to_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(arrow_table, table_path(str(folder), name))
    return str(folder)


def random_edges(
    seed: int,
    n_vertices: int,
    n_edges: int,
    weights: Sequence[int] = (1,),
    first_id: int = 0,
) -> list[tuple[int, int, int]]:
    """Generate a random multigraph, which may contain self-loops and parallel edges."""
    choice = random.Random(seed).choice
    ids = range(first_id, first_id + n_vertices)
    return [(choice(ids), choice(ids), choice(weights)) for _ in range(n_edges)]


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in `folder`, in filename order."""
    files = sorted(folder.glob("part-*"))
    return [line for file in files for line in file.read_text("utf-8").split("\n")[:-1]]


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
