"""Map vertex ids to integer indices, so that loops hash and shuffle longs instead of strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StringType

from hopwright.plans.lineage import checkpoint_edges
from hopwright.plans.skew import LookupTable
from hopwright.plans.text_ids import encode_edge_ids

_INDEX_COLUMN = "_number"

# `monotonically_increasing_id` uses this many low bits for the row, and the rest for the partition.
_SERIAL_BITS = 33


class IdIndexer:
    """Assigns contiguous 0-based indices, in id order, to a table with a unique, non-null `id`.

    Indices are deterministic and preserve order, so they can be used to break ties by smallest id.
    """

    def __init__(self, vertices: DataFrame) -> None:
        indexed = vertices.orderBy("id").withColumn(
            _INDEX_COLUMN, monotonically_increasing_id()
        )
        self._lookup = LookupTable(indexed, highest=F.max(_INDEX_COLUMN))
        if (
            self._lookup.n_rows
            and self._lookup.measures["highest"] >= self._lookup.n_rows
        ):
            self._lookup = LookupTable(_make_contiguous(self._lookup.table))
        self._attributes = [name for name in vertices.columns if name != "id"]
        self.n_vertices = self._lookup.n_rows

    @property
    def vertices(self) -> DataFrame:
        """The vertex table, with `id` replaced by the index."""
        return self._lookup.table.select(
            col(_INDEX_COLUMN).alias("id"), *self._attributes
        )

    @property
    def ids(self) -> DataFrame:
        """The vertex indices, as a single `id` column."""
        return self.vertices.select("id")

    def encode(self, rows: DataFrame, column: str = "id") -> DataFrame:
        """Replace the ids in `column` with indices, dropping rows with a null or unknown id."""
        joined = self._lookup.attach(rows, {column: "id"}, _new=_INDEX_COLUMN)
        return joined.withColumn(column, col("_new")).select(*rows.columns)

    def encode_edges(self, edges: DataFrame) -> DataFrame:
        """Replace `src` and `dst` with indices, dropping edges with a null or unknown endpoint."""
        index_cols = {
            endpoint: col(f"{endpoint}_{_INDEX_COLUMN}") for endpoint in ("src", "dst")
        }
        return (
            self._lookup.attach_to_ends(edges, _INDEX_COLUMN)
            .withColumns(index_cols)
            .select(*edges.columns)
        )

    def links(self, edges: DataFrame) -> DataFrame:
        """Encode `edges` and aggregate them with `count_parallel_edges`."""
        table = self._lookup.table
        # Under a non-default collation, ids with different bytes can compare equal.
        has_binary_collation = table.schema["id"].dataType == StringType()
        if not has_binary_collation or self._lookup.fits_broadcast("id", _INDEX_COLUMN):
            return count_parallel_edges(self.encode_edges(edges.select("src", "dst")))
        id_mapping = table.select("id", col(_INDEX_COLUMN).alias("number"))
        return count_parallel_edges(
            encode_edge_ids(edges, id_mapping, self.n_vertices), size="copies"
        )

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the indices in `columns` with the original ids, preserving nulls."""
        for column in columns:
            needs_checkpoint = column != columns[0]
            joined = self._lookup.attach(
                rows, {column: _INDEX_COLUMN}, "left", needs_checkpoint, _new="id"
            )
            rows = joined.withColumn(column, col("_new")).select(*rows.columns)
        return rows

    def restore(self, rows: DataFrame) -> DataFrame:
        """Join per-vertex results back to the original `id` and vertex attributes.

        Vertices without a result get nulls. `rows` must have only a few rows per vertex.
        """
        result_cols = [name for name in rows.columns if name != "id"]
        attribute_cols = [name for name in self._attributes if name not in result_cols]
        vertices = self._lookup.table.select(_INDEX_COLUMN, "id", *attribute_cols)
        return vertices.join(
            rows.withColumnRenamed("id", _INDEX_COLUMN), _INDEX_COLUMN, "left"
        ).drop(_INDEX_COLUMN)


def count_parallel_edges(
    edges: DataFrame, group_cols: Sequence[str] = (), size: str | None = None
) -> DataFrame:
    """Count the edges per `group_cols`, `src` and `dst` as `copies`, and checkpoint the result.

    If given, `size` names a column with the number of edges that each row represents.
    """
    edge_count = F.sum(size) if size else count("*")
    return checkpoint_edges(
        edges.groupBy(*group_cols, "src", "dst").agg(edge_count.alias("copies"))
    )


def _make_contiguous(indexed: DataFrame) -> DataFrame:
    """Remove the gaps that `monotonically_increasing_id` leaves between partitions."""
    indexed = indexed.withColumn("_part", shiftright(_INDEX_COLUMN, _SERIAL_BITS))
    n_before = F.sum("count").over(Window.orderBy("_part")) - col("count")
    partition_offsets = (
        indexed.groupBy("_part")
        .agg(count("*").alias("count"), F.min(_INDEX_COLUMN).alias("first"))
        .select("_part", (col("first") - n_before).alias("_gap"))
    )
    return (
        indexed.join(broadcast(partition_offsets), "_part")
        .withColumn(_INDEX_COLUMN, col(_INDEX_COLUMN) - col("_gap"))
        .drop("_part", "_gap")
    )
