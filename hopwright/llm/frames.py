"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from hopwright.sources.outputs import new_output_dir, write_table


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as the empty string."""
    return coalesce(col(column), lit("")).cast("binary")


def document_key() -> Column:
    """Return the document key, a struct of `doc_id` and `text_hash` in which null ids are equal."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the cluster's shared directory and return the written table.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has a known size.
    """
    return write_table(df, new_output_dir(df.sparkSession, label))


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a unique id column `row` to `df` and materialize it so that the ids are stable."""
    return materialize(df.withColumn("row", monotonically_increasing_id()), label)


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing any with the same name."""
    temp_col = temp_column_name()
    staged_df = df.select("*", struct_col.alias(temp_col))
    field_names = staged_df.schema[temp_col].dataType.names
    return staged_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` to `docs` and add the fields of `build_struct(finding)` to every row.

    `results` must have the columns `doc` (a `document_key`) and `finding`, with at most one row
    per document. `finding` is null for unmatched documents.
    """
    join_key = temp_column_name()
    result_col = temp_column_name()
    renamed_results = results.select(
        col("doc").alias(join_key), col("finding").alias(result_col)
    )
    joined_df = docs.withColumn(join_key, document_key()).join(
        renamed_results, join_key, "left"
    )
    return with_struct_fields(joined_df, build_struct(col(result_col))).drop(
        join_key, result_col
    )
