"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopwright.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared, all-nullable schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
