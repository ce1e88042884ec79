"""Remove boilerplate lines repeated across documents, such as menus, banners and licence notices."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    xxhash64,
)

from hopwright.llm.batches import apply_text_udf
from hopwright.llm.frames import document_key, materialize, join_document_results
from hopwright.llm.line_index import LineIndex
from hopwright.plans.skew import skewed_join
from hopwright.sources.outputs import new_output_dir

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4


def dedup_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCUMENTS,
    min_chars: int = MIN_LINE_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate lines of `text` across documents, adding `n_lines` (original count) and `n_dropped`.

    Text is split on line feeds. Lines are normalized for comparison by trimming ASCII whitespace and
    lowercasing A-Z. A normalized line with at least `min_chars` code points that appears in at least
    `min_docs` documents is dropped everywhere except in the document with the largest `doc_id`. The
    corpus is loaded into a new `LineIndex` in `batches` batches; this does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same id and text
    count as one document, and null ids sort first. Existing `n_lines` and `n_dropped` columns are
    overwritten.
    """
    spark = docs.sparkSession
    index_dir = new_output_dir(spark, "line-index")
    batch_col = pmod(xxhash64("doc"), lit(batches)).cast("int")
    hashed = hash_lines(docs, min_chars).withColumn("batch", batch_col)
    hashed.write.parquet(f"{index_dir}/lines", partitionBy="batch")
    lines = spark.read.schema(hashed.schema).parquet(f"{index_dir}/lines")
    index = LineIndex(spark, index_dir)
    for batch_id in range(batches):
        index.add(lines.filter(col("batch") == batch_id), batch_id)
    return drop_lines(docs, lines, index.frequent(min_docs))


def hash_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Return `doc`, `number` and `line` (128-bit hash) for lines of at least `min_chars` code points."""

    def hash_texts(texts: list[bytes]) -> dict[str, Any]:
        return {"lines": [_hash_text_lines(text, min_chars) for text in texts]}

    hashed = apply_text_udf(
        hash_texts, "lines ARRAY<STRUCT<number: INT, line: BINARY>>"
    )
    return docs.select(document_key().alias("doc"), hashed.alias("own")).select(
        "doc", inline("own.lines")
    )


def drop_lines(
    docs: DataFrame, lines: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Drop an index's `frequent_lines` from `docs`, given their materialized `hash_lines` output."""
    lines_to_drop = (
        skewed_join(lines, materialize(frequent_lines, "frequent-lines"), ["line"])
        .filter(~col("doc.doc_id").eqNullSafe(col("keeper")))
        .groupBy("doc")
        .agg(collect_set("number").alias("finding"))
    )

    def remove_lines(numbers: Column) -> Column:
        cleaned = apply_text_udf(
            _drop_lines_by_number,
            "text BINARY, n_lines BIGINT, n_dropped BIGINT",
            numbers,
        )
        return cleaned.withField(
            "text", coalesce(cleaned["text"].cast("string"), col("text"))
        )

    return join_document_results(
        docs, materialize(lines_to_drop, "dropped-lines"), remove_lines
    )


def _hash_text_lines(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    normalized_lines = map(bytes.strip, text.lower().split(b"\n"))
    # A UTF-8 code point is at most four bytes, so only short lines need to be decoded.
    return [
        (line_number, xxhash.xxh3_128_digest(line))
        for line_number, line in enumerate(normalized_lines)
        if len(line) >= 4 * min_chars or len(line.decode(errors="replace")) >= min_chars
    ]


def _drop_lines_by_number(texts: list[bytes], numbers: pa.Array) -> dict[str, Any]:
    def filter_lines(text: bytes, to_drop: set[int]) -> bytes:
        return b"\n".join(
            line for i, line in enumerate(text.split(b"\n")) if i not in to_drop
        )

    drop_sets = [set(line_numbers or ()) for line_numbers in numbers.to_pylist()]
    return {
        "text": [
            filter_lines(text, to_drop) if to_drop else None
            for text, to_drop in zip(texts, drop_sets)
        ],
        "n_lines": [text.count(b"\n") + 1 for text in texts],
        "n_dropped": list(map(len, drop_sets)),
    }
