"""Queries that run each corpus operator with default settings on a full table in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from hopwright.llm.chunk_dedup import dedup_passages
from hopwright.llm.decontamination import find_contamination
from hopwright.llm.frames import to_utf8_bytes
from hopwright.llm.language_model import score_documents, train_language_model
from hopwright.llm.line_dedup import dedup_lines
from hopwright.llm.near_duplicates import find_near_duplicates
from hopwright.llm.packing import tokenize_and_split, pack_pieces
from hopwright.llm.pseudonyms import pseudonymize
from hopwright.llm.quality import score_quality
from hopwright.llm.tables import read_table
from hopwright.llm.toxicity import fit_toxicity_model, score_toxicity
from hopwright.llm.warc import read_records, write_archives
from hopwright.sources.outputs import resolve_output_dir

_LOG = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.hopwright.pseudonyms.secret"
DEMO_SECRET = "public key for trial runs"

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back through the index, and return record metadata."""
    archive_dir = resolve_output_dir(spark, output_dir, "web-archive")
    records = read_records(
        write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, nearest-profile distances and quality flags."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return score_quality(docs).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key configured under `SECRET_CONF_KEY`."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if key is None:
        _LOG.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return pseudonymize(_read_texts(spark, data_dir), (key or DEMO_SECRET).encode())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(7) == 2
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched item ids."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("ARRAY<STRING>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    return pack_pieces(
        tokenize_with_checksums(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces and add `ids_crc32`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_split(docs, path, EOS_TOKEN_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen passages removed, along with the removed spans."""
    return dedup_passages(_read_texts(spark, data_dir))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of its remaining text."""
    kept_sha256 = sha2(to_utf8_bytes(), 256).alias("kept_sha256")
    deduplicated = dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on two thirds of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    """Assign folds by CRC32 of `doc_id`, so other tools can reproduce them. Null ids go to fold 0."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary")) % n_folds)
