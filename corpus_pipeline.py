"""Convert raw documents into packed training sequences in five stages.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All but the last
return the retained documents with their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from hopwright.llm.decontamination import drop_contaminated
from hopwright.llm.line_dedup import dedup_lines
from hopwright.llm.near_duplicates import drop_near_duplicates
from hopwright.llm.packing import pack_pieces
from hopwright.llm.quality import drop_low_quality
from hopwright.llm.queries import tokenize_with_checksums
from hopwright.llm.tables import read_table
from hopwright.session import start_session
from hopwright.sources.outputs import resolve_output_dir
from hopwright.sources.versions import VersionedTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across documents and update `n_chars`. No rows are dropped."""
    deduped_df = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. A text with no words forms its own cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token `ids` and position in a training sequence."""
    packed_df = pack_pieces(tokenize_with_checksums(docs))
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Stage `n` is written as Parquet to `v<n>` in the output directory and read back by the next
    stage. Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    stage_outputs = VersionedTable(
        spark, resolve_output_dir(spark, output_dir, "corpus-pipeline")
    )
    completed_stages = stage_outputs.numbers()
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        if stage_index not in completed_stages:
            stage_outputs.write(stage(spark, docs, sf_dir), stage_index)
        docs = stage_outputs.read([stage_index])
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the sequence and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    packed_df = run(start_session("corpus pipeline"), args.data, args.output)
    packed_df.selectExpr(
        "count_if(offset = 0) AS n_sequences", "sum(length) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
