"""Tests that every pipeline stage is applied and that all queries handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from hopwright.llm import queries
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dir,
    make_documents_df,
    replace_random_words,
    generate_text,
)

QUERIES = [
    queries.archive_round_trip,
    queries.document_quality,
    queries.pseudonymized_documents,
    queries.language_model_scores,
    queries.benchmark_overlap,
    queries.packed_pieces,
    queries.documents_without_repeats,
    queries.shared_line_removal,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    corpus_pipeline.run,
]

BANNER = "the banner of a site that is on a page"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(20)}
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, f"{BANNER}\n{text}") for doc_id, text in clean_texts.items()),
        (30, f"{BANNER}\n{generate_text(30, 120).upper()}"),
        (31, replace_random_words(clean_texts[4], 1, 2)),
        (32, f"{generate_text(32, 100)} {generate_text('question', 12)}"),
    ]
    data_dir = write_corpus_dir(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, "en", None, len(text or "")) for doc_id, text in rows
        ],
        benchmark=[(1, generate_text("question", 30))],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stages = [spark.read.parquet(f"{tmp_path}/out/v{version}") for version in range(4)]
    assert all(
        stage.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for stage in stages
    )
    final_ids = [*clean_texts, 9007, 9008, None]
    assert_rows_equal(stages[0].select("doc_id"), zip([*final_ids, 31, 32, 9008]))
    valid_length_df = stages[1].filter("n_chars = length(text)")
    assert_rows_equal(valid_length_df.select("doc_id"), zip([*final_ids, 31, 32, 9008]))
    assert_rows_equal(stages[2].select("doc_id"), zip([*final_ids, 32]))
    texts = {
        **dict(EDGE_CASE_DOCUMENTS),
        **clean_texts,
        19: f"{BANNER}\n{clean_texts[19]}",
    }
    expected = list(
        brute_force.pieces([(doc_id, texts[doc_id]) for doc_id in final_ids], 4096)
    )
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("done already", None)] * 5)
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count() == len(
        expected
    )


def test_line_dedup_stage_preserves_colliding_columns(spark):
    docs = make_documents_df(spark, [(1, None)]).withColumnRenamed("kept", "n_dropped")
    result = corpus_pipeline.remove_shared_lines(spark, docs, "")
    assert result.columns == docs.columns
    assert_rows_equal(result, docs.collect())


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus_dir(spark, tmp_path)
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: query(spark, data_dir).collect(), reversed(QUERIES)
        )
        assert list(results) == [[]] * len(QUERIES)
