"""Tests that quality metrics match their definitions and the filter drops low-quality text."""

import math
import unicodedata
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import lit

from hopwright.llm import quality, queries
from hopwright.llm.quality import drop_low_quality, fit_language_profiles, score_quality
from tests.build import table
from tests.compare import assert_rows_equal, collect_by_key
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_rows,
    split_words,
)
from tests.usage import shuffled

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 20 + 15 * doc_id)) for doc_id in range(30)
]

# Synthetic low-quality text: all caps, symbol-heavy, numbers only, and no function words.
LOW_QUALITY_DOCUMENTS = [
    (100, generate_text("a", 80).upper()),
    (101, generate_text("b", 80).replace(" ", "### ")),
    (102, " ".join(str(n**3) for n in range(80))),
    (103, " ".join(word for word in generate_text("c", 2500).split() if len(word) > 4)),
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(
        make_documents_df(spark, CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS).withColumn(
            "lang", lit("en")
        )
    )


def distribution_distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    terms = [
        a * math.log2(2 * a / (p + q))
        for p, q in zip(observed_probs, reference_probs)
        for a in (p, q)
        if a
    ]
    return math.sqrt(max(sum(terms) / 2, 0))


def build_reference_distributions(rows, k=quality.N_COMMON_WORDS):
    """Return the vocabulary and word distributions of `(lang, text)` rows by counting every word."""
    counts_by_lang, vocabulary = {}, set()
    for lang, text in rows:
        counts_by_lang.setdefault(lang or "", Counter()).update(split_words(text))
    for word_counts in counts_by_lang.values():
        lowercase_words = [
            word for word in word_counts if word.isalpha() and word == word.lower()
        ]
        vocabulary.update(
            sorted(lowercase_words, key=lambda word: (-word_counts[word], word))[:k]
        )
    distributions = {}
    for lang, word_counts in counts_by_lang.items():
        vocab_counts = [word_counts[word] for word in sorted(vocabulary)]
        distributions[lang] = [
            n / word_counts.total()
            for n in (word_counts.total() - sum(vocab_counts), *vocab_counts)
        ]
    return sorted(vocabulary), distributions


def test_finds_common_words_without_shuffling_rare_words(spark):
    rare_words = ["".join(letters) for letters in product(ascii_lowercase, repeat=4)]
    common_text = " ".join(
        f"{letter} " * n for n, letter in enumerate(ascii_lowercase, 1)
    )
    rows = [
        ("en", " ".join([common_text, *rare_words[start::40]])) for start in range(40)
    ]
    with shuffled(spark) as shuffle_metrics:
        profiles = fit_language_profiles(
            table(spark, "lang STRING, text STRING", rows).repartition(2)
        )
    assert (profiles.vocabulary, profiles.word_shares) == build_reference_distributions(
        rows
    )
    assert shuffle_metrics.rows < len(rare_words) / 10


@pytest.mark.parametrize("n_buckets", [1, 40, 8192])
def test_common_words_are_exact_for_any_bucket_count(spark, monkeypatch, n_buckets):
    monkeypatch.setattr(quality, "WORD_BUCKETS", n_buckets, raising=False)
    numbers = " ".join(map(str, range(100)))
    # Synthetic languages: one typical, one dominated by numbers, one with all counts tied, and two
    # with too few lowercase words. The first also has the others' common words at low frequency.
    texts = {
        "en": "the " * 90
        + "of " * 80
        + "and " * 70
        + f"{numbers} {numbers} aa zwölf 中文",
        "de": f"{numbers} {numbers} {numbers} zwölf zwölf elf zehn neun",
        "xx": " ".join(map("".join, product("abcdefgh", repeat=2))),
        "yy": "ONLY CAPITALS",
        None: f"中文 {numbers}\t{numbers}\n",
    }
    rows = [*texts.items()] * 10 + [
        ("en", None),
        ("de", ""),
        (None, None),
        (None, " \n"),
    ]
    profiles = fit_language_profiles(
        table(spark, "lang STRING, text STRING", rows), common_words=3
    )
    assert (profiles.vocabulary, profiles.word_shares) == build_reference_distributions(
        rows, k=3
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " ")]], ids=["no rows", "no words"]
)
def test_profiles_are_empty_when_corpus_has_no_words(spark, rows):
    profiles = fit_language_profiles(table(spark, "lang STRING, text STRING", rows))
    assert profiles == quality.LanguageProfiles([], {}, {})


def test_profiles_count_all_ascii_whitespace_as_spaces(spark):
    rows = [(None, "a  \t\n\v\f\ré\xa0")]
    profiles = fit_language_profiles(table(spark, "lang STRING, text STRING", rows))
    assert profiles.char_shares[""] == pytest.approx([0.7, 0.2, 0, 0, 0, 0.1])


def test_base_metrics_match_brute_force_on_edge_cases(spark, references):
    eight_gram = "a b c d e f g h"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{eight_gram} x {eight_gram} {eight_gram[2:]} a"),
        (2, "a " * 8),
        (3, "a " * 9),
        (4, "<b>\n \n \nline\nline\r\nline\n<b>"),
        (5, f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"),
        (6, f"{generate_text(1, 15)} {generate_text(2, 69)} {generate_text(1, 15)}"),
    ]
    scored_df = score_quality(make_documents_df(spark, rows), references).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, *brute_force.base_quality_metrics(text)) for doc_id, text in rows],
    )


def test_char_and_word_distances_match_jensen_shannon_distance(spark, references):
    rows = [CLEAN_DOCUMENTS[9], *LOW_QUALITY_DOCUMENTS, (0, "Too short.")]
    scored_df = score_quality(make_documents_df(spark, rows), references)
    actual = collect_by_key(
        scored_df.select("doc_id", "char_distance", "word_distance"), "doc_id"
    )
    assert actual[0] == (None, None)
    for doc_id, text in rows[:-1]:
        class_counts = Counter(
            "#" if c == "#" else unicodedata.category(c) for c in text
        )
        char_histogram = [
            class_counts[name] for name in ("Zs", "Ll", "Lu", "Nd", "Po", "#")
        ]
        word_counts = Counter(
            word if word in references.vocabulary else None
            for word in split_words(text)
        )
        word_histogram = [word_counts[word] for word in [None, *references.vocabulary]]
        assert actual[doc_id][0] == pytest.approx(
            distribution_distance(char_histogram, references.char_shares["en"])
        )
        assert actual[doc_id][1] == pytest.approx(
            distribution_distance(word_histogram, references.word_shares["en"])
        )


def test_drops_low_quality_documents_and_preserves_columns(spark, references):
    docs = make_documents_df(
        spark, [*CLEAN_DOCUMENTS, *LOW_QUALITY_DOCUMENTS, (200, None)]
    )
    filtered_df = drop_low_quality(docs, references)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), CLEAN_DOCUMENTS)


def test_filter_runs_in_single_pass_without_python_udf_or_shuffle(
    spark, small_data, references, capsys
):
    drop_low_quality(
        spark.read.parquet(f"{small_data}/documents.parquet"), references
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Generate") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_filter_agrees_with_sample_data_labels(spark, medium_data):
    scored_rows = {
        row["doc_id"]: row
        for row in queries.document_quality(spark, medium_data).collect()
    }
    for doc_id, text in read_rows(medium_data, "documents", "doc_id", "text"):
        assert tuple(
            scored_rows[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == brute_force.base_quality_metrics(text)
    labels = read_rows(medium_data, "labels", "doc_id", "quality")
    passed_base_checks = [
        (label, scored_rows[n])
        for n, label in labels
        if not scored_rows[n]["base_failed"]
    ]
    confusion_matrix = Counter(
        (label, row["kept"]) for label, row in passed_base_checks
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
