"""Document quality filtering based on repetition counts and distance from language profiles.

Each text has two histograms, one of character classes and one of common words. Both are compared
with the language profiles by Jensen-Shannon distance. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    pmod,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hopwright.llm.frames import materialize, with_struct_fields
from hopwright.plans.ordering import top_k_per_group

N_COMMON_WORDS = 20
MAX_LANGUAGES = 64
MIN_REFERENCE_DOCUMENTS = 10
REPEAT_WINDOW = 8

# These affect only the cost of finding common words, not the result. Each language scans more buckets
# than it needs words, since capitalized words, numbers and symbols dominate some of the largest.
WORD_BUCKETS = 8192
_BUCKETS_PER_WORD = 4

_CONTROL_WHITESPACE_CHARS = r"\x09-\x0D"
_WHITESPACE_CHARS = rf"\x20{_CONTROL_WHITESPACE_CHARS}"
_LOWERCASE_CHARS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SYMBOL_CHARS = "#*$%&|<>"

# Uppercase, digits and prose punctuation. The other three classes are whitespace, lowercase and other.
_RARE_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?¡¿'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
)
_N_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3

# Used for documents whose language is null or has no profile of its own.
_FALLBACK_LANG = ""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Attributes:
        min_words, max_repeat_percent: thresholds for the base rules.
        min_histogram_chars, min_histogram_words: shorter texts skip the corresponding histogram check.
        max_char_distance, max_word_distance: maximum distances, from 0 to 1, for a long text.
        noise_allowance: multiplier for the divergence expected from sampling noise at a text's
            length, which is added to the squared distance thresholds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_histogram_chars: int = 80
    min_histogram_words: int = 50
    max_char_distance: float = 0.15
    max_word_distance: float = 0.28
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageProfiles:
    """Reference character and word distributions for each language.

    Attributes:
        vocabulary: the union of the common words of all languages.
        char_shares: per language, the share of each character class.
        word_shares: per language, the out-of-vocabulary share followed by each common word's share.
    """

    vocabulary: list[str]
    char_shares: dict[str, list[float]]
    word_shares: dict[str, list[float]]


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = N_COMMON_WORDS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit language profiles from the `lang` and `text` columns of `docs`.

    The `max_languages` most frequent languages with enough documents each get a profile. All other
    documents, including those with a null `lang`, share a fallback profile, which is dropped if it
    has too few documents and a reliable profile exists. Character class shares are medians across
    documents, so they are robust to outliers.
    """
    texts = docs.select(col("lang").cast("string"), _text_or_empty().alias("text"))
    lang_counts = (
        texts.groupBy("lang")
        .count()
        .dropna()
        .filter(col("count") >= MIN_REFERENCE_DOCUMENTS)
    )
    top_langs = [
        row["lang"]
        for row in lang_counts.orderBy(desc("count"), "lang").take(max_languages)
    ]
    lang = when(col("lang").isin(top_langs), col("lang")).otherwise(_FALLBACK_LANG)
    texts = texts.withColumn("lang", lang).filter(
        col("text").rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    char_shares = _median_class_shares(texts)
    vocabulary, word_shares = _common_word_shares(
        texts, list(char_shares), common_words
    )
    return LanguageProfiles(vocabulary, char_shares, word_shares)


def score_quality(
    docs: DataFrame,
    profiles: LanguageProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each row, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by any word 8-gram that occurs more than once;
    - `char_distance` and `word_distance` to the nearest profile, so a missing or incorrect
      `lang` never causes a rejection; null if the text is too short or there are no profiles;
    - `base_failed`: too few words, or too many repeated words;
    - `kept`: the base rules pass and neither distance exceeds its threshold.

    If `profiles` is omitted, it is fitted on `docs`. A null or empty text has all-zero counts
    and fails the base rules. Each row is scored independently, and existing columns with these
    names are overwritten.
    """
    profiles = profiles or fit_language_profiles(docs)

    def score_words(words: Column) -> Column:
        return _bind_once(
            _compute_metrics(words, profiles, rules),
            lambda metrics: _apply_quality_rules(metrics, rules),
        )

    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    return with_struct_fields(
        docs, explode(transform(array(_split_words()), score_words))
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: LanguageProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with their original columns."""
    profiles = profiles or fit_language_profiles(docs)
    wrapped_docs = docs.select("text", struct("*").alias("row"))
    return score_quality(wrapped_docs, profiles, rules).filter("kept").select("row.*")


def _median_class_shares(texts: DataFrame) -> dict[str, list[float]]:
    # Spaces are so frequent that a literal replace is cheaper than a regex.
    text_with_spaces = regexp_replace("text", f"[{_CONTROL_WHITESPACE_CHARS}]", "")
    word_chars = length(replace(text_with_spaces, lit(" "), lit("")))
    class_counts = texts.select(
        "lang",
        length("text").alias("total"),
        explode(array(_char_class_counts(word_chars))).alias("counts"),
    )
    # Rounding keeps the cardinality low, so the exact median needs little memory.
    shares = (
        F.round(col("counts")[index] / col("total"), 3)
        for index in range(_N_CHAR_CLASSES)
    )
    rows = (
        class_counts.groupBy("lang")
        .agg(F.count("*"), array(*map(median, shares)))
        .collect()
    )
    reliable_rows = [row for row in rows if row[1] >= MIN_REFERENCE_DOCUMENTS] or rows
    return {
        lang: _normalize_weights(medians) for lang, _, medians in sorted(reliable_rows)
    }


def _common_word_shares(
    texts: DataFrame, languages: Sequence[str], common_words: int
) -> tuple[list[str], dict[str, list[float]]]:
    words = (
        texts.filter(col("lang").isin(languages))
        .select("lang", explode(_split_words()).alias("word"))
        .withColumn("bucket", pmod(F.hash("word"), lit(WORD_BUCKETS)))
    )
    buckets = materialize(words.groupBy("lang", "bucket").count(), "word-buckets")
    n_words = dict(buckets.groupBy("lang").sum("count").collect())
    vocabulary, counts = _common_word_counts(words, buckets, common_words)
    shares = {}
    for lang in languages:
        vocab_counts = [counts.get((lang, word), 0) for word in vocabulary]
        shares[lang] = _normalize_weights(
            [n_words.get(lang, 0) - sum(vocab_counts), *vocab_counts]
        )
    return vocabulary, shares


def _common_word_counts(
    words: DataFrame, buckets: DataFrame, k: int
) -> tuple[list[str], dict[tuple[str, str], int]]:
    """Return the top `k` lowercase words of each language and their counts in every language.

    A hash bucket's count is an upper bound on the count of any word in it. Words in the largest
    `buckets` are counted first, then those in any bucket that could still hold a top-`k` word. The
    result is exact and avoids shuffling the long tail of rare words.
    """
    lang, word, bucket, count = map(col, ("lang", "word", "bucket", "count"))

    def count_words(condition: Column) -> DataFrame:
        lowercase_words = words.filter(
            condition & word.rlike(rf"\A[{_LOWERCASE_CHARS}]+\z")
        )
        return materialize(
            lowercase_words.groupBy("lang", "word").count(), "word-counts"
        )

    def top_n_per_lang(counts: DataFrame, key: str, n: int) -> DataFrame:
        return top_k_per_group(counts, ["lang"], [count.desc(), key], n)

    in_top_buckets = bucket.isin(
        _collect_distinct(
            top_n_per_lang(buckets, "bucket", _BUCKETS_PER_WORD * k), "bucket"
        )
    )
    counts = count_words(in_top_buckets)
    top_words = top_n_per_lang(counts, "word", k)
    vocabulary = _collect_distinct(top_words, "word")

    kth_counts = top_words.filter(col("position") == k).select(
        "lang", count.alias("to_match")
    )
    candidate_langs, candidate_buckets = (
        buckets.join(broadcast(kth_counts), "lang", "left")
        .filter(~in_top_buckets & (count >= zeroifnull("to_match")))
        .agg(collect_set(lang), collect_set(bucket))
        .first()
    )
    if candidate_langs:
        candidate_counts = count_words(
            lang.isin(candidate_langs) & bucket.isin(candidate_buckets)
        )
        updated_vocabulary = _collect_distinct(
            top_n_per_lang(counts.union(candidate_counts), "word", k), "word"
        )
        if updated_vocabulary != vocabulary:
            # Recount, since the new words have not been counted for the other languages.
            vocabulary, counts = updated_vocabulary, count_words(
                word.isin(updated_vocabulary)
            )
    rows = counts.filter(word.isin(vocabulary)).collect()
    return vocabulary, {(row["lang"], row["word"]): row["count"] for row in rows}


def _compute_metrics(
    words: Column, profiles: LanguageProfiles, rules: QualityRules
) -> Column:
    n_words = size(words)
    word_chars = length(concat_ws("", words))
    lines = F.filter(
        split(_text_or_empty(), "\n"),
        lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]"),
    )
    counts = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_matching_chars(_SYMBOL_CHARS, _text_or_empty()),
        "n_dup_lines": _bind_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    char_bins = transform(
        _char_class_counts(word_chars),
        lambda count, index: _histogram_bin(index, count),
    )
    n_chars = length(_text_or_empty())
    char_distance = _min_js_distance(char_bins, n_chars, profiles.char_shares)
    word_bins = _word_histogram(words, profiles.vocabulary)
    word_distance = _min_js_distance(word_bins, n_words, profiles.word_shares)
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        when(n_chars >= rules.min_histogram_chars, char_distance).alias(
            "char_distance"
        ),
        when(n_words >= rules.min_histogram_words, word_distance).alias(
            "word_distance"
        ),
    )


def _apply_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]

    def exceeds_threshold(metric_name: str, threshold: float, n_bins: int) -> Column:
        # Expected divergence of a sample from its own distribution. Characters within a word are
        # correlated, so the word count is the sample size for both histograms.
        sampling_noise = (n_bins - 1) / (8 * math.log(2) * greatest(n_words, lit(1)))
        return (
            zeroifnull(metrics[metric_name]) ** 2
            > threshold**2 + rules.noise_allowance * sampling_noise
        )

    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = exceeds_threshold(
        "char_distance", rules.max_char_distance, _N_CHAR_CLASSES
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, N_COMMON_WORDS + 1
    )
    is_kept = ~(base_failed | is_char_outlier | is_word_outlier)
    return metrics.withField("base_failed", base_failed).withField("kept", is_kept)


def _min_js_distance(
    bins: Column, total: Column, shares_by_lang: dict[str, list[float]]
) -> Column:
    """Return the minimum base-2 Jensen-Shannon distance from a histogram to any language profile.

    Disjoint histograms have a divergence of 1, and only bins that are nonzero in both reduce it,
    so `bins` may omit empty bins.
    """
    if not shares_by_lang:
        return lit(None).cast("double")

    def overlap_term(p: Column, q: Column) -> Column:
        return when(p * q > 0, p * log2(p / (p + q)) + q * log2(q / (p + q))).otherwise(
            0.0
        )

    def min_distance(histogram: Column) -> Column:
        def js_divergence(shares: Column) -> Column:
            def add_bin(acc: Column, hist_bin: Column) -> Column:
                share = try_divide(hist_bin["count"], histogram["total"])
                return acc + overlap_term(share, shares[hist_bin["index"]]) / 2

            return aggregate(histogram["bins"], lit(1.0), add_bin)

        distributions = from_json(
            lit(str(list(shares_by_lang.values()))), "ARRAY<ARRAY<DOUBLE>>"
        )
        return sqrt(
            greatest(array_min(transform(distributions, js_divergence)), lit(0.0))
        )

    return _bind_once(struct(bins.alias("bins"), total.alias("total")), min_distance)


def _char_class_counts(word_chars: Column) -> Column:
    """Count characters by class, stripping the common classes first to keep later scans short."""

    def count_classes(inputs: Column) -> Column:
        rare_chars = inputs["rest"]
        n_word_chars = inputs["in_words"]
        rare_counts = [
            _count_matching_chars(char_class, rare_chars)
            for char_class in _RARE_CHAR_CLASSES
        ]
        n_other = length(
            regexp_replace(rare_chars, f"[{''.join(_RARE_CHAR_CLASSES)}]+", "")
        )
        return array(
            length(_text_or_empty()) - n_word_chars,
            n_word_chars - length(rare_chars),
            *rare_counts,
            n_other,
        )

    rare_chars = regexp_replace(
        _text_or_empty(), f"[a-z{_WHITESPACE_CHARS}{_LOWERCASE_CHARS}]+", ""
    )
    return _bind_once(
        struct(rare_chars.alias("rest"), word_chars.alias("in_words")), count_classes
    )


def _word_histogram(words: Column, vocabulary: Sequence[str]) -> Column:
    """Build a sparse histogram of common words; bin 0 counts out-of-vocabulary words."""
    vocab_array = split(lit(" ".join(vocabulary)), " ")

    def build_bins(vocab_words: Column) -> Column:
        def to_bin(word: Column) -> Column:
            frequency = size(vocab_words) - size(array_remove(vocab_words, word))
            return _histogram_bin(array_position(vocab_array, word), frequency)

        oov_bin = _histogram_bin(lit(0), size(words) - size(vocab_words))
        return concat(array(oov_bin), transform(array_distinct(vocab_words), to_bin))

    return _bind_once(F.filter(words, lambda word: word.isin(*vocabulary)), build_bins)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts with no repeats."""

    def hash_window(start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)
            next_window = get(sorted_windows, index + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    def count_repeats(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        n_covered = _bind_once(
            _bind_once(sort_array(windows), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    hashes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_window)
    return when(
        size(words) > REPEAT_WINDOW, _bind_once(hashes, count_repeats)
    ).otherwise(0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def _histogram_bin(index: Column, count: Column) -> Column:
    return struct(index.cast("int").alias("index"), count.alias("count"))


def _count_matching_chars(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _split_words() -> Column:
    return array_remove(split(_text_or_empty(), f"[{_WHITESPACE_CHARS}]"), "")


def _collect_distinct(rows: DataFrame, column: str) -> list:
    return sorted({row[column] for row in rows.collect()})


def _normalize_weights(weights: Sequence[float]) -> list[float]:
    total = sum(weights) or 1
    return [weight / total for weight in weights]
