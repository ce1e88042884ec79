"""Brute-force reference implementations of the corpus operators, on lists of `(doc_id, text)`."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

from tests.llm.corpus import ascii_lower, split_words


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def base_quality_metrics(text):
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def unigram_scores(train_rows, rows):
    """Yield `(doc_id, n_tokens, n_known, train_tokens, base_score)` using add-one smoothing."""

    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


def contamination(rows, items, window=10):
    """Yield `(doc_id, n_words, matched word positions, matched item ids)` for each row."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(tokenize(text), min(window, len(tokenize(text))) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), matched_positions, sorted(matched_ids - {None})


def remove_duplicate_lines(rows, min_docs=3, min_chars=20):
    """Yield `(doc_id, text, n_lines, n_dropped)` for each row after line deduplication."""

    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in set(rows):
        for line in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line].append(doc_id)
    max_doc_id_by_line = {
        line: max(ids, key=lambda doc_id: -math.inf if doc_id is None else doc_id)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def shingles(text, length=5):
    words = split_words(ascii_lower(text))
    return frozenset(word_ngrams(words, min(length, len(words)) or 1))


def is_similar(left, right):
    if not left or 4 * min(len(left), len(right)) < 3 * max(len(left), len(right)):
        return False
    n_shared = len(left & right)
    return 4 * n_shared >= 3 * (len(left) + len(right) - n_shared)


def near_duplicate_groups(rows):
    """Yield `(doc_id, n_shingles, component_id, kept)` for each row by comparing all pairs."""
    shingle_sets = {row: shingles(row[1]) for row in rows}
    groups = {row: {row} for row in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if groups[left] is not groups[right] and is_similar(
            shingle_sets[left], shingle_sets[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    for row in rows:
        representative = min(
            groups[row], key=lambda member: (member[0] is None, member[0] or 0)
        )
        yield row[0], len(shingle_sets[row]), representative[0], representative == row


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pieces(rows, capacity, tokenizer_file="word_bpe_49k.json"):
    """Tokenize each text in full and yield `(doc_id, piece, start, length, ids)` for each piece."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), b"".join(
                n.to_bytes(4, "little") for n in piece_ids
            )


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count using bitmask DP on `(bin count, load of the last bin)`."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        candidates = [
            (n, load + s) if load + s <= capacity else (n + 1, s)
            for n, load, s in prev_states
        ]
        best.append(min(candidates))
    return best[-1][0]
