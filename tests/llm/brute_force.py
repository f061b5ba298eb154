"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import SORT_LAST, lower_ascii, sliding_windows, words_of


def mask_to_spans(mask):
    """Return each run of true values as a half-open (start, end) span."""
    runs = (
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(run[0], run[-1] + 1) for run in runs]


def compute_duplicate_masks(docs, tokenize, window_size):
    """Yield a mask per document of the tokens in any window that also occurs in a document with a smaller id."""
    tokenized_docs = [
        (SORT_LAST if doc_id is None else doc_id, tokenize(text))
        for doc_id, text in docs
    ]
    min_id_by_window = {}
    for doc_id, tokens in tokenized_docs:
        for window in sliding_windows(tokens, window_size):
            min_id_by_window[window] = min(
                doc_id, min_id_by_window.get(window, SORT_LAST)
            )
    for doc_id, tokens in tokenized_docs:
        mask = [False] * len(tokens)
        for start, window in enumerate(sliding_windows(tokens, window_size)):
            if min_id_by_window[window] < doc_id:
                mask[start : start + window_size] = [True] * window_size
        yield mask


def compute_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_benchmark_matches(text, benchmark_items):
    """Return a mask of the words covered by benchmark n-grams, and the sorted ids of the matching items."""
    words = tokenize_words(text)
    mask, matched_ids = [False] * len(words), set()
    for item_id, item_text in benchmark_items:
        if ngram_size := min(13, len(tokenize_words(item_text))):
            item_ngrams = set(sliding_windows(tokenize_words(item_text), ngram_size))
            for start, ngram in enumerate(sliding_windows(words, ngram_size)):
                if ngram in item_ngrams:
                    mask[start : start + ngram_size] = [True] * ngram_size
                    matched_ids.add("" if item_id is None else str(item_id))
    return mask, sorted(matched_ids)


def brute_force_shingle_clusters(docs, shingle_size, threshold):
    """Cluster by all-pairs Jaccard similarity and return each row's id, shingle count and cluster's smallest id."""
    words = [words_of(lower_ascii(text)) for _, text in docs]
    shingle_sets = [
        (doc[0], set(sliding_windows(w, min(shingle_size, len(w)))) if w else set())
        for doc, w in zip(docs, words)
    ]
    labels, min_similarity = {doc_id: doc_id for doc_id, _ in docs}, Fraction(
        str(threshold)
    )
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(set_a & set_b)
        if overlap and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap):
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    ]
