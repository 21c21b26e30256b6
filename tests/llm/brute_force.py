"""Pure-Python reference implementations of the operators, over (doc_id, text) pairs."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def sliding_windows(items, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def deduplicate_word_spans(docs, ngram_size: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, kept text) for each document."""
    seen, result = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        tokens, removed = words(text), set()
        for start, ngram in enumerate(sliding_windows(tokens, ngram_size)):
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        kept_text = " ".join(
            word for index, word in enumerate(tokens) if index not in removed
        )
        result.append((doc_id, len(tokens), len(removed), kept_text))
    return result


def deduplicate_byte_spans(docs, length: int) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed span count, kept bytes) tuples."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window for _, data in encoded for window in sliding_windows(data, length)
    )
    result = []
    for doc_id, data in encoded:
        removed = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if counts[window] > 1:
                removed[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(removed),
                len(re.findall(b"\1+", removed)),
                kept_bytes,
            )
        )
    return result


def shingles(text: str | None, ngram_size: int) -> set:
    tokens = words(lowered(text))
    return (
        set(sliding_windows(tokens, min(ngram_size, len(tokens)))) if tokens else set()
    )


def links(docs, ngram_size: int, threshold: str) -> list[tuple]:
    """Return (smaller id, larger id, Jaccard similarity) for each pair meeting ``threshold``."""
    min_similarity, pairs = Fraction(threshold), []
    shingle_sets = sorted((doc_id, shingles(text, ngram_size)) for doc_id, text in docs)
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        min_size, max_size = sorted([len(left), len(right)])
        if (
            min_size
            and min_size * min_similarity.denominator
            >= max_size * min_similarity.numerator
        ):
            overlap = len(left & right)
            if (
                similarity := Fraction(overlap, min_size + max_size - overlap)
            ) >= min_similarity:
                pairs.append((left_id, right_id, float(similarity)))
    return pairs


def classes(docs, ngram_size: int, threshold: str) -> list[tuple]:
    """Return (doc_id, shingle count, minimum id in its connected component) for each document."""
    roots = {doc_id: doc_id for doc_id, _ in docs}
    for left_id, right_id, _ in links(docs, ngram_size, threshold):
        new_root, old_root = sorted([roots[left_id], roots[right_id]])
        if new_root != old_root:
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles(text, ngram_size)), roots[doc_id])
        for doc_id, text in docs
    ]


def compute_contamination(docs, items, ngram_size: int) -> list[tuple]:
    """Return (doc_id, word count, matched word count, item ids, contamination flag) tuples."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    ngram_index = {}
    for item_id, text in items:
        for ngram in (
            sliding_windows(tokenize(text), min(ngram_size, len(tokenize(text))))
            if tokenize(text)
            else []
        ):
            ngram_index.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    result = []
    for doc_id, text in docs:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start, window in enumerate(sliding_windows(tokens, length)):
                if window in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[window]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        result.append(
            (doc_id, len(tokens), len(hit_positions), sorted(item_ids), is_contaminated)
        )
    return result


def compute_unigram_scores(docs, training_docs) -> list[tuple]:
    """Return (doc_id, token count, in-vocabulary count, training token count, score) tuples.

    The score is the log10 probability under a unigram model with add-one smoothing.
    """
    counts = Counter(
        token for _, text in training_docs for token in [*words(lowered(text)), None]
    )
    total, result = counts.total(), []
    for doc_id, text in docs:
        frequencies = [counts[token] for token in [*words(lowered(text)), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        result.append(
            (
                doc_id,
                len(frequencies),
                sum(count > 0 for count in frequencies),
                total,
                score,
            )
        )
    return result


def compute_quality_signals(text: str | None) -> tuple:
    """Words, their characters, symbols, duplicate lines, repeated words and the base verdict."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
    ]
    repeated_count = len({start + offset for start in starts for offset in range(8)})
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * repeated_count > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )
