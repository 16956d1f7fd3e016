"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import bisect
import hashlib
import re
from collections import Counter

import xxhash


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def windows(words: list[str], ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = spaced_words(ascii_lower(text))
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    items = fingerprints.items()
    return [
        (a, b)
        for a, x in items
        for b, y in items
        if a < b and ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def remove_repeated_ngrams(
    texts: dict[int, str | None], ngram_size: int
) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by an n-gram that occurred earlier in the corpus."""
    seen, words_by_doc = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = spaced_words(texts[doc_id]), set()
        for start, ngram in enumerate(windows(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        words_by_doc[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return words_by_doc


def find_benchmark_matches(
    texts: dict, items, ngram_size: int = 10
) -> dict[int, tuple[set[int], list[str]]]:
    """Return, per document, the word positions covered by benchmark n-grams and the IDs of the matching items."""
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = plain_words(text)
        for ngram in windows(words, min(ngram_size, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = {}
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = matched_positions, sorted(map(str, matched_ids - {None}))
    return result


def compute_word_statistics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(windows(words, 3))
    starts = [
        start
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(spaced_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def maximal_segments(scores: list[float], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment (the shortest on ties), then recurse on the scores to its left and right."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    best = (offset + start, offset + end, total)
    return [
        *maximal_segments(scores[:start], offset),
        best,
        *maximal_segments(scores[end:], offset + end),
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space, num_sequences = [], 0
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        num_sequences += index == len(free_space)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return num_sequences
