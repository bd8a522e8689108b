"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby

from tests.llm.corpus import split_words


def duplicate_window_masks(sequences, window_size):
    """Return one mask per sequence, marking units covered by a window that occurs more than once."""
    windows = [
        [
            units[start : start + window_size]
            for start in range(len(units) - window_size + 1)
        ]
        for units in sequences
    ]
    counts = Counter(
        window for sequence_windows in windows for window in sequence_windows
    )
    masks = [[False] * len(units) for units in sequences]
    for mask, sequence_windows in zip(masks, windows):
        for start, window in enumerate(sequence_windows):
            if counts[window] > 1:
                mask[start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask):
    spans, start = [], 0
    for is_set, run in groupby(mask):
        length = len(list(run))
        spans += [(start, start + length)] * is_set
        start += length
    return spans


def rule_statistics(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = sum(duplicate_window_masks([words], 3)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def links(sets, threshold_pct=80):
    pairs = combinations(
        [(i, shingles) for i, shingles in enumerate(sets) if shingles], 2
    )
    overlaps = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in pairs
    )
    return [
        (a, b)
        for a, b, overlap, total_size in overlaps
        if 100 * overlap >= threshold_pct * (total_size - overlap)
    ]


def classes(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components
