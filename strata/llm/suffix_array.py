"""Build the suffix array (by two-stage sorting) and longest common prefix (LCP) array of a block of bytes."""

from __future__ import annotations

import numpy as np

from strata.llm.batches import sizes_to_offsets, ranges, run_starts

# A symbol encodes a byte and its suffix type (S or L); 0 is the end sentinel. Seven symbols fit in one sort key.
_SYMBOL_BITS = 9
_KEY_SYMBOLS = 7


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``data`` must be non-empty.

    Only S-type suffixes (smaller than their successor) are sorted directly. They come last among suffixes
    with the same first byte. L-type suffixes (greater than their successor) are placed by induced sorting:
    a single left-to-right scan reaches the successor first and puts the suffix in its bucket's next free slot.
    """
    runs = run_starts(data)
    is_s_type = np.repeat(
        np.append(data[runs[:-1]] < data[runs[1:]], False),
        np.diff(runs, append=len(data)),
    )
    symbols = data.astype(np.uint16) * 2 + is_s_type + 1
    sizes = np.bincount(symbols, minlength=2**_SYMBOL_BITS)
    starts = sizes_to_offsets(sizes)[:-1]
    is_s_bucket = np.arange(len(sizes)) % 2 == 0

    suffixes = np.empty(len(data), np.int64)
    suffixes[np.repeat(is_s_bucket, sizes)] = _sort_s_type_suffixes(
        symbols, np.flatnonzero(is_s_type)
    )
    write_offsets = starts + sizes * is_s_bucket
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce(successors: np.ndarray) -> None:
        l_suffixes = successors[follows_l_type[successors]] - 1
        buckets = symbols[l_suffixes]
        insert_counts = np.bincount(buckets, minlength=len(sizes))
        suffixes[ranges(write_offsets, insert_counts)] = l_suffixes[
            np.argsort(buckets, kind="stable")
        ]
        write_offsets[:] += insert_counts

    induce(np.array([len(data)]))
    for bucket in np.flatnonzero(sizes):
        read_offset = starts[bucket]
        while read_offset < write_offsets[bucket]:
            pending = suffixes[read_offset : write_offsets[bucket]]
            read_offset = write_offsets[bucket]
            induce(pending)
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in the array, or 0 for the first.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the suffixes
    starting at that byte. Only the remaining pairs are compared directly, eight bytes at a time.
    """
    size = len(data)
    uint64_windows = np.ndarray(
        size + 8, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    ).copy()
    preceding_bytes = np.append(data.astype(np.int16), -1)[suffixes - 1]
    irreducible_indices = run_starts(preceding_bytes)[1:]
    current = suffixes[irreducible_indices]
    previous = suffixes[irreducible_indices - 1]

    match_ends, depth = np.arange(size), 0
    while len(current):
        difference = uint64_windows[current + depth] ^ uint64_windows[previous + depth]
        equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
        lcp = np.minimum(
            equal_bytes.astype(np.int64) + depth, size - np.maximum(current, previous)
        )
        match_ends[current] = current + lcp
        depth += 8
        current = current[lcp == depth]
        previous = previous[lcp == depth]
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def _sort_s_type_suffixes(symbols: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
    """Sort by the symbols up to the next S-type suffix, then break ties by prefix doubling over S-type ranks."""
    padded = np.append(symbols.astype(np.int64), np.zeros(_KEY_SYMBOLS, np.int64))
    keys = np.zeros(len(symbols) + 1, np.int64)
    for shift in range(_KEY_SYMBOLS):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + len(keys)]
    order = np.arange(len(s_suffixes))
    ranks = np.zeros(len(s_suffixes), np.int64)
    is_tied = np.ones(len(s_suffixes), bool)

    def refine_ranks(slots: np.ndarray, tie_breaks: np.ndarray) -> None:
        members = order[slots]
        composite_keys = ranks[members] * len(s_suffixes) + tie_breaks
        by_key = np.argsort(composite_keys)
        members = members[by_key]
        group_starts = run_starts(composite_keys[by_key])
        group_sizes = np.diff(group_starts, append=len(slots))
        order[slots], ranks[members] = members, np.repeat(
            slots[group_starts], group_sizes
        )
        is_tied[slots[group_starts[group_sizes == 1]]] = False

    distance_to_next, slots, depth = (
        np.diff(s_suffixes, append=len(symbols)),
        np.arange(len(s_suffixes)),
        0,
    )
    while len(slots):
        refine_ranks(
            slots,
            np.unique(keys[s_suffixes[order[slots]] + depth], return_inverse=True)[1],
        )
        depth += _KEY_SYMBOLS
        slots = slots[is_tied[slots] & (distance_to_next[order[slots]] >= depth)]

    slots, stride = np.flatnonzero(is_tied), 1
    while len(slots):
        refine_ranks(slots, ranks[order[slots] + stride])
        slots, stride = slots[is_tied[slots]], stride * 2
    return s_suffixes[order]
