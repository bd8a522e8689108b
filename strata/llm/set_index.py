"""Set similarity join within a single tile, reusing computation across related sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", VLDB 2017.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from strata.llm.batches import sizes_to_offsets, ranges, run_starts


class SetIndex:
    """Inverted index for finding sets with a Jaccard similarity of at least ``percent``.

    Set ``s`` has ``sizes[s]`` elements, sorted in a global order shared by all sets. ``elements`` lists
    only its last ``counts[s]`` elements; the earlier ones are unique to that set.
    """

    def __init__(
        self, sizes: np.ndarray, counts: np.ndarray, elements: np.ndarray, percent: int
    ):
        self._sizes = sizes
        self._counts = counts
        self._offsets = sizes_to_offsets(counts)
        self._percent = percent
        self._elements, self._tokens, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sizes)), counts)
        positions = ranges(sizes - counts, counts)
        self._holders = set_ids[np.argsort(self._tokens)]
        self._holder_offsets = sizes_to_offsets(frequencies)

        # Similar sets share a prefix token. Each token's posting list has one block per set size, sorted by position.
        entries = np.flatnonzero(
            100 * (sizes[set_ids] - positions) >= percent * sizes[set_ids]
        )
        self._prefix_counts = np.bincount(set_ids[entries], minlength=len(sizes))
        block_keys = self._tokens[entries] << 32 | sizes[set_ids[entries]]
        order = np.lexsort((positions[entries], block_keys))
        entries = entries[order]
        self._block_starts = run_starts(block_keys[order])
        blocks = np.repeat(
            np.arange(len(self._block_starts)),
            np.diff(self._block_starts, append=len(entries)),
        )
        self._entry_sets = set_ids[entries]
        self._entry_keys = (blocks << 32) + positions[entries]
        self._block_sizes = sizes[self._entry_sets[self._block_starts]]
        block_tokens = self._tokens[entries[self._block_starts]]
        self._first_blocks = sizes_to_offsets(
            np.bincount(block_tokens, minlength=len(frequencies))
        )

    def answers(
        self, is_probe: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe, the other sets similar to it, and the first element it shares with each.

        Overlaps are computed in full for a pivot set. Probes that match the pivot reuse these counts,
        adjusting them incrementally for the few elements in which they differ from it.
        """
        is_pending = is_probe.copy()
        for pivot in np.flatnonzero(is_probe):
            if not is_pending[pivot]:
                continue
            candidates, first_common = self._candidates(pivot)
            pivot_overlaps = np.full(len(self._sizes), -1)
            pivot_overlaps[candidates] = self._overlaps(pivot, candidates)
            is_match = self._are_similar(pivot, candidates, pivot_overlaps[candidates])
            matches = candidates[is_match]
            yield pivot, matches, first_common[is_match]

            related_probes = matches[is_pending[matches]]
            is_pending[related_probes] = is_pending[pivot] = False
            for probe in related_probes:
                candidates, first_common = self._candidates(probe)
                overlaps = (
                    pivot_overlaps
                    + self._held_of_difference(probe, pivot)
                    - self._held_of_difference(pivot, probe)
                )
                uncached = candidates[pivot_overlaps[candidates] < 0]
                if len(uncached):
                    overlaps[uncached] = self._overlaps(probe, uncached)
                is_match = self._are_similar(probe, candidates, overlaps[candidates])
                yield probe, candidates[is_match], first_common[is_match]

    def _candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan the posting lists of the probe's prefix, stopping in each block once the positional filter fails."""
        size = self._sizes[probe]
        prefix = self._tokens_of(probe)[: self._prefix_counts[probe]]
        first_blocks = self._first_blocks[prefix]
        block_counts = self._first_blocks[prefix + 1] - first_blocks
        blocks = ranges(first_blocks, block_counts)
        positions = np.repeat(np.arange(len(prefix)), block_counts)
        other_sizes = self._block_sizes[blocks]
        starts = self._block_starts[blocks]
        min_overlaps = -(-self._percent * (size + other_sizes) // (100 + self._percent))
        max_positions = np.where(
            self._counts[probe] - positions >= min_overlaps,
            other_sizes - min_overlaps,
            -1,
        )
        entry_counts = (
            np.searchsorted(self._entry_keys, (blocks << 32) + max_positions, "right")
            - starts
        )

        first_positions = np.full(len(self._sizes), len(prefix))
        np.minimum.at(
            first_positions,
            self._entry_sets[ranges(starts, entry_counts)],
            np.repeat(positions, entry_counts),
        )
        candidates = np.flatnonzero(first_positions < len(prefix))
        return candidates, self._elements[prefix[first_positions[candidates]]]

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        counts = self._counts[candidates]
        is_common = self._membership(probe)[
            self._tokens[ranges(self._offsets[candidates], counts)]
        ]
        return np.diff(sizes_to_offsets(is_common)[sizes_to_offsets(counts)])

    def _held_of_difference(self, left: int, right: int) -> np.ndarray:
        """Count each set's overlap with the set difference ``left - right``."""
        tokens = self._tokens_of(left)
        difference = tokens[~self._membership(right)[tokens]]
        starts = self._holder_offsets[difference]
        set_ids = self._holders[
            ranges(starts, self._holder_offsets[difference + 1] - starts)
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))

    def _are_similar(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidates] - overlaps
        return (100 * overlaps >= self._percent * union_sizes) & (candidates != probe)

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _membership(self, set_id: int) -> np.ndarray:
        has_token = np.zeros(len(self._elements), bool)
        has_token[self._tokens_of(set_id)] = True
        return has_token
