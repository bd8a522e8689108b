"""Linear-time byte-pair encoding of a single word, using backtracking instead of replaying merges.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
that pair's text. The encoder therefore tries the longest token compatible with the previous one
first, and never revisits a position that has no valid continuation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import ahocorasick

# The pair compatibility cache is populated lazily and cleared once it exceeds this size.
MAX_KNOWN_PAIRS = 500_000


class BacktrackingEncoder:
    """BPE encoder equivalent to applying ``merges`` by rank. A word's last symbol carries ``end_of_word_suffix``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        vocab_size = max(vocabulary.values()) + 1
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._origins = [(-1, token, token) for token in range(vocab_size)]
        self._is_compatible: dict[int, bool] = {}

        # Assign each single-character token a unique symbol, and represent every token as a pattern of these symbols.
        self._inner_letters = defaultdict(str)
        self._last_letters = defaultdict(str)
        patterns = {}
        for text, token in vocabulary.items():
            if len(text) == 1:
                patterns[token] = self._inner_letters[ord(text)] = chr(token + 1)
            if text and text[1:] == end_of_word_suffix:
                patterns[token] = self._last_letters[text[0]] = chr(token + 1)
        defined_tokens = set(patterns)
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if left not in defined_tokens or right not in defined_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(token)
            # A merge is unreachable if earlier merges always prevent its two tokens from being adjacent.
            if left in patterns and right in patterns and self._stay_apart(left, right):
                self._merge_ranks[left, right], self._origins[token] = rank, (
                    rank,
                    left,
                    right,
                )
                patterns[token] = patterns[left] + patterns[right]

        self._automaton = ahocorasick.Automaton()
        self._lengths = [0] * vocab_size
        self._next_shorter = [None] * vocab_size
        token_by_pattern = {pattern: token for token, pattern in patterns.items()}
        for token, pattern in patterns.items():
            self._automaton.add_word(pattern, (len(pattern) - 1, token))
            self._lengths[token] = len(pattern)
            prefix = pattern[:-1]
            while prefix and prefix not in token_by_pattern:
                prefix = prefix[:-1]
            self._next_shorter[token] = token_by_pattern.get(prefix)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word, skipping out-of-vocabulary characters."""
        symbols = (
            word[:-1].translate(self._inner_letters) + self._last_letters[word[-1:]]
        )
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatibility_cache = self._is_compatible
        if len(compatibility_cache) > MAX_KNOWN_PAIRS:
            compatibility_cache.clear()
        longest_matches = [None] * (len(symbols) + 1)
        for match_end, (end_offset, token) in self._automaton.iter(symbols):
            longest_matches[match_end - end_offset] = token

        tokens = []
        dead_ends = set()
        position = 0
        token = longest_matches[0]
        while position < len(symbols):
            if token is None:
                dead_ends.add(position)
                position -= lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
                continue
            end = position + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * len(lengths) + token
                is_valid = compatibility_cache.get(pair_key)
                if is_valid is None:
                    is_valid = compatibility_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                position, token = end, longest_matches[end]
            else:
                token = next_shorter[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges latest first."""
        ranks = self._merge_ranks
        origins = self._origins
        rank_limit = math.inf
        while ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner_child = origins[left]
            right_rank, right_inner_child, _ = origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner_child
            elif right_rank >= 0:
                # On equal rank the leftmost merge applies first, which here is the one across the boundary.
                rank_limit = right_rank + 1
                right = right_inner_child
            else:
                return True
        return False
