"""Token counting with a unigram model, using a trie of pre-tokens to share Viterbi state across common prefixes."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from strata.llm.batches import TextSegments, as_list, map_chunks
from strata.llm.documents import pack_rows, unpack_rows, utf8

# A task clears its count cache once the cached pre-tokens, including Python's per-entry overhead, exceed this size.
MAX_REMEMBERED_BYTES = 96 * 2**20
_ENTRY_BYTES = 150

# Log-probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0

# Key for a trie node's terminal value. The empty string cannot collide with a character.
_TRIE_END = ""

_COUNT_COLUMNS = ("n_tokens", "n_unigram_tokens")


def add_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_unigram_tokens`` (length of the full text's Viterbi segmentation) and the model's own ``n_tokens``.

    ``model_file`` is the path to a SentencePiece model on the driver. The two counts are equal for a unigram
    model. A BPE model segments differently over the same vocabulary, and its count is computed in the same pass.
    An out-of-vocabulary character counts as one token per UTF-8 byte if the model has byte fallback, and as one
    token otherwise. Ties between segmentations go to the one with the longest final piece.

    No shuffle is needed: rows are counted independently, regardless of ids or duplicates. Null or empty text has
    zero tokens. Other columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    counts = map_chunks(lambda: _TokenCounter(model.value).count, schema, utf8())
    return unpack_rows(
        pack_rows(docs, counts.alias("counts")),
        {name: col("counts")[name] for name in _COUNT_COLUMNS},
    )


def compute_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return each normal piece's log probability. BPE models only store ranks, so estimate theirs with Zipf's law."""
    scores = _get_raw_scores(model)
    if not _are_ranks(scores):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def _get_raw_scores(model: SentencePieceProcessor) -> dict[str, float]:
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }


def _are_ranks(scores: dict[str, float]) -> bool:
    return all(score.is_integer() for score in scores.values())


class _BpePairValidator(dict):
    """Memoized check that BPE encodes two adjacent pieces as that same pair. Only the BPE segmentation passes for all pairs."""

    def __init__(self, priorities: dict[str, float]):
        self._priorities = priorities

    def __missing__(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            merge_index = priorities.index(max(priorities))
            if priorities[merge_index] == -math.inf:
                break
            symbols[merge_index] += symbols.pop(merge_index + 1)
        self[pair] = symbols == [piece for piece in pair if piece]
        return self[pair]


class _TokenCounter:
    """Per-task token counter that caches counts to avoid rescoring repeated pre-tokens."""

    def __init__(self, serialized_model: bytes):
        self._model = SentencePieceProcessor(model_proto=serialized_model)
        raw_scores = _get_raw_scores(self._model)
        scores = compute_piece_scores(self._model)
        self._pieces = _build_trie(
            (piece, (piece, score)) for piece, score in scores.items()
        )
        self._neighbours = (
            _BpePairValidator(raw_scores) if _are_ranks(raw_scores) else None
        )
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._has_bytes = self._model.is_byte(self._model.piece_to_id("<0x00>"))
        self._counts: dict[bytes, tuple[int, int]] = {}
        self._remembered_bytes = 0

        # If two characters are never adjacent within a piece, every segmentation splits between them.
        self._is_boundary = np.ones((256, 256), bool)
        self._is_boundary[:, 0x80:0xC0] = False
        for pair in {pair for piece in scores for pair in pairwise(piece.encode())}:
            self._is_boundary[pair] = False

    def count(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._model.normalize(text) for text in as_list(texts)], pa.large_binary()
        )
        pre_tokens = TextSegments.cut(normalized, self._is_boundary)
        distinct = as_list(pre_tokens.distinct)
        if self._remembered_bytes > MAX_REMEMBERED_BYTES:
            self._counts, self._remembered_bytes = {}, 0
            if self._neighbours:
                self._neighbours.clear()
        uncached = [
            pre_token for pre_token in distinct if pre_token not in self._counts
        ]
        self._score(
            _build_trie(
                (pre_token.decode(errors="replace"), pre_token)
                for pre_token in uncached
            )
        )
        self._remembered_bytes += sum(map(len, uncached)) + _ENTRY_BYTES * len(uncached)
        counts = np.fromiter(
            chain.from_iterable(map(self._counts.__getitem__, distinct)), np.int64
        ).reshape(-1, 2)
        return pa.StructArray.from_arrays(
            [pre_tokens.totals(column[pre_tokens.ids]) for column in counts.T],
            _COUNT_COLUMNS,
        )

    def _score(self, pre_token_trie: dict) -> None:
        """Compute the forward score of each trie node once, and cache the counts at terminal nodes.

        Each node passes its partial piece matches to its children. A match holds its node in the piece trie,
        the best score and token count of the preceding prefix, and that prefix's BPE count and last BPE piece.
        """
        piece_trie = self._pieces
        valid_pairs = self._neighbours
        stack = [(pre_token_trie, [(piece_trie, 0.0, 0, 0, "")])]
        while stack:
            node, matches = stack.pop()
            for character, child in node.items():
                if character == _TRIE_END:
                    _, _, count, bpe_count, _ = matches[-1]
                    self._counts[child] = (
                        count if valid_pairs is None else bpe_count,
                        count,
                    )
                    continue
                next_matches = []
                best_score = -math.inf
                best_count = 0
                next_bpe_count = 0
                last_piece = ""
                for piece_node, score, count, bpe_count, prev_piece in matches:
                    next_piece_node = piece_node.get(character)
                    if next_piece_node is not None:
                        next_matches.append(
                            (next_piece_node, score, count, bpe_count, prev_piece)
                        )
                        if _TRIE_END in next_piece_node:
                            piece, piece_score = next_piece_node[_TRIE_END]
                            if score + piece_score > best_score:
                                best_score = score + piece_score
                                best_count = count + 1
                            if (
                                not last_piece
                                and valid_pairs is not None
                                and valid_pairs[prev_piece, piece]
                            ):
                                next_bpe_count, last_piece = bpe_count + 1, piece
                # The last match tried starts at this character, so a miss means it is out of vocabulary.
                if next_piece_node is None or _TRIE_END not in next_piece_node:
                    fallback_count = len(character.encode()) if self._has_bytes else 1
                    next_bpe_count = next_bpe_count or bpe_count + fallback_count
                    if score + self._unknown_score > best_score:
                        best_score = score + self._unknown_score
                        best_count = count + fallback_count
                next_matches.append(
                    (piece_trie, best_score, best_count, next_bpe_count, last_piece)
                )
                stack.append((child, next_matches))


def _build_trie(entries: Iterable[tuple[str, object]]) -> dict:
    root: dict = {}
    for text, value in entries:
        node = root
        for character in text:
            node = node.get(character) or node.setdefault(character, {})
        node[_TRIE_END] = value
    return root
