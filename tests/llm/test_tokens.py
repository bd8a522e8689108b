"""Validate token counts and BPE token IDs against the reference libraries."""

from __future__ import annotations

import json
import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from strata.llm import bpe, queries
from strata.llm.backtracking import BacktrackingEncoder
from strata.llm.token_counts import compute_piece_scores, add_token_counts
from tests.llm.corpus import numbered, edge_case_rows, sha256
from tests.support import assert_rows_equal, get_physical_plan

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder"
)


def tokenizer_edge_case_rows():
    """Return the corpus edge cases plus synthetic tokenizer edge cases and random Unicode text."""
    fragments = [
        *" \n\t 　'sStd1٣.!éΣİ́한😀<|",
        "'ll",
        " a",
        "the",
        "ing",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        " ".join("".join(map(chr, rng.choices(code_points, k=3))) for _ in range(30))
        for _ in range(50)
    ]
    return edge_case_rows() + numbered(texts)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def build_unigram_model(scores):
    """Build a serialized SentencePiece unigram model from piece scores, with byte fallback enabled."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    fallback_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    normalizer_spec = encode_field(3, b"\x20\x00")
    return b"".join(
        [
            *fallback_pieces,
            *(encode_piece(*entry, 1) for entry in scores.items()),
            trainer_spec,
            normalizer_spec,
        ]
    )


def viterbi_token_count(text, scores, unk_score):
    best_paths = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(end - 16, 0), end) if text[start:end] in scores
        ]
        candidates = [
            (best_paths[start][0] + scores[text[start:end]], best_paths[start][1] + 1)
            for start in starts
        ]
        if text[end - 1] not in scores:
            candidates.append(
                (
                    best_paths[-1][0] + unk_score,
                    best_paths[-1][1] + len(text[end - 1].encode()),
                )
            )
        best_paths.append(max(candidates, key=lambda path: path[0]))
    return best_paths[-1][1]


def test_sample_token_counts_match_full_text_viterbi(spark, corpus_dir, sample_rows):
    model = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    scores = compute_piece_scores(model)
    unk_score = min(scores.values()) - 10
    encoded_rows = [
        (doc_id, model.encode(text), model.normalize(text))
        for doc_id, text, _ in sample_rows
    ]
    expected = [
        (doc_id, len(tokens), viterbi_token_count(text, scores, unk_score))
        for doc_id, tokens, text in encoded_rows
    ]
    assert_rows_equal(queries.token_counts(spark, corpus_dir).drop("n_bytes"), expected)


def test_bpe_token_counts_match_sentencepiece(documents, monkeypatch):
    monkeypatch.setattr("strata.llm.token_counts.MAX_REMEMBERED_BYTES", 1000)
    path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    rows = tokenizer_edge_case_rows() + numbered(
        " " * num_spaces + "a" for num_spaces in range(70)
    )
    model = SentencePieceProcessor(model_file=path)
    counts_df = add_token_counts(documents(rows), path)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(model.encode(text or ""))) for doc_id, text, _ in rows],
    )


def test_unigram_token_counts_match_sentencepiece(documents, tmp_path):
    scores = compute_piece_scores(
        SentencePieceProcessor(
            model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
        )
    )
    path = tmp_path / "unigram.model"
    # Multiples of 1/8 sum exactly in SentencePiece's float32, so both implementations see the same ties.
    path.write_bytes(
        build_unigram_model(
            {text: round(score * 8) / 8 for text, score in scores.items()}
        )
    )
    model = SentencePieceProcessor(model_file=str(path))
    rows = tokenizer_edge_case_rows()
    counts_df = add_token_counts(documents(rows), str(path))
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(model.encode(text or ""))) for doc_id, text, _ in rows],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def expected_round_trips(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), pack_token_ids(ids), tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_sample_token_ids_match_reference_tokenizer(spark, corpus_dir, sample_rows):
    expected = expected_round_trips(
        sample_rows, queries.get_tokenizer_path(queries.BPE_TOKENIZER)
    )
    digests = [
        (doc_id, count, sha256(ids), sha256(decoded))
        for doc_id, count, ids, decoded in expected
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, corpus_dir), digests)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_round_trips_match_reference_tokenizer(documents, name, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_MEMO_BYTES", 10_000)
    rows = tokenizer_edge_case_rows()
    path = queries.get_tokenizer_path(name)
    decoded_df = bpe.decode(bpe.encode(documents(rows), path), path)
    assert_rows_equal(
        decoded_df.select("doc_id", "n_tokens", "token_ids", "decoded"),
        expected_round_trips(rows, path),
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(table, name):
    path = queries.get_tokenizer_path(name)
    rng = random.Random(0)
    id_sequences = [
        [],
        [2**32 - 1],
        *(rng.choices([*range(300), 49_407, 50_256, 60_000], k=8) for _ in range(200)),
    ]
    decoded_df = bpe.decode(
        table(
            [(None,), *((pack_token_ids(ids),) for ids in id_sequences)],
            "token_ids binary",
        ),
        path,
    )
    expected = Tokenizer.from_file(path).decode_batch(
        [[], *id_sequences], skip_special_tokens=False
    )
    assert_rows_equal(decoded_df.select("decoded"), zip(expected))


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {text: token_id for token_id, text in enumerate(tokens)}
    encoder = BacktrackingEncoder(vocabulary, merges)
    reference_model = models.BPE(vocabulary, merges)
    for word in (
        "".join(rng.choices("abcz", [9, 9, 5, 1], k=length % 40))
        for length in range(300)
    ):
        assert encoder.encode(word) == [
            token.id for token in reference_model.tokenize(word)
        ]


def test_rejects_unsupported_tokenizer_config(odd_docs, tmp_path):
    config = json.loads(
        Path(queries.get_tokenizer_path(queries.BPE_TOKENIZER)).read_text(
            encoding="utf-8"
        )
    )
    config["model"]["dropout"], config["pre_tokenizer"] = 0.1, None
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout, words that reach over a space"):
        bpe.encode(odd_docs, str(tmp_path / "tokenizer.json"))
