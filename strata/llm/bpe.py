"""BPE encoding and decoding of documents, using tokenizer files from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import string
import struct
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers import Tokenizer

from strata.llm.backtracking import BacktrackingEncoder
from strata.llm.batches import (
    ChunkFunction,
    TextSegments,
    as_list,
    to_binary_array,
    map_chunks,
    flatten_bytes,
)
from strata.llm.documents import pack_rows, unpack_rows, utf8

ID_BYTES = 4

# Each of a task's two caches is cleared once it exceeds this size, including Python's per-entry overhead.
MAX_MEMO_BYTES = 64 * 2**20
_ENTRY_BYTES = 110

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``, without a shuffle.

    The ids match the library's output for the full text with no added special tokens, truncation or
    padding. Null or empty text has no tokens. Only the library's normalizer and pre-tokenizer are used,
    so that characters are classified identically. ``tokenizer_path`` is read on the driver.

    Rows are encoded independently, regardless of id or duplicates. Other columns are preserved unless
    an output column has the same name, and empty input produces empty output.
    """
    config = _broadcast_tokenizer(docs_df, tokenizer_path)
    encoded_df = docs_df.withColumn(
        "token_ids",
        map_chunks(lambda: _TextEncoder(config.value).encode, "binary", utf8()),
    )
    return encoded_df.withColumn("n_tokens", _count(col("token_ids")))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the library's output with special tokens kept.

    If the tokenizer has no decoder, tokens are joined with spaces. Unknown ids are skipped, and null
    ``token_ids`` decode to an empty string.
    """
    config = _broadcast_tokenizer(encoded_df, tokenizer_path)
    ids = coalesce("token_ids", lit(b""))
    return encoded_df.withColumn(
        "decoded", map_chunks(lambda: _OffsetTable(config.value).decode, "string", ids)
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode in a single UDF, which uses one Python worker per task instead of two."""
    config = _broadcast_tokenizer(docs_df, tokenizer_path)

    def make_chunk_fn() -> ChunkFunction:
        encoder = _TextEncoder(config.value)
        decoder = _OffsetTable(config.value)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

        return encode_and_decode

    packed_df = pack_rows(
        docs_df,
        map_chunks(make_chunk_fn, "ids binary, decoded string", utf8()).alias("trip"),
    )
    ids = col("trip.ids")
    return unpack_rows(
        packed_df,
        {"token_ids": ids, "n_tokens": _count(ids), "decoded": col("trip.decoded")},
    )


def _count(ids: Column) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def _broadcast_tokenizer(rows: DataFrame, tokenizer_path: str) -> Broadcast:
    """Validate that the tokenizer file uses only supported features, then broadcast its contents."""
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    unsupported += [
        f"the added token {token['content']!r}"
        for token in added_tokens
        if " " in token["content"]
    ]
    if model["type"] != "BPE":
        unsupported.append(f"the model {model['type']}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if not config["pre_tokenizer"] or not _splits_at_spaces(config):
        unsupported.append("words that reach over a space")
    if unsupported:
        raise ValueError(f"{tokenizer_path} needs {', '.join(unsupported)}")
    return rows.sparkSession.sparkContext.broadcast(config_json)


def _splits_at_spaces(config: dict) -> bool:
    split_words = _word_splitter(config)
    segments = ["It's", " 12 ", " (or", " 3)\n", " Words."]
    return split_words("".join(segments)) == [
        word for segment in segments for word in split_words(segment)
    ]


def _word_splitter(config: dict) -> Callable[[str], list[str]]:
    empty_model_config = {
        **config,
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    tokenizer = Tokenizer.from_str(json.dumps(empty_model_config))
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _build_boundary_tables(
    split_words: Callable[[str], list[str]], added_tokens: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables for ``TextSegments.cut``. Short segments repeat more often, so fewer need encoding.

    A segment starts at the last space before a word, or at a punctuation mark or newline that the tokenizer
    never joins to a preceding letter.
    """
    split_between, split_before = np.zeros((2, 256, 256), bool)
    split_before[ord(" ")] = True
    split_before[
        :, [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    for delimiter in f"{string.punctuation}\n":
        if split_words(f"it{delimiter}s") == split_words("it") + split_words(
            f"{delimiter}s"
        ):
            split_between[list(string.ascii_letters.encode()), ord(delimiter)] = True
    for pair in {pair for token in added_tokens for pair in pairwise(token.encode())}:
        split_between[pair] = False
    return split_between, split_before


class _BoundedCache(dict):
    """A memoization cache that is cleared when its estimated size exceeds ``MAX_MEMO_BYTES``."""

    def __init__(self, compute: Callable):
        self._compute, self._bytes = compute, 0

    def __missing__(self, key):
        if self._bytes > MAX_MEMO_BYTES:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += len(key) + len(value) + _ENTRY_BYTES
        return value


class _TextEncoder:
    """Splits texts into independently encodable segments and encodes each distinct segment once."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        encoder = BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        split_words = _word_splitter(config)
        word_cache = _BoundedCache(lambda word: _pack_token_ids(encoder.encode(word)))
        added_ids = {
            token["content"]: _pack_token_ids([token["id"]])
            for token in config["added_tokens"]
        }
        added_token_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_ids, key=len, reverse=True))) or '(?!)'})"
        )

        def encode_words(text: str) -> bytes:
            return b"".join(map(word_cache.__getitem__, split_words(text)))

        def encode_segment(segment: bytes) -> bytes:
            text = segment.decode(errors="replace")
            if added_token_re.search(text):
                return b"".join(
                    added_ids.get(part) or encode_words(part)
                    for part in added_token_re.split(text)
                )
            return encode_words(text)

        self._segments = _BoundedCache(encode_segment)
        self._cuts = _build_boundary_tables(split_words, added_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        segments = TextSegments.cut(texts, *self._cuts)
        encoded_segments = pa.array(
            list(map(self._segments.__getitem__, as_list(segments.distinct))),
            pa.large_binary(),
        )
        return _concat_entries(encoded_segments, segments.ids, segments.offsets).cast(
            pa.binary()
        )


class _OffsetTable:
    """A decoding table stored as an Arrow array: all token bytes in one buffer, with an offset per token id."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        text_by_id = {token: text for text, token in config["model"]["vocab"].items()}
        text_by_id |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._separator = b"" if config["decoder"] else b" "
        to_bytes = _byte_level_decoder() if config["decoder"] else str.encode
        # All ids beyond the vocabulary map to one extra, empty entry.
        entries = [
            (
                to_bytes(text_by_id[token]) + self._separator
                if token in text_by_id
                else b""
            )
            for token in range(max(text_by_id) + 2)
        ]
        self._entries = pa.array(entries, pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"token ids take {ID_BYTES} bytes each")
        texts = _concat_entries(
            self._entries,
            np.minimum(data.view("<u4"), len(self._entries) - 1),
            offsets // ID_BYTES,
        )
        decoded = [
            text.removesuffix(self._separator).decode(errors="replace")
            for text in as_list(texts)
        ]
        return pa.array(decoded, pa.string())


def _concat_entries(
    entries: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather the entries at ``indices`` and concatenate each group delimited by consecutive ``offsets``."""
    data, entry_offsets = flatten_bytes(entries.take(indices))
    return to_binary_array(data, entry_offsets[offsets])


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_level_decoder() -> Callable[[str], bytes]:
    """Return a function that converts a byte-level token to its raw bytes.

    Byte-level vocabularies represent printable, non-space bytes as themselves and remap the rest from U+0100 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    byte_by_char = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    return lambda text: (
        bytes(map(byte_by_char.get, text))
        if byte_by_char.keys() >= set(text)
        else text.encode()
    )
