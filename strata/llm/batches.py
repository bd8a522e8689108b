"""Executor-side helpers for Arrow text batches: size-bounded chunking, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate amount of text a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The base must be odd to be invertible modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

ChunkFunction = Callable[[pa.Array], pa.Array]


def map_chunks(
    make_chunk_fn: Callable[[], ChunkFunction], return_type: str, column: Column
) -> Column:
    """Apply a function to a non-null string or binary column, one chunk at a time.

    ``make_chunk_fn`` creates the function once per non-empty task. If the session has no Arrow batch byte
    limit, this sets it to a few chunks, because each batch is buffered several times off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for batch in batches:
            chunk_fn = chunk_fn or make_chunk_fn()
            for chunk_slice in iter_chunk_slices(batch):
                yield chunk_fn(batch[chunk_slice])

    # The UDF is deterministic. It is marked nondeterministic only to stop Spark from re-evaluating it for a filter.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``chunk_bytes`` bytes each."""
    starts = run_starts(
        sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into batches with about ``target_bytes`` of ``text``, never splitting a key."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        group_starts = run_starts(combined[key].to_numpy())
        byte_offsets = sizes_to_offsets(pc.binary_length(combined["text"]).to_numpy())[
            group_starts
        ]
        batch_starts = group_starts[run_starts(byte_offsets // target_bytes)].tolist()
        for start, stop in pairwise(batch_starts):
            yield combined[start:stop]
        remainder = [combined[start:] for start in batch_starts[-1:]]
    yield from remainder


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert an array without nulls to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TextSegments:
    """Dictionary-encoded text segments. Text ``t`` consists of ``distinct[ids[offsets[t]:offsets[t + 1]]]``."""

    def __init__(self, segments: pa.Array, offsets: np.ndarray):
        encoded = segments.dictionary_encode()
        self.distinct = encoded.dictionary.cast(pa.large_binary())
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.offsets = offsets

    @classmethod
    def words(cls, texts: pa.Array) -> TextSegments:
        """Split texts into words on ASCII whitespace."""
        return cls._unless_blank(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextSegments:
        """Split texts into lines, dropping blank ones."""
        return cls._unless_blank(pc.split_pattern(texts, "\n"))

    @classmethod
    def cut(
        cls,
        texts: pa.Array,
        split_between: np.ndarray,
        split_before: np.ndarray | None = None,
    ) -> TextSegments:
        """Split between or before adjacent bytes, as flagged in the 256x256 lookup tables. No bytes are dropped."""
        data, offsets = flatten_bytes(texts)
        byte_pairs = data[:-1].astype(np.intp) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_between.take(byte_pairs)
        if split_before is not None:
            is_boundary[:-2] |= split_before.take(byte_pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    @classmethod
    def _unless_blank(cls, lists: pa.ListArray) -> TextSegments:
        segments = lists.flatten()
        is_non_blank = pc.and_not(
            pc.greater(pc.binary_length(segments), 0), pc.ascii_is_space(segments)
        )
        return cls(
            segments.filter(is_non_blank),
            sizes_to_offsets(np.asarray(is_non_blank))[lists.offsets.to_numpy()],
        )

    def counts(self) -> np.ndarray:
        """Return the number of segments in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each segment belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-segment integer ``values`` for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment that is stable across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(self.distinct)), np.uint64
        )[self.ids]


def range_hashes(
    values: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
) -> np.ndarray:
    """Compute the polynomial hash of each ``values[start:stop]``, in constant time per range."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(prefix_sums))[1:], out=prefix_sums[1:])
    return (prefix_sums[stops] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(prefix_sums)
    )[starts]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
