"""Build word shingle sets from documents and prune them for a similarity join."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from strata.functions.aggregates import row_count
from strata.llm.batches import (
    TextSegments,
    map_chunks,
    sizes_to_offsets,
    range_hashes,
    ranges,
    run_starts,
)
from strata.llm.documents import doc_key, or_empty
from strata.operators.joins import lookup_join
from strata.plans.reuse import Materializer

# Each prefix is extended beyond its minimum length by ``size // _EXTENSION`` shingles.
_EXTENSION = 16


def compute_signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``doc`` key and its set's ``size``, 128-bit ``digest`` and ``prefix`` of smallest hashes."""
    signature = map_chunks(
        lambda: partial(_build_signature_array, width, percent),
        "size bigint, digest binary, prefix array<bigint>",
        or_empty(),
    )
    return docs.select(doc_key(), signature.alias("signature")).select(
        "doc", "signature.*"
    )


def deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its number of ``copies`` and the ``doc`` with the smallest id.

    Materialize the result to keep ``set_id`` stable.
    """
    sets = signatures.filter("size > 0").groupBy("digest", "size")
    sets = sets.agg(
        first_document().alias("doc"),
        row_count().alias("copies"),
        first("prefix").alias("prefix"),
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def first_document() -> Column:
    """Return the group's ``doc`` with the smallest id, ordering nulls last."""
    return min_by("doc", struct(col("doc.doc_id").isNull(), "doc"))


def min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles that a set of the given ``size`` must share with a similar set."""
    return expr(f"(size * {percent} + 99) div 100")


def build_ordered_sets(
    docs: DataFrame, sets: DataFrame, width: int, percent: int, store: Materializer
) -> DataFrame:
    """Return the candidate sets with the ``shingles`` they share with other candidates, in ascending frequency order.

    ``rarest`` is the number of candidate sets that contain the first of these shingles.
    """
    candidates = store(
        _apply_prefix_filter(sets, percent).select("doc", "set_id", "size", "copies")
    )
    texts = (
        docs.select(doc_key(), "text")
        .dropDuplicates(["doc"])
        .join(candidates.hint("merge"), "doc")
    )
    hashes = map_chunks(
        lambda: partial(_build_shingle_sets, width), "array<bigint>", col("text")
    )
    full_sets = store(texts.select("set_id", hashes.alias("shingles")))

    elements = full_sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = store(
        elements.groupBy("shingle")
        .agg(row_count().alias("holders"))
        .filter("holders > 1")
    )
    shared = (
        lookup_join(elements, frequencies, ["shingle"], "inner")
        .repartition("set_id")
        .groupBy("set_id")
    )
    by_frequency = sort_array(collect_list(struct("holders", "shingle")))
    ordered_sets = shared.agg(
        by_frequency["shingle"].alias("shingles"), F.min("holders").alias("rarest")
    )
    return ordered_sets.join(candidates.drop("doc"), "set_id")


def _apply_prefix_filter(sets: DataFrame, percent: int) -> DataFrame:
    """Drop sets whose prefix has too little overlap with the union of all other prefixes.

    A set shares at least ``percent`` of its shingles with any similar set. The first shared shingle is in
    both minimal prefixes, and each one-shingle extension of both prefixes guarantees one more.
    """
    entries = sets.select("set_id", explode("prefix").alias("shingle"))
    frequencies = entries.groupBy("shingle").agg(
        row_count().alias("holders"), F.min("set_id").alias("set_id")
    )
    unshared_counts = (
        frequencies.filter("holders = 1")
        .groupBy("set_id")
        .agg(row_count().alias("unshared"))
    )
    prefix_stats = sets.withColumn("prefix", size("prefix")).join(
        unshared_counts, "set_id", "left"
    )
    return prefix_stats.filter(
        col("prefix") - zeroifnull("unshared")
        > floor(min_overlap(percent) / _EXTENSION)
    )


def _compute_sorted_hashes(width: int, texts: pa.Array) -> list[np.ndarray]:
    words = TextSegments.words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts(), width)
    counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    hashes = range_hashes(
        words.hashes(), starts, starts + np.repeat(widths, counts)
    ).view(np.int64)
    return [
        doc_hashes[run_starts(doc_hashes)]
        for doc_hashes in map(np.sort, np.split(hashes, sizes_to_offsets(counts)[1:-1]))
    ]


def _build_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    return _to_list_array(_compute_sorted_hashes(width, texts))


def _build_signature_array(width: int, percent: int, texts: pa.Array) -> pa.Array:
    sets = _compute_sorted_hashes(width, texts)
    sizes = np.fromiter(map(len, sets), np.int64)
    prefix_lengths = sizes - (sizes * percent + 99) // 100 + 1 + sizes // _EXTENSION
    prefixes = _to_list_array(
        [doc_hashes[:length] for doc_hashes, length in zip(sets, prefix_lengths)]
    )
    digests = pa.array(list(map(xxhash.xxh3_128_digest, sets)), pa.binary())
    return pa.StructArray.from_arrays(
        [sizes, digests, prefixes], ["size", "digest", "prefix"]
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets(np.fromiter(map(len, arrays), np.int64))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(arrays))
