"""Split texts into pieces so that identical windows across the corpus are co-located in small groups.

A window is a fixed number of consecutive units (words or bytes). Its anchor is its minimizer, the smallest
hash among the shorter n-grams within it, so identical windows have the same anchor. Adjacent windows usually
share an anchor, and a span of such windows is a piece. A piece whose anchor occurs nowhere else contains no
duplicate window, so counting anchors prunes most of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    inline,
    lit,
    struct,
    transform,
)

from strata.functions.columns import let
from strata.llm.batches import (
    TextSegments,
    iter_chunk_slices,
    flatten_bytes,
    range_hashes,
    ranges,
    run_starts,
    rebatch_by_key,
)
from strata.llm.documents import DOC_KEY, doc_key, utf8
from strata.operators.joins import lookup_join
from strata.plans.reuse import Materializer, scratch_tables

# Maximum number of distinct pieces grouped under one anchor.
MAX_GROUP = 1024

# Groups are processed in batches of about this many bytes of text, so that they fit in the CPU cache.
BLOCK_BYTES = 2**17

# Hashing uses about 50 bytes of memory per window.
WINDOWS_AT_ONCE = 2**21

LOCATION_COLUMNS = ["doc", "offset"]
_PIECE_SCHEMA = (
    f"doc {DOC_KEY}, copies bigint, position int, offset int, size int, anchor bigint, variant bigint, "
    "is_periodic boolean"
)


class TextUnits(NamedTuple):
    """Tokenized texts: unit values, the index of each text's first unit, and each unit's start and end byte offsets."""

    values: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def byte_units(texts: pa.Array) -> TextUnits:
    data, offsets = flatten_bytes(texts)
    boundaries = np.arange(len(data) + 1, dtype=np.int32)
    return TextUnits(data, offsets, boundaries[:-1], boundaries[1:])


def word_units(texts: pa.Array) -> TextUnits:
    data, offsets = flatten_bytes(texts)
    words = TextSegments.words(texts.cast(pa.large_string(), safe=False))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.concatenate([[True], is_space])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    return TextUnits(
        words.hashes(),
        words.offsets,
        starts,
        starts + np.diff(flatten_bytes(words.distinct)[1])[words.ids],
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key, the ``text`` as bytes, and the number of ``copies`` each row represents."""
    return docs.select(
        doc_key(), lit(1).cast("bigint").alias("copies"), utf8().alias("text")
    )


def find_candidate_pieces(
    texts: DataFrame,
    units_of: Callable[[pa.Array], TextUnits],
    window: int,
    max_group: int,
    store: Materializer,
    runs: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of pieces that may contain a duplicate window, and one row per distinct piece (variant).

    Every duplicate window lies in a candidate piece. Pieces are deduplicated on ``anchor`` and ``variant``,
    a hash of their units, and ``anchor_pieces`` is the piece count per anchor. A location covers ``size`` bytes
    from ``offset`` in ``doc``, starting at unit ``position``. Each variant has its ``text`` and ``copies``.

    If an anchor has more than ``max_group`` variants, as with a common line in many contexts, they are
    split recursively as if they were documents, using fewer and longer n-grams per window (``runs``) to pick
    the anchor. In the base case, the anchor is the hash of the whole window.
    """
    if window < 1:
        raise ValueError("a window needs at least one unit")
    runs = runs or max(window * 3 // 4, 1)
    with scratch_tables(texts.sparkSession, "anchors") as temp_store:
        pieces = temp_store(
            texts.mapInArrow(
                partial(_split_into_pieces, units_of, window, runs), _PIECE_SCHEMA
            )
        )
        anchors = pieces.groupBy("anchor").agg(
            F.sum("copies").alias("anchor_pieces"),
            bool_or("is_periodic").alias("is_periodic"),
        )
        anchors = temp_store(
            anchors.filter("anchor_pieces > 1 OR is_periodic").drop("is_periodic")
        )
        candidates = store(
            lookup_join(
                pieces.drop("is_periodic"),
                anchors,
                ["anchor"],
                "inner",
                spread_by=LOCATION_COLUMNS,
            )
        )
    locations = candidates.drop("copies")
    variants = store(
        with_text(_deduplicate_pieces(candidates), texts).drop(
            *LOCATION_COLUMNS, "size"
        )
    )

    # Duplicate rows share locations. Deduplicate the frequent ones, which would otherwise skew their document's task.
    is_frequent = col("anchor_pieces") > max_group
    locations = locations.filter(~is_frequent).unionByName(
        locations.filter(is_frequent).distinct()
    )
    hot_anchors = (
        variants.filter(is_frequent)
        .groupBy("anchor")
        .count()
        .filter(col("count") > max_group)
        .select("anchor")
    )
    if runs == 1 or hot_anchors.isEmpty():
        return locations, variants

    hot_anchors = store(hot_anchors)
    parent_key = struct("anchor", "variant").cast(DOC_KEY)
    parents = lookup_join(
        variants, hot_anchors, ["anchor"], "left_semi", spread_by=["variant"]
    )
    parents = store(parents.select(parent_key.alias("doc"), "copies", "text"))
    child_locations, child_variants = find_candidate_pieces(
        parents, units_of, window, max_group, store, max(runs // 8, 1)
    )
    parent_locations = (
        locations.filter(is_frequent)
        .select("doc", parent_key, struct("position", "offset"))
        .toDF("doc", "parent", "at")
    )
    nested = lookup_join(
        parent_locations,
        child_locations.withColumnRenamed("doc", "parent"),
        ["parent"],
        "inner",
    )
    absolute_locations = nested.withColumns(
        {name: col(name) + col("at")[name] for name in ("position", "offset")}
    )
    locations = lookup_join(
        locations, hot_anchors, ["anchor"], "left_anti", spread_by=LOCATION_COLUMNS
    )
    variants = lookup_join(
        variants, hot_anchors, ["anchor"], "left_anti", spread_by=["variant"]
    )
    return store(
        locations.unionByName(absolute_locations.drop("parent", "at"))
    ), variants.unionByName(child_variants)


def with_text(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate ``locations`` and add their bytes as ``text``. Each document is joined once for all its pieces."""
    fields = [name for name in locations.columns if name != "doc"]
    by_doc = (
        locations.repartition("doc")
        .groupBy("doc")
        .agg(collect_set(struct(*fields)).alias("places"))
    )
    joined = by_doc.join(
        texts.select("doc", "text").dropDuplicates(["doc"]).hint("merge"), "doc"
    )

    def extract_substrings(text: Column) -> Column:
        return transform(
            "places",
            lambda loc: loc.withField("text", text.substr(loc.offset + 1, loc.size)),
        )

    return joined.select("doc", inline(let(col("text"), extract_substrings)))


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by ``key`` and apply ``func`` to batches of complete groups, since most groups are tiny."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_key(batches, key, BLOCK_BYTES))

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    deduplicated = pieces.groupBy("anchor", "variant", "anchor_pieces").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*LOCATION_COLUMNS, "size")).alias("first"),
    )
    return deduplicated.select("*", "first.*").drop("first")


def _split_into_pieces(
    units_of: Callable[[pa.Array], TextUnits],
    window: int,
    runs: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces, hashing the windows of very long texts in chunks."""
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        units = units_of(rows["text"])
        text_starts = flatten_bytes(rows["text"])[1]
        for base in range(0, len(units.values) - window + 1, WINDOWS_AT_ONCE):
            values = units.values[base : base + WINDOWS_AT_ONCE + window - 1]
            offsets = units.offsets - base
            starts, ends, row_indices, anchors, is_periodic = _find_anchor_spans(
                values, offsets, window, runs
            )
            contents = map(
                memoryview(values).__getitem__,
                map(slice, starts.tolist(), ends.tolist()),
            )
            byte_starts = units.byte_starts[base + starts]
            yield pa.record_batch(
                {
                    "doc": rows["doc"].take(row_indices),
                    "copies": rows["copies"].take(row_indices),
                    "position": (starts - offsets[row_indices]).astype(np.int32),
                    "offset": (byte_starts - text_starts[row_indices]).astype(np.int32),
                    "size": (units.byte_ends[base + ends - 1] - byte_starts).astype(
                        np.int32
                    ),
                    "anchor": anchors,
                    "variant": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, contents), np.uint64
                    ).view(np.int64),
                    "is_periodic": is_periodic,
                }
            )


def _find_anchor_spans(
    values: np.ndarray, offsets: np.ndarray, window: int, runs: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, row index, anchor and periodic flag of each span of up to ``runs`` same-anchor windows."""
    ngram_length = window - runs + 1
    hashes = range_hashes(
        values, slice(None, -ngram_length), slice(ngram_length, None)
    ).view(np.int64)
    anchors = _sliding_minimum(hashes, runs)

    # Exclude windows that cross a text boundary.
    starts = np.union1d(
        run_starts(anchors), offsets[(offsets > 0) & (offsets < len(anchors))]
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[row_indices + 1] - window + 1
    )
    piece_counts = np.maximum(-((starts - stops) // runs), 0)
    starts = np.repeat(starts, piece_counts) + runs * ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    stops = np.minimum(starts + runs, np.repeat(stops, piece_counts))

    # A window can repeat within its own piece only if the anchor reappears as the last n-gram of a later window.
    ends_with_anchor = np.flatnonzero(hashes[runs - 1 :] == anchors)
    is_periodic = np.searchsorted(ends_with_anchor, stops) > np.searchsorted(
        ends_with_anchor, starts, "right"
    )
    return (
        starts,
        stops + window - 1,
        np.repeat(row_indices, piece_counts),
        anchors[starts],
        is_periodic,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
