"""Remove repeated byte sequences using suffix arrays."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, length, octet_length

from strata.functions.columns import let
from strata.llm import pieces, spans
from strata.llm.batches import as_list, sizes_to_offsets, ranges
from strata.llm.documents import unpack_rows, utf8
from strata.llm.suffix_array import build_lcp_array, build_suffix_array
from strata.operators.joins import lookup_join
from strata.plans.reuse import materialize, scratch_tables


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, max_group: int = pieces.MAX_GROUP
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once, within or across documents.

    Adds ``n_bytes``, ``removed`` (merged ``[start, end)`` spans of byte offsets), ``n_removed`` and
    ``kept_bytes``, which may be cut mid-character. All occurrences are removed, including overlapping ones,
    so duplicate texts and rows lose all their bytes. Null texts have zero bytes, and texts shorter than the
    window keep all their bytes. Ids may be null, other columns are preserved unless an output column has
    the same name, and empty input produces empty output.

    The corpus's suffix array is built in blocks. Suffixes with a common prefix of ``window`` bytes have the
    same anchor, so pieces are deduplicated and partitioned by anchor, and each block of anchors is sorted
    independently. Each anchor has at most ``max_group`` pieces in a block.
    """
    with scratch_tables(docs.sparkSession, "suffixes") as store:
        locations, examples = pieces.find_candidate_pieces(
            pieces.keyed_texts(docs), pieces.byte_units, window, max_group, store
        )
        schema = "anchor bigint, variant bigint, start int, end int"
        repeated_spans = store(
            pieces.map_groups(
                examples, "anchor", partial(_find_repeated_spans, window), schema
            )
        )
        occurrences = lookup_join(
            locations,
            repeated_spans,
            ["anchor", "variant"],
            "inner",
            spread_by=pieces.LOCATION_COLUMNS,
        )
        doc_spans = occurrences.select(
            "doc",
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
        )
        merged_spans = materialize(spans.merge(doc_spans), "suffixes")

    def concat_remaining_bytes(text: Column) -> Column:
        return array_join(
            spans.slice_remaining_segments(length(text), text.substr).cast(
                "array<string>"
            ),
            "",
        ).cast("binary")

    output_columns = {
        "n_bytes": octet_length(utf8("row.text")).cast("bigint"),
        "removed": col("removed"),
        "n_removed": col("n_removed"),
        "kept_bytes": let(utf8("row.text"), concat_remaining_bytes),
    }
    return unpack_rows(
        spans.join_spans_to_documents(merged_spans, docs), output_columns
    )


def _find_repeated_spans(window: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the byte spans covered by repeated windows in each piece."""
    texts = as_list(block["text"])
    # 0xFF never occurs in UTF-8, so runs of identical bytes cannot cross piece boundaries.
    data = np.frombuffer(b"\xff".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64)
    piece_starts = sizes_to_offsets(sizes + 1)[:-1]
    window_counts = sizes - window + 1
    occurrence_counts = np.zeros(len(data))
    occurrence_counts[ranges(piece_starts, window_counts)] = np.repeat(
        block["copies"].to_numpy(), window_counts
    )

    suffixes = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffixes) < window)
    occurrence_counts = occurrence_counts[suffixes]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = (occurrence_counts > 0) & (
        np.bincount(group_ids, occurrence_counts)[group_ids] > 1
    )

    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] + window - 1
    piece_indices = np.searchsorted(piece_starts, starts, "right") - 1
    result = block.select(["anchor", "variant"]).take(piece_indices)
    result = result.append_column(
        "start", pa.array(starts - piece_starts[piece_indices], pa.int32())
    )
    return result.append_column(
        "end", pa.array(ends - piece_starts[piece_indices], pa.int32())
    )
