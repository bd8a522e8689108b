"""Tests for word- and byte-level substring deduplication against brute-force window counting."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import expected_sql, pieces, queries
from strata.llm.substring_dedup import remove_repeated_passages
from strata.llm.suffix_array import build_lcp_array, build_suffix_array
from strata.llm.suffix_dedup import remove_repeated_bytes
from strata.plans.reuse import scratch_tables
from tests.llm import brute_force
from tests.llm.corpus import (
    SCHEMA,
    numbered,
    edge_case_rows,
    generate_text,
    sha256,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal

REMOVED_SPANS_EXPR = "transform(removed, span -> array(span.start, span.end))"


def remove_repeats(rows, split_units, join_units, window_size):
    sequences = [split_units(text) for _, text, _ in rows]
    for (doc_id, _, _), units, mask in zip(
        rows, sequences, brute_force.duplicate_window_masks(sequences, window_size)
    ):
        cleaned = join_units(
            unit for unit, is_duplicate in zip(units, mask) if not is_duplicate
        )
        yield doc_id, len(units), sum(mask), [
            list(span) for span in brute_force.mask_to_spans(mask)
        ], cleaned


def without_repeated_bytes(rows, window_size):
    return remove_repeats(rows, lambda text: (text or "").encode(), bytes, window_size)


def assert_words_removed(documents, rows, window_size, **options):
    cleaned_df = remove_repeated_passages(documents(rows), window_size, **options)
    expected = remove_repeats(
        rows, lambda text: tuple(split_words(text)), " ".join, window_size
    )
    assert_rows_equal(
        cleaned_df.selectExpr(
            "doc_id", "n_words", "n_removed", REMOVED_SPANS_EXPR, "kept_text"
        ),
        expected,
    )


def assert_bytes_removed(documents, rows, window_size, **options):
    cleaned_df = remove_repeated_bytes(documents(rows), window_size, **options)
    actual_df = cleaned_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", REMOVED_SPANS_EXPR, "kept_bytes"
    )
    assert_rows_equal(actual_df, without_repeated_bytes(rows, window_size))


def common_line_rows():
    """Return rows, some duplicated, sharing a line just shorter than a window in contexts that only occasionally match."""
    rows = numbered(
        f"{generate_text(n, 12, 30)} {generate_text(-1, 10)} {generate_text(n + 500, 12, 30)}"
        for n in range(2, 80)
    )
    return rows + rows[:1] + rows[1:2] * 40


def test_sample_passage_dedup_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus_dir),
        corpus_dir,
        expected_sql.REPEATED_PASSAGES,
    )


def test_sample_byte_dedup_matches_brute_force(spark, sample_data):
    input_dir = str(sample_data / "sf0.001")
    rows = (
        queries.read_documents(spark, input_dir)
        .select("doc_id", "text", "source")
        .collect()
    )
    expected = [
        (*counts, len(spans), sha256(kept_bytes))
        for *counts, spans, kept_bytes in without_repeated_bytes(rows, 400)
    ]
    assert_rows_equal(queries.repeated_bytes(spark, input_dir), expected)


def test_byte_dedup_measures_passage_length_in_bytes(spark, table, tmp_path):
    # Both synthetic passages have 80 words and 399 characters; the accented character brings one to 400 bytes.
    below_threshold = " ".join(f"a{number:03}" for number in range(80))
    at_threshold = below_threshold.replace("a", "e").replace("e", "é", 1)
    rows = numbered(
        [
            f"<{below_threshold}>",
            f"[{below_threshold}]",
            f"<{at_threshold}>",
            f"[{at_threshold}]",
        ]
    )
    table(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 401, 0, 0, sha256(f"<{below_threshold}>")),
        (1, 401, 0, 0, sha256(f"[{below_threshold}]")),
        (2, 402, 400, 1, sha256("<>")),
        (3, 402, 400, 1, sha256("[]")),
    ]
    assert_rows_equal(queries.repeated_bytes(spark, str(tmp_path)), expected)


def test_edge_case_rows_match_brute_force(documents, no_broadcast):
    assert_words_removed(documents, edge_case_rows(), 35)
    assert_bytes_removed(documents, edge_case_rows(), 400)


@pytest.mark.parametrize(("words", "size"), [(1, 1), (8, 24)])
def test_handles_random_repeats_overlaps_and_boundaries(documents, words, size):
    periodic_texts = [
        "x " * words,
        "y " * (words + 1),
        "b" * size,
        "c" * (size + 1),
        "de " * 5 + "fg" * 13,
    ]
    rows = numbered(
        [
            *periodic_texts,
            *(generate_text(seed, seed, vocabulary=3) for seed in range(60)),
        ]
    )
    assert_words_removed(documents, rows, words)
    assert_bytes_removed(documents, rows, size)


def test_finds_all_repeats_with_skewed_anchors_and_small_blocks(documents, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 200)
    monkeypatch.setattr(pieces, "WINDOWS_AT_ONCE", 50)
    assert_words_removed(documents, common_line_rows(), 12, max_group=3)
    assert_bytes_removed(documents, common_line_rows(), 96, max_group=3)


def test_caps_variants_per_anchor_and_duplicates_per_location(spark, documents):
    with scratch_tables(spark, "test") as store:
        texts_df = pieces.keyed_texts(documents(common_line_rows()))
        locations_df, variants_df = pieces.find_candidate_pieces(
            texts_df, pieces.word_units, 12, 3, store
        )
        assert variants_df.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 3
        assert (
            locations_df.groupBy(*pieces.LOCATION_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 3
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"a" * 9, b"zyxwvutsrq"]),
        min_size=1,
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert build_suffix_array(data).tolist() == expected
    assert build_lcp_array(data, np.array(expected)).tolist() == [0, *lcp_lengths]
