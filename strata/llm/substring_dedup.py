"""Remove repeated word sequences using sharded Aho-Corasick automata."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from strata.functions.columns import computed_once
from strata.llm import pieces, spans
from strata.llm.batches import as_list, iter_chunk_slices
from strata.llm.documents import DOC_KEY, unpack_rows, words
from strata.plans.reuse import materialize, scratch_tables
from strata.plans.sizing import get_shuffle_partitions


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, max_group: int = pieces.MAX_GROUP
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Adds ``n_words``, ``removed`` (merged ``[start, end)`` spans of word indices), ``n_removed`` and
    ``kept_text`` (the remaining words joined by single spaces). All occurrences are removed, so duplicate
    texts and rows lose all their words. Null texts have zero words, and texts shorter than the window
    keep all their words. Ids may be null, other columns are preserved unless an output column has the
    same name, and empty input produces empty output.

    Repeated phrases are verified word by word on one representative of each piece that shares an anchor.
    They are compiled into automata sharded by anchor, and each document segment is routed only to the
    shard that can match it. Each anchor has phrases from at most ``max_group`` pieces.
    """
    texts = pieces.keyed_texts(docs)
    with scratch_tables(docs.sparkSession, "passages") as store:
        with scratch_tables(docs.sparkSession, "examples") as store_examples:
            locations, examples = pieces.find_candidate_pieces(
                texts, pieces.word_units, window, max_group, store_examples
            )
            schema = "anchor bigint, anchor_pieces bigint, text binary"
            phrases = store(
                pieces.map_groups(
                    examples, "anchor", partial(_find_repeated_phrases, window), schema
                )
            )
            segments = pieces.with_text(store(locations.drop("variant")), texts)
        merged_spans = materialize(
            spans.merge(_find_occurrences(phrases, segments, max_group)), "passages"
        )

    rows = spans.join_spans_to_documents(merged_spans, docs).withColumn(
        "words", computed_once(words("row.text"))
    )
    remaining_segments = spans.slice_remaining_segments(
        size("words"), lambda start, count: F.slice("words", start, count)
    )
    output_columns = {
        "n_words": size("words").cast("bigint"),
        "removed": col("removed"),
        "n_removed": col("n_removed"),
        "kept_text": array_join(flatten(remaining_segments), " "),
    }
    return unpack_rows(rows, output_columns)


def _find_repeated_phrases(window: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct maximal runs of repeated n-grams in the block's pieces, each with its anchor."""
    texts = [_pad_words(text) for text in as_list(block["text"])]
    offsets_by_row = [
        list(accumulate((len(word) + 1 for word in text.split()), initial=0))
        for text in texts
    ]
    ngrams_by_row = [
        [text[start : end + 1] for start, end in zip(offsets, offsets[window:])]
        for text, offsets in zip(texts, offsets_by_row)
    ]
    ngram_counts = Counter()
    for ngrams, copies in zip(ngrams_by_row, as_list(block["copies"])):
        ngram_counts.update(ngrams * min(copies, 2))

    rows_by_phrase = {}
    for row, (text, offsets, ngrams) in enumerate(
        zip(texts, offsets_by_row, ngrams_by_row)
    ):
        run_start = 0
        for is_repeated, run in groupby(ngram_counts[ngram] > 1 for ngram in ngrams):
            run_end = run_start + len(list(run))
            if is_repeated:
                rows_by_phrase[
                    text[offsets[run_start] : offsets[run_end + window - 1] + 1]
                ] = row
            run_start = run_end
    anchors = block.select(["anchor", "anchor_pieces"]).take(
        pa.array(rows_by_phrase.values(), pa.int64())
    )
    return anchors.append_column("text", pa.array(rows_by_phrase.keys(), pa.binary()))


def _find_occurrences(
    phrases: DataFrame, segments: DataFrame, max_group: int
) -> DataFrame:
    """Return each match's ``doc``, ``start`` and ``end``. Hot anchors are salted, with phrases replicated per shard."""
    num_salts = least(
        ceil(col("anchor_pieces") / max_group),
        lit(get_shuffle_partitions(phrases.sparkSession)),
    )
    phrases = phrases.withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    segments = segments.withColumn("lane", pmod(xxhash64("doc", "position"), num_salts))
    rows = segments.unionByName(phrases, allowMissingColumns=True)
    rows = rows.select(
        xxhash64("anchor", "lane").alias("shard"), "doc", "position", "text"
    )
    phrases_first = rows.repartition("shard").sortWithinPartitions(
        "shard", col("position").isNotNull()
    )
    return phrases_first.mapInArrow(
        partial(_match_shard_batches, pieces.BLOCK_BYTES),
        f"doc {DOC_KEY}, start int, end int",
    )


def _match_shard_batches(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compile phrases (rows with a null position) a few shards at a time and match the segments that follow them."""
    phrases, automaton = [], None
    for block in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], block_bytes)
    ):
        new_phrases, first_shard = (
            block.filter(block["position"].is_null()),
            block["shard"][0].as_py(),
        )
        if len(new_phrases):
            phrases = [
                (shard, phrase) for shard, phrase in phrases if shard == first_shard
            ]
            phrases += zip(as_list(new_phrases["shard"]), as_list(new_phrases["text"]))
            automaton = ahocorasick.Automaton()
            for _, phrase in phrases:
                automaton.add_word(phrase.decode("latin-1"), phrase.count(b" ") - 1)
            automaton.make_automaton()
        if phrases:
            yield _find_match_spans(
                automaton, block.filter(block["position"].is_valid())
            )


def _find_match_spans(
    automaton: ahocorasick.Automaton, segments: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the word spans matched by the automaton, merging overlaps within each segment."""
    rows, starts, ends = [], [], []
    for row, (text, position) in enumerate(
        zip(as_list(segments["text"]), as_list(segments["position"]))
    ):
        text = _pad_words(text).decode("latin-1")
        for last_char_index, length in automaton.iter(text):
            end = position + text.count(" ", 0, last_char_index)
            if rows and rows[-1] == row and end - length <= ends[-1]:
                starts[-1], ends[-1] = min(starts[-1], end - length), end
            else:
                rows.append(row)
                starts.append(end - length)
                ends.append(end)
    docs = segments["doc"].take(pa.array(rows, pa.int64()))
    return pa.record_batch(
        {
            "doc": docs,
            "start": pa.array(starts, pa.int32()),
            "end": pa.array(ends, pa.int32()),
        }
    )


def _pad_words(text: bytes) -> bytes:
    """Normalize whitespace and pad both ends with a space so that matches align with word boundaries."""
    return b" %b " % b" ".join(text.split())
