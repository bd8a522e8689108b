"""Quality filtering: fixed thresholds on text statistics, then an isolation forest for documents that pass."""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, floor, lit, struct, xxhash64

from strata.llm.batches import TextSegments, map_chunks, flatten_bytes, run_starts
from strata.llm.documents import or_empty, pack_rows, unpack_rows
from strata.llm.isolation_forest import IsolationForest
from strata.plans.reuse import scratch_tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Number of score bins used for calibration, which bounds the histogram collected to the driver.
SCORE_STEPS = 1000

# Standard deviation of the training noise, so that a small value of a usually zero feature is not anomalous.
_RESOLUTION = 0.01

# The byte values counted by each statistic. In UTF-8, every code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
STATISTICS = ("n_words", *_BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

# All features are ratios, so that length alone never makes a document anomalous.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_punctuation", "n_words"),
    ("n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
)

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text (all 0 for null) and the ``base_failed`` flag.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text. A text
    fails the base rules if it has fewer than ``MIN_WORDS`` words or over ``MAX_REPEATED_PERCENT`` repeated words.

    Rows are processed independently, regardless of id or duplicates. Other columns are preserved
    unless an output column has the same name, and empty input returns no rows.
    """
    counts = map_chunks(
        lambda: _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        or_empty(),
    )
    result_cols = {name: col("counts")[name] for name in STATISTICS}
    failed = _fails_base_rules(result_cols["n_words"], result_cols["n_repeat_words"])
    return unpack_rows(
        pack_rows(docs, counts.alias("counts")), {**result_cols, "base_failed": failed}
    )


def fit_quality_model(
    doc_stats: DataFrame, labels: DataFrame, max_fit_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit a model on ``add_text_statistics`` output and ``labels`` with ``doc_id`` and ``quality`` (1 good, 0 bad).

    Only rows that pass the base rules are used. The forest is trained on at most ``max_fit_rows``
    good rows, sampled by a seeded hash. The threshold minimizes misclassifications across
    all labelled rows. Null labels are ignored, and a document with both labels counts as bad.
    The model rejects nothing unless both classes are present.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    passed = doc_stats.filter(~col("base_failed")).select("doc_id", *STATISTICS)
    with scratch_tables(doc_stats.sparkSession, "quality") as store:
        labelled = store(passed.join(doc_labels, "doc_id"))
        train_rows = (
            labelled.filter("is_good")
            .orderBy(xxhash64(lit(seed), "doc_id"), *STATISTICS)
            .limit(max_fit_rows)
        )
        features = _build_feature_matrix(
            train_rows.select(struct(*STATISTICS)).toArrow()[0].combine_chunks()
        )
        forest = IsolationForest(
            features
            + np.random.default_rng(seed).normal(0, _RESOLUTION, features.shape),
            seed=seed,
        )
        scored = labelled.select(
            "is_good", floor(_compute_anomaly_score(forest) * SCORE_STEPS).alias("step")
        )
        histogram = (
            scored.groupBy("step")
            .agg(count_if("is_good"), count_if(~col("is_good")))
            .collect()
        )
    return QualityModel(forest, _find_best_threshold(histogram))


def add_quality_predictions(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept`` to ``add_text_statistics`` output. Identical texts get the same prediction."""
    scored = doc_stats.withColumn("anomaly_score", _compute_anomaly_score(model.forest))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") < model.threshold)
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that pass both the base rules and the model, unchanged and without a shuffle."""

    def passes_quality_checks(texts: pa.Array) -> pa.Array:
        counts = _compute_text_statistics(texts)
        failed = _fails_base_rules(
            *(counts.field(name).to_numpy() for name in ("n_words", "n_repeat_words"))
        )
        return pa.array(
            ~failed
            & (model.forest.scores(_build_feature_matrix(counts)) < model.threshold)
        )

    return docs.filter(map_chunks(lambda: passes_quality_checks, "boolean", or_empty()))


def _fails_base_rules(n_words: Counts, n_repeat_words: Counts) -> Counts:
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )


def _build_feature_matrix(counts: pa.StructArray) -> np.ndarray:
    stats = {name: counts.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator in _RATIOS
        ]
    )


def _compute_anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(counts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_build_feature_matrix(counts)))

    return arrow_udf(score_batch, "double")(struct(*STATISTICS))


def _find_best_threshold(histogram: list[tuple[int, int, int]]) -> float:
    """Return the median of the thresholds with the fewest errors, given good and bad row counts per score bin."""
    good_counts, bad_counts = np.zeros((2, SCORE_STEPS + 2))
    for score_bin, n_good, n_bad in histogram:
        good_counts[score_bin], bad_counts[score_bin] = n_good, n_bad
    if not (good_counts.any() and bad_counts.any()):
        return np.inf
    errors = np.cumsum(good_counts[::-1])[::-1] + np.cumsum(bad_counts) - bad_counts
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / SCORE_STEPS)


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    data, offsets = flatten_bytes(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _BYTE_CLASSES.values()
    ]

    line_keys = np.sort(lines.owners() << 32 | lines.ids)
    distinct_lines = np.bincount(
        line_keys[run_starts(line_keys)] >> 32, minlength=len(texts)
    )
    counts = [
        words.counts(),
        *class_counts,
        lines.counts(),
        lines.counts() - distinct_lines,
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(counts, STATISTICS)


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    """Count each text's words in repeated trigrams, extending n-grams a word at a time and pruning unique ones."""
    starts = np.arange(len(words.ids))
    ngram_ids = words.owners()
    remaining_words = words.offsets[ngram_ids + 1] - starts
    for length in range(3):
        in_bounds = remaining_words[starts] > length
        starts, ngram_keys = (
            starts[in_bounds],
            ngram_ids[in_bounds] << 32 | words.ids[starts[in_bounds] + length],
        )
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return words.totals(is_covered)
