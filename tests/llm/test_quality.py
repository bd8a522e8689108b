"""Tests for quality rule statistics against brute force, and for the isolation forest on held-out labels."""

from __future__ import annotations

import math

import numpy as np

from strata.llm import quality, queries
from strata.llm.isolation_forest import IsolationForest
from strata.sources.datasets import read_dataset
from tests.llm import brute_force
from tests.llm.corpus import numbered, edge_case_rows, generate_text
from tests.support import assert_rows_equal

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sample_statistics_match_brute_force(spark, corpus_dir, sample_rows):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    assert_rows_equal(
        verdicts_df.select(BASE_COLUMNS),
        [
            (doc_id, *brute_force.rule_statistics(text))
            for doc_id, text, _ in sample_rows
        ],
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_edge_case_statistics_match_brute_force(documents):
    edge_case_texts = [
        "a a a",
        "a a a a",
        "a b",
        "c a b c",
        "x\nx\n\n \n \nx \nx\r\nx",
        "<#é|>",
        generate_text(0, 49),
        generate_text(0, 50),
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = edge_case_rows() + numbered(
        [
            *edge_case_texts,
            half_repeated,
            *(generate_text(seed, 80, vocabulary=5) for seed in range(20)),
        ]
    )
    stats_df = quality.add_text_statistics(documents(rows).coalesce(1))
    assert_rows_equal(
        stats_df.select(BASE_COLUMNS),
        [(doc_id, *brute_force.rule_statistics(text)) for doc_id, text, _ in rows],
    )


def test_model_predicts_held_out_labels(spark, sample_data):
    input_dir = str(sample_data / "sf0.1")
    stats_df = quality.add_text_statistics(queries.read_documents(spark, input_dir))
    labels_df = read_dataset(spark, input_dir, "labels")
    model = quality.fit_quality_model(stats_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = quality.add_quality_predictions(stats_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates_df = (
        held_out_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05, keep_rates


def test_falls_back_to_base_rules_without_both_label_classes(odd_docs, table):
    expected = [
        (doc_id, "kept")
        for doc_id, text, _ in edge_case_rows()
        if not brute_force.rule_statistics(text)[-1]
    ]
    for labels in ([], [(6, 1), (7, None), (None, 0)], [(6, 0), (6, 1)]):
        model = quality.fit_quality_model(
            quality.add_text_statistics(odd_docs), table(labels, LABELS_SCHEMA)
        )
        filtered_df = quality.drop_low_quality(odd_docs, model)
        assert model.threshold == math.inf and filtered_df.dtypes == odd_docs.dtypes
        assert_rows_equal(filtered_df.select("doc_id", "kept"), expected)


def test_anomaly_score_increases_with_distance_from_mean():
    forest = IsolationForest(np.random.default_rng(0).normal(size=(1000, 2)))
    scores = forest.scores(np.array([[0, 0], [2, 2], [5, 5], [50, 50]], float))
    assert scores[0] < 0.5 and (np.diff(scores) > 0).all() and scores[-1] < 1
