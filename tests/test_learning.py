"""Tests for the classifier and its evaluation metrics."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from strata.learning.classification import DEFAULT_SCORE, Classifier
from strata.learning.evaluation import precision_recall_curve, ranking_metrics
from tests.support import assert_rows_equal

CELLS_SCHEMA = "size string, region int, years bigint, claims bigint"


@pytest.mark.parametrize(
    "labels", [[], [None], [1, 1, None]], ids=["no rows", "no labels", "one class"]
)
def test_returns_default_score_with_fewer_than_two_classes(table, labels):
    add_score = Classifier({"x": col("x")}).fit(
        table([(1.0, label) for label in labels], "x double, label int")
    )
    assert_rows_equal(add_score(table([[2.0]], "x double")), [(2.0, DEFAULT_SCORE)])


def test_missing_and_unseen_values_are_scored(table):
    training_rows = [(float(n % 3), "ab"[n % 2], n % 2) for n in range(40)]
    add_score = Classifier({"x": col("x")}, ["kind"]).fit(
        table(training_rows, "x double, kind string, label int")
    )
    cases = [
        (1.0, "a"),
        (1.0, "new"),
        (1.0, "b"),
        (None, None),
        (float("nan"), "a"),
        (float("inf"), "b"),
    ]
    scores = [
        row.score for row in add_score(table(cases, "x double, kind string")).collect()
    ]
    assert scores[0] < scores[1] < scores[2]
    assert all(0 < score < 1 for score in scores)


def test_scoring_works_in_session_with_observed_metrics(spark):
    df = spark.range(20).withColumn("label", col("id") % 2)
    df.observe(Observation(), count("id")).collect()
    assert len(Classifier({"x": col("id")}).fit(df)(df).collect()) == 20


def test_cross_fitted_score_does_not_leak_own_label(table):
    def score_first_row(label):
        other_rows = [(n, n % 7 / 2, int(n % 7 > n % 5)) for n in range(1, 60)]
        df = table([(0, 3.0, label), *other_rows], "id int, x double, label int")
        return (
            Classifier({"x": col("x")})
            .cross_fitted_scores(df, "id", 2)
            .filter("id = 0")
            .first()
            .score
        )

    assert score_first_row(0) == pytest.approx(score_first_row(1))


def test_ranking_metrics_match_reference_implementation(table):
    choice = random.Random(5).choice
    rows = [(choice(range(10)) / 10, choice([0, 0, 1])) for _ in range(200)]
    positives, negatives = (
        [score for score, label in rows if label == target_label]
        for target_label in (1, 0)
    )

    def precision_at(threshold):
        return sum(score >= threshold for score in positives) / sum(
            score >= threshold for score, _ in rows
        )

    recall = sum(score >= 0.5 for score in positives) / len(positives)
    average_precision = sum(map(precision_at, positives)) / len(positives)
    pairwise_wins = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    metrics_df = ranking_metrics(
        table([*rows, (0.9, None)], "score double, label int"), 0.5
    )
    assert_rows_equal(
        metrics_df,
        [
            (
                200,
                len(positives),
                0.5,
                precision_at(0.5),
                recall,
                average_precision,
                sum(pairwise_wins) / len(pairwise_wins),
            )
        ],
    )


def test_recall_is_null_without_positives(table):
    curve_df = precision_recall_curve(
        table([(2, 0), (2, 0), (1, 0)], "score int, label int")
    )
    assert_rows_equal(curve_df, [(2, 2, 0, 0.0, None), (1, 3, 0, 0.0, None)])
