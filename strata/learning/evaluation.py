"""Ranking metrics for imbalanced binary classification. Every distinct score is a threshold, with no binning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide

from strata.functions.aggregates import row_count, sum_or_zero, sum_where
from strata.operators.ranking import add_running_totals


def precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Return counts, precision and recall for the rows with a ``score`` at or above each ``threshold``.

    ``label`` is 1, 0 or null. Rows with a null label are excluded.
    """
    return _cumulative_counts_by_threshold(scored_df).select(
        "threshold",
        col("running_rows").alias("flagged"),
        col("running_positives").alias("true_positives"),
        (col("running_positives") / col("running_rows")).alias("precision_at"),
        try_divide("running_positives", "total_positives").alias("recall_at"),
    )


def ranking_metrics(scored_df: DataFrame, cutoff: float) -> DataFrame:
    """Return one row with precision and recall for ``score >= cutoff``, and the areas under the PR and ROC curves.

    ``area_under_pr`` is the average precision. A metric is null if it is undefined because there are
    no positives, negatives or flagged rows.
    """
    positives = col("positives")
    negatives = col("rows") - col("positives")
    is_flagged = col("threshold") >= cutoff
    true_positives = sum_where(is_flagged, positives)
    precision = col("running_positives") / col("running_rows")
    positives_ranked_higher = col("running_positives") - positives / 2
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return _cumulative_counts_by_threshold(scored_df).agg(
        sum_or_zero("rows").alias("labelled_rows"),
        sum_or_zero(positives).alias("positive_rows"),
        lit(cutoff).alias("cutoff"),
        try_divide(true_positives, sum_where(is_flagged, "rows")).alias("precision"),
        try_divide(true_positives, F.sum(positives)).alias("recall"),
        try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "area_under_pr"
        ),
        try_divide(F.sum(negatives * positives_ranked_higher), total_pairs).alias(
            "area_under_roc"
        ),
    )


def _cumulative_counts_by_threshold(scored_df: DataFrame) -> DataFrame:
    labelled_df = scored_df.filter(col("label").isNotNull())
    counts_df = labelled_df.groupBy(col("score").alias("threshold")).agg(
        row_count().alias("rows"), count_if(col("label") == 1).alias("positives")
    )
    return add_running_totals(counts_df, desc("threshold"), ["rows", "positives"])
