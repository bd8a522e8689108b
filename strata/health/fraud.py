"""Provider fraud risk ranking: model scoring and a reimbursement baseline to compare it against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from strata.functions.aggregates import sum_or_zero
from strata.functions.codes import decode
from strata.functions.numbers import round_half_away, signed_log
from strata.health import tables
from strata.health.providers import AMOUNT
from strata.learning.classification import Classifier
from strata.learning.evaluation import precision_recall_curve, ranking_metrics
from strata.storage.warehouse import Warehouse

_VOLUMES = ("total_claims", "distinct_beneficiaries")
_AMOUNTS = ("total_reimbursed_amt", "avg_claim_amount", "max_claim_amount")
_FRACTIONS = (
    "pct_inpatient_claims",
    "pct_patients_diabetes",
    "pct_patients_heart_failure",
)
_TYPICAL_AGE = 75


def score_providers(features: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return the ``label`` and ``score`` of each provider in the stored feature table.

    Scores are out-of-fold predictions, so they can also be used to evaluate the model without leakage.
    """
    numeric_features = {
        **{name: signed_log(name) for name in (*_VOLUMES, *_AMOUNTS)},
        **{name: col(name) for name in _FRACTIONS},
        "age": col("avg_patient_age") - _TYPICAL_AGE,
    }
    providers = features.filter(col("provider_id").isNotNull()).withColumn(
        "label", _encode_label("potential_fraud_label")
    )
    scores = Classifier(numeric_features, penalty=0.001).cross_fitted_scores(
        providers, "provider_id", num_folds
    )
    return scores.select("provider_id", "label", "score")


def refresh_fraud_scores(warehouse: Warehouse, threshold: float = 0.5) -> DataFrame:
    """Rebuild the score and model metrics tables from the stored feature table, and return the metrics."""
    scores = warehouse.replace(
        tables.FRAUD_SCORES, score_providers(warehouse.read(tables.PROVIDER_FEATURES))
    )
    return warehouse.replace(
        tables.FRAUD_MODEL_METRICS, ranking_metrics(scores, threshold)
    )


def reimbursement_baseline(claims: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Compute the precision-recall curve of a baseline that ranks providers by total reimbursement."""
    total_reimbursed = round_half_away(sum_or_zero(AMOUNT), 0).cast("bigint")
    providers = (
        claims.groupBy("provider_id")
        .agg(total_reimbursed.alias("score"))
        .join(fraud_labels, "provider_id")
    )
    return precision_recall_curve(
        providers.withColumn("label", _encode_label("verdict"))
    )


def _encode_label(label_col: str) -> Column:
    return decode(label_col, {"Yes": 1, "No": 0})
