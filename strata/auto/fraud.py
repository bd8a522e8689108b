"""Fraud scoring for recent auto claims, using a model trained on reported fraud in earlier claims."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strata.auto import tables
from strata.functions.codes import decode
from strata.functions.numbers import signed_log
from strata.learning.classification import Classifier
from strata.learning.evaluation import ranking_metrics
from strata.storage.warehouse import Warehouse

_HEAVY_TAILED = ("total_claim_amount", "months_as_customer")
_COUNTS = ("number_of_vehicles_involved", "bodily_injuries", "witnesses")
_CATEGORIES = (
    "incident_severity",
    "incident_type",
    "collision_type",
    "authorities_contacted",
    "property_damage",
    "police_report_available",
    "insured_hobbies",
)


def score_claims(claims: DataFrame, score_from: date) -> DataFrame:
    """Return ``label`` and ``score`` for claims with an incident date on or after ``score_from``.

    The model is trained only on incidents before that date, as it would be in production.
    """
    numeric_features = {
        **{name: signed_log(name) for name in _HEAVY_TAILED},
        **{name: col(name) for name in _COUNTS},
    }
    labelled = claims.withColumn("label", decode("fraud_reported", {"Y": 1, "N": 0}))
    is_train = col("incident_date") < score_from
    add_score = Classifier(numeric_features, _CATEGORIES).fit(labelled.filter(is_train))
    scored = add_score(labelled.filter(~is_train))
    return scored.select(
        "policy_number", "incident_date", "total_claim_amount", "label", "score"
    )


def refresh_fraud_scores(
    warehouse: Warehouse, claims: DataFrame, score_from: date, threshold: float = 0.5
) -> DataFrame:
    """Overwrite the fraud score and model metrics tables, and return the metrics."""
    scores = warehouse.replace(tables.FRAUD_SCORES, score_claims(claims, score_from))
    return warehouse.replace(
        tables.FRAUD_MODEL_METRICS, ranking_metrics(scores, threshold)
    )
