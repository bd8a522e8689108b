"""Auto claim cleaning and fraud rate aggregations. Every rate is reported with its claim count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strata.functions.aggregates import percent_of_rows, rounded_mean, row_count
from strata.functions.numbers import percent_label
from strata.operators.conform import sentinel_to_null
from strata.operators.profile import count_sentinels

UNKNOWN = "?"
CLEANED_COLUMNS = ("collision_type", "property_damage", "police_report_available")
MIN_RELIABLE_CLAIMS = 20


def clean_claims(raw_claims: DataFrame) -> DataFrame:
    """Replace ``?`` with null in the incident detail columns and drop the empty trailing column."""
    return sentinel_to_null(raw_claims, UNKNOWN, CLEANED_COLUMNS).drop("_c39")


def find_placeholders(raw_claims: DataFrame) -> DataFrame:
    """List the string columns containing the ``?`` sentinel and flag those handled by ``clean_claims``."""
    return count_sentinels(raw_claims, UNKNOWN).withColumn(
        "is_cleaned", col("column_name").isin(*CLEANED_COLUMNS)
    )


def summarize_by_severity(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, cost and fraud rate by incident severity."""
    summary = claims.groupBy("incident_severity").agg(
        row_count().alias("claim_count"),
        _mean_claim(),
        F.sum("total_claim_amount").alias("total_claim_amount"),
        _fraud_rate(),
    )
    return summary.withColumn("fraud_rate_label", percent_label("pct_fraud_reported"))


def summarize_fraud_by(claims: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate claim count, fraud rate and average claim amount by ``group_cols``."""
    return claims.groupBy(*group_cols).agg(
        row_count().alias("claim_count"), _fraud_rate(), _mean_claim()
    )


def summarize_fraud_by_state_occupation(claims: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by state and occupation. Small groups are kept but flagged as unreliable."""
    summary = summarize_fraud_by(claims, "policy_state", "insured_occupation")
    return summary.withColumn("is_reliable", col("claim_count") >= MIN_RELIABLE_CLAIMS)


def _fraud_rate() -> Column:
    return percent_of_rows(col("fraud_reported") == "Y").alias("pct_fraud_reported")


def _mean_claim() -> Column:
    return rounded_mean("total_claim_amount", 2).alias("avg_claim_amount")
