"""Provider-level features and metrics derived from claims and beneficiaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from strata.functions.aggregates import (
    approximate_median,
    distinct_estimate,
    distinct_sketch,
    fraction_true,
    row_count,
    sum_or_zero,
)
from strata.health.silver import INPATIENT
from strata.operators.joins import lookup_join
from strata.operators.rollups import Grain, explode_by_grain

AMOUNT = "claim_amount_reimbursed"


def risk_features(
    claims: DataFrame, beneficiaries: DataFrame, fraud_labels: DataFrame
) -> DataFrame:
    """Build the fraud model's features and label for each provider. Patient metrics are weighted by claim count.

    Claims are pre-aggregated by provider and patient. This mitigates skew from high-volume providers,
    shrinks the join input, and replaces a distinct count of patients with a plain count.
    """
    provider_patient_totals = claims.groupBy("provider_id", "bene_id").agg(
        row_count().alias("rows"),
        count("claim_id").alias("claims"),
        count_if(col("claim_type") == INPATIENT).alias("stays"),
        count(AMOUNT).alias("amounts"),
        F.sum(AMOUNT).alias("paid"),
        F.max(AMOUNT).alias("largest"),
    )

    def claim_weighted_mean(column_name: str) -> Column:
        value = col(column_name).cast("int")
        return F.sum(value * col("rows")) / F.sum(when(value.isNotNull(), col("rows")))

    enriched_totals = lookup_join(
        provider_patient_totals,
        _deduplicate_patients(beneficiaries),
        ["bene_id"],
        key_source=claims,
    )
    features = enriched_totals.groupBy("provider_id").agg(
        F.sum("claims").alias("total_claims"),
        count("bene_id").alias("distinct_beneficiaries"),
        F.sum("paid").alias("total_reimbursed_amt"),
        try_divide(F.sum("paid"), F.sum("amounts")).alias("avg_claim_amount"),
        F.max("largest").alias("max_claim_amount"),
        (F.sum("stays") / F.sum("rows")).alias("pct_inpatient_claims"),
        claim_weighted_mean("has_diabetes").alias("pct_patients_diabetes"),
        claim_weighted_mean("has_heart_failure").alias("pct_patients_heart_failure"),
        claim_weighted_mean("age").alias("avg_patient_age"),
    )
    return features.join(
        fraud_labels.withColumnRenamed("verdict", "potential_fraud_label"),
        "provider_id",
        "left",
    )


def patient_mix(claims: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Compute condition prevalence among each provider's distinct patients."""
    claim_keys = claims.select("provider_id", "bene_id").filter(
        "provider_id IS NOT NULL AND bene_id IS NOT NULL"
    )
    provider_patients = lookup_join(
        claim_keys.distinct(),
        _deduplicate_patients(beneficiaries).drop("age"),
        ["bene_id"],
        key_source=claim_keys,
    )
    return provider_patients.groupBy("provider_id").agg(
        row_count().alias("patient_count"),
        count("has_diabetes").alias("known_patients"),
        fraction_true("has_diabetes").alias("share_diabetes"),
        fraction_true("has_heart_failure").alias("share_heart_failure"),
    )


def estimate_distinct_patients(claims: DataFrame) -> DataFrame:
    """Estimate distinct patient counts per provider, per claim type and overall.

    Claims are scanned once to build a sketch per provider and claim type; the sketches are then merged for each grain.
    """
    sketches = claims.groupBy("provider_id", "claim_type").agg(
        row_count().alias("rows"), distinct_sketch("bene_id").alias("patients")
    )
    grains = [
        Grain("provider", "provider_id"),
        Grain("claim_type", "claim_type"),
        Grain("all"),
    ]
    grouped_sketches = explode_by_grain(sketches, grains).groupBy("grain", "member")

    def get_grain_member(grain: str) -> Column:
        return when(col("grain") == grain, col("member"))

    return grouped_sketches.agg(
        get_grain_member("provider").alias("provider_id"),
        get_grain_member("claim_type").alias("claim_type"),
        sum_or_zero("rows").alias("claim_rows"),
        distinct_estimate("patients").alias("approx_patients"),
    ).drop("member")


def amount_medians(claims: DataFrame) -> DataFrame:
    """Compute the mean and approximate median claim amount by provider and claim type."""
    grouped_claims = claims.filter(col(AMOUNT).isNotNull()).groupBy(
        "provider_id", "claim_type"
    )
    return grouped_claims.agg(
        row_count().alias("amount_count"),
        avg(AMOUNT).alias("avg_amount"),
        approximate_median(AMOUNT).alias("median_amount"),
    )


def _deduplicate_patients(beneficiaries: DataFrame) -> DataFrame:
    """Return one row of condition flags and age per patient, merging duplicates to prevent join fan-out."""
    grouped_patients = beneficiaries.filter(col("bene_id").isNotNull()).groupBy(
        "bene_id"
    )
    return grouped_patients.agg(
        *(
            F.max(name).alias(name)
            for name in ("has_diabetes", "has_heart_failure", "age")
        )
    )
