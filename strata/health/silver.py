"""Conformed beneficiaries and claims. Each raw row produces exactly one conformed row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from strata.functions.codes import is_code
from strata.functions.dates import age_in_years, iso_date
from strata.operators.joins import lookup_join

INPATIENT, OUTPATIENT = "Inpatient", "Outpatient"

_CONDITIONS = (
    "diabetes",
    "heart_failure",
    "kidney_disease",
    "cancer",
    "ischemic_heart",
    "stroke",
)
_CONDITION_PRESENT = 1


def conform_beneficiaries(raw_beneficiaries: DataFrame, as_of: date) -> DataFrame:
    """Parse dates, compute the age on ``as_of``, and convert the 1/2 condition codes to booleans."""
    return raw_beneficiaries.select(
        "bene_id",
        iso_date("dob").alias("dob"),
        iso_date("dod").alias("dod"),
        iso_date("dod").isNotNull().alias("is_deceased"),
        age_in_years(iso_date("dob"), as_of).alias("age"),
        col("gender").alias("gender_code"),
        col("race").alias("race_code"),
        "state_code",
        "county_code",
        *(
            is_code(f"chronic_{name}", _CONDITION_PRESENT).alias(f"has_{name}")
            for name in _CONDITIONS
        ),
        "ip_annual_reimbursement",
        "op_annual_reimbursement",
    )


def union_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Union inpatient and outpatient claims into a common schema. Supports batch and streaming DataFrames."""
    length_of_stay = datediff(iso_date("discharge_dt"), iso_date("admission_dt"))
    conformed_inpatient = _conform_claims(inpatient, INPATIENT, length_of_stay)
    return conformed_inpatient.unionByName(
        _conform_claims(outpatient, OUTPATIENT, lit(None).cast("int"))
    )


def deduplicate_provider_labels(labels: DataFrame) -> DataFrame:
    """Return one fraud label (``verdict``) per provider. Conflicts resolve to the maximum, so Yes overrides No."""
    valid_labels = labels.filter(col("provider_id").isNotNull())
    return valid_labels.groupBy("provider_id").agg(
        F.max("potential_fraud").alias("verdict")
    )


def label_claims(claims: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Join the provider's fraud label onto each claim."""
    fraud_flags = fraud_labels.withColumnRenamed(
        "verdict", "provider_potential_fraud_flag"
    )
    return lookup_join(claims, fraud_flags, ["provider_id"], spread_by=["claim_id"])


def _conform_claims(
    raw_claims: DataFrame, claim_type: str, length_of_stay: Column
) -> DataFrame:
    return raw_claims.select(
        "claim_id",
        "bene_id",
        "provider_id",
        lit(claim_type).alias("claim_type"),
        iso_date("claim_start_dt").alias("claim_start_dt"),
        iso_date("claim_end_dt").alias("claim_end_dt"),
        col("insc_claim_amt_reimbursed").alias("claim_amount_reimbursed"),
        "deductible_amt_paid",
        col("attending_physician").alias("attending_physician_id"),
        col("diagnosis_code_1").alias("primary_diagnosis_code"),
        length_of_stay.alias("length_of_stay_days"),
    )
