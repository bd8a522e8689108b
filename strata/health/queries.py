"""Ad hoc health queries over a directory of raw Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.functions.dates import REPORTING_DATE
from strata.health import fraud, gold, job, providers, reports, silver, tables
from strata.health.states import state_lookup
from strata.sources.datasets import read_dataset, stream_dataset
from strata.storage.warehouse import Warehouse, store_result


def silver_beneficiaries(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return beneficiaries with parsed dates, age, a deceased flag and boolean condition flags."""
    return store_result(
        tables.SILVER_BENEFICIARY, _read_beneficiaries(spark, data_dir, as_of)
    )


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union inpatient and outpatient claims, adding length of stay and the provider's fraud label."""
    return store_result(
        tables.SILVER_CLAIMS,
        silver.label_claims(
            _read_claims(spark, data_dir), _read_fraud_labels(spark, data_dir)
        ),
    )


def provider_risk_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the feature table for fraud modelling, with one row per provider."""
    return store_result(tables.PROVIDER_FEATURES, _features(spark, data_dir, as_of))


def provider_patient_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute condition prevalence by provider, counting each patient once rather than once per claim."""
    return providers.patient_mix(
        _read_claims(spark, data_dir), _read_beneficiaries(spark, data_dir)
    )


def provider_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim volume, distinct patients, cost and length of stay by provider and claim type."""
    return store_result(
        tables.PROVIDER_UTILIZATION, gold.utilization(_read_claims(spark, data_dir))
    )


def chronic_prevalence_by_state(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the prevalence of four chronic conditions and the mean age by state."""
    warehouse = Warehouse.scratch(spark, "health")
    states = warehouse.replace(tables.STATE_LOOKUP, state_lookup(spark))
    prevalence = gold.chronic_prevalence(
        _read_beneficiaries(spark, data_dir, as_of), states
    )
    return warehouse.replace(tables.CHRONIC_PREVALENCE, prevalence)


def claims_cost_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim volume and cost by month and claim type."""
    return store_result(
        tables.COST_TRENDS, gold.cost_trends(_read_claims(spark, data_dir))
    )


def claims_cost_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly costs incrementally from both claim streams. Late-arriving claims update their claim month."""
    inpatient = stream_dataset(spark, data_dir, "inpatient_claims")
    outpatient = stream_dataset(spark, data_dir, "outpatient_claims")
    return job.update_cost_trends(
        Warehouse.scratch(spark, "health"), inpatient, outpatient
    )


def provider_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize providers, claims and cost by fraud label."""
    return store_result(
        tables.FRAUD_SUMMARY,
        gold.fraud_summary(
            _read_claims(spark, data_dir), _read_fraud_labels(spark, data_dir)
        ),
    )


def claim_type_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, cost, the mean of provider averages and the months covered by claim type."""
    claims = _read_claims(spark, data_dir)
    return reports.claim_type_overview(
        gold.utilization(claims), gold.cost_trends(claims)
    )


def repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate claims and the amount by which they inflate the cost totals."""
    return reports.find_duplicate_claims(_read_claims(spark, data_dir))


def top_states_by_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 states with the highest diabetes prevalence."""
    return reports.top_states(_compute_prevalence(spark, data_dir), "diabetes")


def top_state_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four condition rates, one per row, for the 15 states with the highest combined prevalence."""
    return reports.top_state_conditions(_compute_prevalence(spark, data_dir))


def provider_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per provider, per claim type and overall."""
    return providers.estimate_distinct_patients(_read_claims(spark, data_dir))


def claim_amount_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median claim amount and the outlier-sensitive mean by provider and claim type."""
    return providers.amount_medians(_read_claims(spark, data_dir))


def provider_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold fraud score for each provider."""
    return _build_fraud_warehouse(spark, data_dir).read(tables.FRAUD_SCORES)


def provider_fraud_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud model's precision, recall, ROC AUC and PR AUC on held-out providers."""
    return _build_fraud_warehouse(spark, data_dir).read(tables.FRAUD_MODEL_METRICS)


def provider_ranking_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve for providers ranked by total reimbursement."""
    return fraud.reimbursement_baseline(
        _read_claims(spark, data_dir), _read_fraud_labels(spark, data_dir)
    )


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    inpatient = read_dataset(spark, data_dir, "inpatient_claims")
    return silver.union_claims(
        inpatient, read_dataset(spark, data_dir, "outpatient_claims")
    )


def _read_beneficiaries(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    return silver.conform_beneficiaries(
        read_dataset(spark, data_dir, "beneficiaries"), as_of
    )


def _read_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.deduplicate_provider_labels(
        read_dataset(spark, data_dir, "provider_labels")
    )


def _compute_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.chronic_prevalence(
        _read_beneficiaries(spark, data_dir), state_lookup(spark)
    )


def _features(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    beneficiaries = _read_beneficiaries(spark, data_dir, as_of)
    return providers.risk_features(
        _read_claims(spark, data_dir),
        beneficiaries,
        _read_fraud_labels(spark, data_dir),
    )


def _build_fraud_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "health")
    warehouse.replace(tables.PROVIDER_FEATURES, _features(spark, data_dir))
    fraud.refresh_fraud_scores(warehouse)
    return warehouse
