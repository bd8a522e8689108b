"""Tests for the auto claims queries and daily job."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from strata.auto import expected_sql as expected
from strata.auto import fraud, job, queries, reports
from strata.sources.datasets import read_dataset, stream_dataset
from strata.telematics.expected_sql import EVENT_SUMMARY
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_raw_rows,
    parametrize_with_sql,
    write_csv,
)


@parametrize_with_sql(
    (queries.silver_claims, expected.SILVER_CLAIMS),
    (queries.silver_table_replace, expected.SILVER_CLAIM_COLUMNS),
    (queries.sentinel_scan, expected.SENTINEL_SCAN),
    (queries.column_profile, expected.COLUMN_PROFILE),
    (queries.claims_by_severity, expected.CLAIMS_BY_SEVERITY),
    (queries.fraud_by_state_occupation, expected.FRAUD_BY_STATE_OCCUPATION),
    (queries.fraud_by_state, expected.FRAUD_BY_STATE),
    (queries.claims_vehicle_enriched, expected.CLAIMS_VEHICLE_ENRICHED),
    (queries.claims_with_known_vehicle, expected.CLAIMS_WITH_KNOWN_VEHICLE),
    (queries.vehicle_match_coverage, expected.VEHICLE_MATCH_COVERAGE),
    (queries.claim_cost_by_vehicle_class, expected.CLAIM_COST_BY_VEHICLE_CLASS),
    (queries.vehicle_models_unclassified, expected.VEHICLE_MODELS_UNCLASSIFIED),
)
def test_query_matches_expected_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_enrichment_matches_sql_with_broadcast_disabled(spark, data_dir, no_broadcast):
    assert_matches_sql(
        queries.claims_vehicle_enriched(spark, data_dir),
        data_dir,
        expected.CLAIMS_VEHICLE_ENRICHED,
    )


def test_fraud_model_holdout_auc_exceeds_threshold(spark, sample_data):
    assert (
        queries.fraud_model_quality(spark, str(sample_data / "sf0.1"))
        .first()
        .area_under_roc
        > 0.75
    )


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir):
    claims_df = read_dataset(spark, data_dir, "auto_claims")
    is_holdout = col("incident_date") >= queries.LATEST_QUARTER
    relabelled_df = claims_df.withColumn(
        "fraud_reported", when(is_holdout, "Y").otherwise(col("fraud_reported"))
    )
    scores, relabelled_scores = (
        sorted(
            row.score
            for row in fraud.score_claims(df, queries.LATEST_QUARTER).collect()
        )
        for df in (claims_df, relabelled_df)
    )
    assert len(scores) == claims_df.filter(is_holdout).count()
    assert scores == pytest.approx(relabelled_scores)


def test_job_reconciles_row_counts_and_is_idempotent(
    spark, warehouse, restarted, landing, data_dir
):
    claims = read_raw_rows(data_dir, "auto_claims")
    messages = read_raw_rows(data_dir, "telematics_messages")
    write_csv(landing / "auto_claims" / "claims.csv", claims)
    sources = stream_dataset(spark, data_dir, "telematics_messages"), read_dataset(
        spark, data_dir, "vehicle_reference"
    )
    job.run_job(warehouse, str(landing), *sources)
    totals = job.reconcile(warehouse).collect()
    job.run_job(restarted, str(landing), *sources)
    job.run_job(restarted, str(landing), None, sources[1])

    assert_rows_equal(job.reconcile(restarted), totals)
    assert {row.rows_covered for row in totals if "enriched" not in row.table_name} == {
        len(claims),
        len(messages),
    }
    charts = reports.dashboard(restarted)
    assert_matches_sql(charts["Driving events"], data_dir, EVENT_SUMMARY)
    assert_matches_sql(
        charts["Claims by vehicle class"],
        data_dir,
        expected.CLAIM_COST_BY_VEHICLE_CLASS,
    )
