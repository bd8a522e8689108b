"""Tests for the health queries and daily job."""

from __future__ import annotations

from datetime import date

from strata.functions.expected_sql import empty_as_null_ctes
from strata.health import expected_sql as expected
from strata.health import job, providers, queries, reports, tables
from strata.sources.datasets import read_dataset
from tests.support import (
    ParquetStreamSource,
    assert_matches_sql,
    assert_rows_equal,
    delete_last_checkpoint_commit,
    read_raw_rows,
    run_duckdb_query,
    parametrize_with_sql,
    write_csv,
)


@parametrize_with_sql(
    (queries.silver_beneficiaries, expected.SILVER_BENEFICIARIES),
    (queries.silver_claims, expected.SILVER_CLAIMS),
    (queries.provider_risk_features, expected.PROVIDER_RISK_FEATURES),
    (queries.provider_patient_mix, expected.PROVIDER_PATIENT_MIX),
    (queries.provider_utilization, expected.PROVIDER_UTILIZATION),
    (queries.chronic_prevalence_by_state, expected.CHRONIC_PREVALENCE_BY_STATE),
    (queries.claims_cost_trends, expected.CLAIMS_COST_TRENDS),
    (queries.claims_cost_trends_stream, expected.CLAIMS_COST_TRENDS),
    (queries.provider_fraud_summary, expected.PROVIDER_FRAUD_SUMMARY),
    (queries.claim_type_overview, expected.CLAIM_TYPE_OVERVIEW),
    (queries.repeated_claims, expected.REPEATED_CLAIMS),
    (queries.top_states_by_diabetes, expected.TOP_STATES_BY_DIABETES),
    (queries.top_state_conditions, expected.TOP_STATE_CONDITIONS),
    (
        queries.provider_ranking_precision_recall,
        expected.PROVIDER_RANKING_PRECISION_RECALL,
    ),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@parametrize_with_sql(
    (queries.silver_claims, expected.SILVER_CLAIMS),
    (queries.provider_risk_features, expected.PROVIDER_RISK_FEATURES),
)
def test_query_matches_reference_sql_without_broadcast(
    spark, data_dir, no_broadcast, query, sql
):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_patient_estimates_are_close_to_exact_counts(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    _, groups = run_duckdb_query(
        data_dir,
        f"""SELECT ['provider', 'claim_type', 'all'][grouping(provider_id, claim_type)], provider_id, claim_type,
            count(*), count(DISTINCT bene_id)
        FROM ({expected.SILVER_CLAIMS}) GROUP BY GROUPING SETS ((provider_id), (claim_type), ())""",
    )
    exact = {group[:4]: group[4] for group in groups}
    estimated = {
        row[:4]: row.approx_patients
        for row in queries.provider_patients_approx(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - patient_count) <= 0.04 * patient_count
        for group, patient_count in exact.items()
    )


def test_patient_estimates_ignore_nulls_but_count_empty_strings(table):
    claims = [
        ("a", "Inpatient", ""),
        ("a", "Inpatient", ""),
        ("a", "Outpatient", " "),
        (None, "Outpatient", None),
    ]
    estimates = providers.estimate_distinct_patients(
        table(claims, "provider_id string, claim_type string, bene_id string")
    )
    assert_rows_equal(
        estimates,
        [
            ("provider", "a", None, 3, 2),
            ("provider", None, None, 1, 0),
            ("claim_type", None, "Inpatient", 2, 1),
            ("claim_type", None, "Outpatient", 2, 1),
            ("all", None, None, 4, 2),
        ],
    )


def test_approximate_median_equals_lower_or_upper_median(spark, data_dir):
    _, groups = run_duckdb_query(
        data_dir,
        f"""SELECT provider_id, claim_type, list(claim_amount_reimbursed ORDER BY claim_amount_reimbursed)
        FROM ({expected.SILVER_CLAIMS}) WHERE claim_amount_reimbursed IS NOT NULL GROUP BY ALL""",
    )
    medians = {
        row[:2]: row
        for row in queries.claim_amount_medians_approx(spark, data_dir).collect()
    }
    assert len(medians) == len(groups)
    for provider, claim_type, amounts in groups:
        row, count = medians[provider, claim_type], len(amounts)
        assert row.amount_count == count
        assert row.median_amount in (amounts[(count - 1) // 2], amounts[count // 2])


def test_fraud_model_beats_random_baseline_on_held_out_providers(spark, sample_data):
    metrics = queries.provider_fraud_model_quality(
        spark, str(sample_data / "sf0.1")
    ).first()
    assert metrics.area_under_pr > 5 * metrics.positive_rows / metrics.labelled_rows


def test_every_provider_is_scored(spark, data_dir):
    scores = queries.provider_fraud_scores(spark, data_dir)
    labels_sql = f"""SELECT provider_id, CASE potential_fraud_label WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label
        FROM ({expected.PROVIDER_RISK_FEATURES}) WHERE provider_id IS NOT NULL"""
    assert_matches_sql(scores.drop("score"), data_dir, labels_sql)
    assert all(0 <= row.score <= 1 for row in scores.collect())


def test_two_incremental_job_runs_match_full_load(
    warehouse, restarted, landing, data_dir
):
    for run_index, run_warehouse in enumerate([warehouse, restarted]):
        for feed in tables.FEEDS.values():
            write_csv(
                landing / feed.folder / f"{run_index}.csv",
                read_raw_rows(data_dir, feed.folder)[run_index::2],
            )
        job.run_job(run_warehouse, str(landing), date(2026, 1, 1))

    totals = {row.table_name: row for row in job.reconcile(restarted).collect()}
    for bronze_table, feed in tables.FEEDS.items():
        assert totals[bronze_table.name].row_count == len(
            read_raw_rows(data_dir, feed.folder)
        )
    reconciled_tables = (
        tables.SILVER_CLAIMS,
        tables.PROVIDER_FEATURES,
        tables.PROVIDER_UTILIZATION,
        tables.FRAUD_SUMMARY,
    )
    assert (
        len(
            {
                round(totals[table.name].total_reimbursed, 2)
                for table in reconciled_tables
            }
        )
        == 1
    )
    id_columns = "provider_id bene_id"
    source_ctes = empty_as_null_ctes(
        beneficiaries="bene_id",
        inpatient_claims=id_columns,
        outpatient_claims=id_columns,
    )
    assert_matches_sql(
        restarted.read(tables.PROVIDER_FEATURES),
        data_dir,
        source_ctes + expected.PROVIDER_RISK_FEATURES,
    )
    charts = reports.dashboard(restarted, "cancer")
    assert_matches_sql(charts["Monthly cost"], data_dir, expected.CLAIMS_COST_TRENDS)
    assert [row.claim_type for row in charts["Claim types"].collect()] == [
        "Inpatient",
        "Outpatient",
    ]
    assert_rows_equal(
        charts["States with the most chronic illness"].select("condition_name"),
        [("Cancer",)] * 15,
    )


def test_late_claims_update_monthly_costs_exactly_once(
    spark, warehouse, landing, data_dir
):
    datasets = ("inpatient_claims", "outpatient_claims")
    sources = {
        name: ParquetStreamSource(
            spark, landing / name, read_dataset(spark, data_dir, name).schema
        )
        for name in datasets
    }
    job.update_cost_trends(
        warehouse,
        *(
            sources[name].deliver(read_raw_rows(data_dir, name)[10:])
            for name in datasets
        ),
    )
    delete_last_checkpoint_commit(warehouse, tables.RUNNING_COST_TRENDS.name)
    costs = job.update_cost_trends(
        warehouse,
        *(
            sources[name].deliver(read_raw_rows(data_dir, name)[:10])
            for name in datasets
        ),
    )
    assert_matches_sql(costs, data_dir, expected.CLAIMS_COST_TRENDS)
