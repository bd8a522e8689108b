"""The daily health claims job and related streaming jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from strata.health import gold, providers, silver, tables
from strata.health.states import state_lookup
from strata.operators.integrity import compute_control_totals
from strata.storage.warehouse import Warehouse
from strata.streaming.ingest import ingest_csv, ingest_csv_feeds
from strata.streaming.sinks import stream_table
from strata.streaming.totals import update_totals

# Maps each table to its reimbursed amount column, or None if it has no such column.
_AMOUNT_COLUMNS = {
    tables.BRONZE_BENEFICIARY: None,
    tables.BRONZE_INPATIENT: "insc_claim_amt_reimbursed",
    tables.BRONZE_OUTPATIENT: "insc_claim_amt_reimbursed",
    tables.BRONZE_FRAUD_LABELS: None,
    tables.SILVER_BENEFICIARY: None,
    tables.SILVER_CLAIMS: "claim_amount_reimbursed",
    tables.PROVIDER_FEATURES: "total_reimbursed_amt",
    tables.PROVIDER_UTILIZATION: "total_reimbursed",
    tables.CHRONIC_PREVALENCE: None,
    tables.COST_TRENDS: "total_reimbursed",
    tables.FRAUD_SUMMARY: "total_reimbursed",
}


def run_job(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: date,
    splittable: Collection[str] = (),
) -> None:
    """Ingest new files into bronze, then overwrite the silver, provider feature and gold tables."""
    bronze = ingest_csv_feeds(warehouse, tables.FEEDS, landing_dir, splittable)

    fraud_labels = silver.deduplicate_provider_labels(
        bronze[tables.BRONZE_FRAUD_LABELS]
    )
    all_claims = silver.union_claims(
        bronze[tables.BRONZE_INPATIENT], bronze[tables.BRONZE_OUTPATIENT]
    )
    beneficiaries, claims, states = warehouse.replace_all(
        {
            tables.SILVER_BENEFICIARY: silver.conform_beneficiaries(
                bronze[tables.BRONZE_BENEFICIARY], as_of
            ),
            tables.SILVER_CLAIMS: silver.label_claims(all_claims, fraud_labels),
            tables.STATE_LOOKUP: state_lookup(warehouse.spark),
        }
    )

    warehouse.replace_all(
        {
            tables.PROVIDER_FEATURES: providers.risk_features(
                claims, beneficiaries, fraud_labels
            ),
            tables.PROVIDER_UTILIZATION: gold.utilization(claims),
            tables.CHRONIC_PREVALENCE: gold.chronic_prevalence(beneficiaries, states),
            tables.COST_TRENDS: gold.cost_trends(claims),
            tables.FRAUD_SUMMARY: gold.fraud_summary(claims, fraud_labels),
        }
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Compute control totals (row count and reimbursed amount) for the job's tables."""
    sources = {
        table.name: (warehouse.read(table), column)
        for table, column in _AMOUNT_COLUMNS.items()
    }
    return compute_control_totals(sources, "total_reimbursed")


def ingest_beneficiaries_as_text(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Ingest beneficiary files without a declared schema, so that type mismatches cannot cause data loss."""
    return ingest_csv(
        warehouse,
        tables.BRONZE_BENEFICIARY_TEXT,
        tables.UNTYPED_BENEFICIARY_FEED,
        landing_dir,
    )


def run_cost_update(
    warehouse: Warehouse, landing_dir: str, splittable: Collection[str] = ()
) -> DataFrame:
    """Ingest new claim files and incrementally update the running cost totals; for use between daily runs."""
    claim_tables = (tables.BRONZE_INPATIENT, tables.BRONZE_OUTPATIENT)
    ingest_csv_feeds(
        warehouse,
        {table: tables.FEEDS[table] for table in claim_tables},
        landing_dir,
        splittable,
    )
    return update_cost_trends(
        warehouse, *(stream_table(warehouse, table) for table in claim_tables)
    )


def update_cost_trends(
    warehouse: Warehouse, inpatient: DataFrame, outpatient: DataFrame
) -> DataFrame:
    """Update and return the running monthly cost totals from both streams, including all late-arriving claims."""
    new_costs = gold.monthly_costs(silver.union_claims(inpatient, outpatient))
    totals = update_totals(
        warehouse,
        tables.RUNNING_COST_TRENDS,
        new_costs,
        gold.add_up_costs,
        year("claim_month"),
    )
    return totals.drop("amount_count")
