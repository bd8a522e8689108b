"""The property underwriting job. Bronze and silver are append-only; gold is fully refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.integrity import compute_control_totals
from strata.storage.warehouse import Warehouse
from strata.streaming.ingest import ingest_csv
from strata.streaming.sinks import stream_table
from strata.streaming.validated import append_validated
from strata.underwriting import losses, silver, tables

# The claim amount column of each table to reconcile.
_AMOUNT_COLUMNS = {
    tables.BRONZE_POLICY_YEARS: "bc_claim",
    tables.SILVER_POLICY_YEARS: "claim_amount",
    tables.LOSS_BY_RISK_FACTOR: "total_claim_amount",
    tables.LOSS_BY_ENTITY_YEAR: "total_claim_amount",
    tables.LOSS_RATIO: "total_claim_amount",
}


def run_job(warehouse: Warehouse, landing_dir: str) -> None:
    """Ingest new files into bronze, append the valid rows to silver, then rebuild gold."""
    ingest_csv(
        warehouse, tables.BRONZE_POLICY_YEARS, tables.POLICY_YEAR_FEED, landing_dir
    )
    policy_years = update_silver(
        warehouse, stream_table(warehouse, tables.BRONZE_POLICY_YEARS)
    )
    warehouse.replace_all(
        {
            tables.LOSS_BY_RISK_FACTOR: losses.by_risk_factor(policy_years),
            tables.LOSS_BY_ENTITY_YEAR: losses.by_entity_year(policy_years),
            tables.LOSS_RATIO: losses.loss_ratio(policy_years),
        }
    )


def update_silver(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Append a stream's new, valid policy-years to silver, record the rule results, and return silver."""
    report = append_validated(
        warehouse,
        tables.SILVER_POLICY_YEARS,
        raw_df,
        silver.RULES,
        silver.conform_policy_years,
    )
    warehouse.replace(tables.RULE_RESULTS, report)
    return warehouse.read(tables.SILVER_POLICY_YEARS)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total claim amount per table. The silver and gold amounts must match."""
    amounts = {
        table.name: (warehouse.read(table), column)
        for table, column in _AMOUNT_COLUMNS.items()
    }
    return compute_control_totals(amounts, "total_claim_amount")
