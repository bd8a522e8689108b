"""Dashboard datasets computed from the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from strata.auto import tables, vehicles
from strata.storage.warehouse import Warehouse
from strata.telematics.tables import EVENT_SUMMARY


def dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the claim and driving chart data, keyed by title and sorted for display."""
    enriched = warehouse.read(tables.ENRICHED_CLAIMS)
    return {
        "Fraud by severity": warehouse.read(tables.BY_SEVERITY).orderBy(
            desc("pct_fraud_reported")
        ),
        "Fraud by state": warehouse.read(tables.FRAUD_BY_STATE).orderBy(
            desc("pct_fraud_reported")
        ),
        "Driving events": warehouse.read(EVENT_SUMMARY).orderBy(desc("event_count")),
        "Claims by vehicle class": vehicles.cost_by_class(enriched).orderBy(
            desc("avg_claim_amount")
        ),
        "Vehicle coverage": vehicles.match_coverage(enriched),
        "Matched claims": vehicles.matched_claims(enriched).orderBy(
            desc("total_claim_amount")
        ),
    }
