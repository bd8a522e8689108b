"""Dashboard datasets built from the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from strata.storage.warehouse import Warehouse
from strata.underwriting import tables


def dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the underwriting chart DataFrames, keyed by title and sorted for display."""
    return {
        "Loss ratio by entity type": warehouse.read(tables.LOSS_RATIO).orderBy(
            desc("loss_ratio_pct")
        ),
        "Claims by year": warehouse.read(tables.LOSS_BY_ENTITY_YEAR).orderBy(
            "policy_year", "entity_type"
        ),
        "Risk segments": warehouse.read(tables.LOSS_BY_RISK_FACTOR).orderBy(
            desc("claim_frequency_rate")
        ),
        "Quality rules": warehouse.read(tables.RULE_RESULTS).orderBy(
            "on_failure", "rule_name"
        ),
    }
