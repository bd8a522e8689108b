"""The daily auto job: claim files and the telematics stream, from bronze to gold."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from strata.auto import claims, tables, vehicles
from strata.operators.integrity import compute_control_totals
from strata.plans.concurrency import run_concurrently
from strata.sources.landing import INGESTED_AT
from strata.storage.warehouse import Warehouse
from strata.streaming.ingest import ingest_csv_feeds
from strata.telematics import gold as driving
from strata.telematics import tables as event_tables
from strata.telematics.events import EVENT_FIELDS
from strata.telematics.streams import ingest_events

# Maps each output table to its source row count column, or None if the table is not aggregated.
_COUNT_COLUMNS = {
    tables.BRONZE_CLAIMS: None,
    event_tables.BRONZE_EVENTS: None,
    tables.SILVER_CLAIMS: None,
    event_tables.SILVER_EVENTS: None,
    tables.BY_SEVERITY: "claim_count",
    tables.FRAUD_BY_STATE_OCCUPATION: "claim_count",
    tables.FRAUD_BY_STATE: "claim_count",
    event_tables.BEHAVIOR_BY_VEHICLE: "event_count",
    event_tables.EVENT_SUMMARY: "event_count",
    tables.ENRICHED_CLAIMS: None,
}


def run_job(
    warehouse: Warehouse,
    landing_dir: str,
    messages: DataFrame | None,
    vehicle_table: DataFrame,
    splittable_feeds: Collection[str] = (),
) -> None:
    """Append new claim files and messages to bronze, then overwrite silver and gold.

    ``messages`` is a stream of broker messages, or None if the live feed is already ingesting the bronze
    events. ``vehicle_table`` is the external vehicle reference table.
    """
    bronze, raw_events = run_concurrently(
        warehouse.spark,
        lambda: ingest_csv_feeds(
            warehouse,
            {tables.BRONZE_CLAIMS: tables.CLAIM_FEED},
            landing_dir,
            splittable_feeds,
        ),
        lambda: (
            warehouse.read(event_tables.BRONZE_EVENTS)
            if messages is None
            else ingest_events(warehouse, messages)
        ),
    )
    silver_claims, silver_events = warehouse.replace_all(
        {
            tables.SILVER_CLAIMS: claims.clean_claims(bronze[tables.BRONZE_CLAIMS]),
            event_tables.SILVER_EVENTS: raw_events.select(*EVENT_FIELDS, INGESTED_AT),
        }
    )
    warehouse.replace_all(
        {
            tables.BY_SEVERITY: claims.summarize_by_severity(silver_claims),
            tables.FRAUD_BY_STATE_OCCUPATION: claims.summarize_fraud_by_state_occupation(
                silver_claims
            ),
            tables.FRAUD_BY_STATE: claims.summarize_fraud_by(
                silver_claims, "policy_state"
            ),
            event_tables.BEHAVIOR_BY_VEHICLE: driving.summarize_behavior_by_vehicle(
                silver_events
            ),
            event_tables.EVENT_SUMMARY: driving.summarize_events(silver_events),
            tables.ENRICHED_CLAIMS: vehicles.enrich_claims(
                silver_claims, vehicle_table
            ),
        }
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return each output table's row count and the number of claims or events it covers."""
    counts = {
        table.name: (warehouse.read(table), column or lit(1))
        for table, column in _COUNT_COLUMNS.items()
    }
    return compute_control_totals(counts, "rows_covered").fillna({"rows_covered": 0})
