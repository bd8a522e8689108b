"""End-to-end CRM job, from source extraction to the gold revenue tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from strata.crm import gold, silver, tables
from strata.functions.aggregates import sum_or_zero
from strata.operators.conform import conform_to_schema
from strata.operators.integrity import count_table_rows
from strata.sources.extraction import (
    Extractor,
    Landing,
    ObjectCounts,
    parse_landing_number,
)
from strata.sources.landing import SOURCE_FILE
from strata.storage.warehouse import Warehouse
from strata.streaming.ingest import ingest_json_objects
from strata.streaming.upsert import MergeOnReadTable

log = logging.getLogger(__name__)

_GOLD_BUILDERS = {
    tables.FUNNEL: gold.funnel,
    tables.WIN_RATE_BY_SOURCE: gold.win_rate_by_lead_source,
    tables.REP_PERFORMANCE: gold.rep_performance,
    tables.VELOCITY: gold.velocity,
    tables.BOOKINGS: gold.bookings,
}


@dataclass(frozen=True)
class RunReport:
    """A run's extraction counts and the number of live opportunities with no live account."""

    extracted: list[ObjectCounts]
    orphaned_opportunities: int


def run_job(
    warehouse: Warehouse,
    source: DataFrame,
    landing_dir: str,
    run_id: str,
    full_refresh: bool = False,
) -> RunReport:
    """Extract, land, verify and ingest source changes, then rebuild the silver and gold tables.

    A failed verification stops the job before any table or watermark changes. ``full_refresh``
    re-extracts all records to capture changes missed by watermark-based extraction.
    """
    landing = load_changes(warehouse, source, landing_dir, run_id, full_refresh)
    conformed = {
        tables.silver_table(name): silver.conform(
            _read_bronze_versions(warehouse, name), name
        )
        for name in tables.OBJECTS
    }
    silver_dfs = dict(zip(tables.OBJECTS, warehouse.replace_all(conformed)))
    opportunities = silver_dfs[tables.OPPORTUNITY]
    warehouse.replace_all(
        {table: build(opportunities) for table, build in _GOLD_BUILDERS.items()}
    )

    account_ids = silver_dfs["Account"].select(col("record_id").alias("account_id"))
    unmatched_counts = (
        opportunities.groupBy("account_id")
        .count()
        .join(account_ids, "account_id", "left_anti")
    )
    orphan_count = unmatched_counts.agg(sum_or_zero("count")).first()[0]
    log.info("run %s: %d live opportunities have no live account", run_id, orphan_count)
    return RunReport(landing.objects, orphan_count)


def build_extractor(
    warehouse: Warehouse, landing_dir: str, objects: Sequence[str] = tables.OBJECTS
) -> Extractor:
    """Build an extractor that writes CRM changes to ``landing_dir`` and stores watermarks in the warehouse."""
    return Extractor(warehouse, tables.WATERMARKS, landing_dir, tables.SOURCE, objects)


def load_changes(
    warehouse: Warehouse,
    source: DataFrame,
    landing_dir: str,
    run_id: str,
    full_refresh: bool = False,
) -> Landing:
    """Incrementally load source changes into bronze. This can run more often than the rest of the job."""
    landing = build_extractor(warehouse, landing_dir).run(source, run_id, full_refresh)
    ingest_landings(warehouse, landing_dir)
    return landing


def ingest_landings(warehouse: Warehouse, landing_dir: str) -> list[str]:
    """Append new landing files to each object's bronze table and return the objects that had new files."""
    return ingest_json_objects(
        warehouse, "bronze_crm", landing_dir, tables.bronze_table
    )


def current_records(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table holding the latest version of each record, including soft deletes."""
    return MergeOnReadTable(
        warehouse,
        tables.CURRENT_RECORDS,
        silver.RECORD_KEY,
        silver.VERSION_ORDER_COLUMNS,
    )


def update_current_records(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """Upsert a stream of versions and soft deletes into the current-state table and return its live rows."""
    return current_records(warehouse).merge_available(versions).filter(silver.is_live())


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the job's bronze, silver and gold tables."""
    job_tables = [
        *map(tables.bronze_table, tables.OBJECTS),
        *map(tables.silver_table, tables.OBJECTS),
        *_GOLD_BUILDERS,
    ]
    return count_table_rows({table.name: warehouse.read(table) for table in job_tables})


def _read_bronze_versions(warehouse: Warehouse, object_name: str) -> DataFrame:
    """Read an object's bronze rows in the silver input schema. Timestamp ties resolve to the later landing."""
    bronze = warehouse.ensure(
        tables.bronze_table(object_name), StructType.fromDDL(f"{SOURCE_FILE} string")
    )
    with_run_no = bronze.withColumn("run_no", parse_landing_number(SOURCE_FILE))
    return conform_to_schema(with_run_no, StructType.fromDDL(silver.VERSION_COLUMNS))
