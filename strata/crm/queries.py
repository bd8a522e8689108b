"""Ad hoc CRM queries over a Parquet table of record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strata.crm import audits, gold, silver, tables, waterfall
from strata.operators.conform import union_all
from strata.sources.datasets import read_dataset
from strata.storage.warehouse import Warehouse, store_result


def silver_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each live opportunity, with parsed dates and closed and won flags."""
    return store_result(
        tables.silver_table(tables.OPPORTUNITY), _read_opportunities(spark, data_dir)
    )


def silver_other_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate silver tables for accounts, contacts, leads and campaigns, and return their union."""
    versions = _read_versions(spark, data_dir)
    conformed = {
        tables.silver_table(name): silver.conform(versions, name)
        for name in silver.OBJECT_FIELDS
    }
    silver_dfs = zip(
        silver.OBJECT_FIELDS, Warehouse.scratch(spark, "crm").replace_all(conformed)
    )
    fields = dict.fromkeys(
        name
        for object_fields in silver.OBJECT_FIELDS.values()
        for name in object_fields
    )
    combined = union_all(
        df.withColumn("object_name", lit(name)) for name, df in silver_dfs
    )
    return combined.select(*silver.RECORD_KEY, *fields, "created_at")


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live opportunities and contacts whose account is unknown, deleted or null."""
    return audits.find_orphan_records(_read_versions(spark, data_dir))


def missing_field_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw opportunity rows with a null lead source or amount, by deleted flag and description."""
    return audits.count_missing_fields(_read_versions(spark, data_dir))


def incomplete_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw opportunity rows with a null lead source or amount, flagging those that need repair."""
    return audits.find_incomplete_opportunities(_read_versions(spark, data_dir))


def version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with silver per object: duplicates, superseded versions, deletes and live records."""
    return audits.version_audit(_read_versions(spark, data_dir))


def load_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize live records per object and stage or status, as a post-load sanity check."""
    return audits.summarize_load(_read_versions(spark, data_dir))


def deal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of live opportunities per sales stage."""
    return store_result(
        tables.FUNNEL, gold.funnel(_read_opportunities(spark, data_dir))
    )


def deal_stage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stage transitions to show where deals stall or are lost."""
    return gold.stage_transitions(_read_versions(spark, data_dir))


def open_deal_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in open deal value between runs: entered, revalued, won, lost and deleted."""
    return waterfall.open_deal_waterfall(_read_versions(spark, data_dir))


def win_rate_by_lead_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate, won amount and closed deal count per lead source."""
    return store_result(
        tables.WIN_RATE_BY_SOURCE,
        gold.win_rate_by_lead_source(_read_opportunities(spark, data_dir)),
    )


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate, won amount and average won deal size per sales rep."""
    return store_result(
        tables.REP_PERFORMANCE,
        gold.rep_performance(_read_opportunities(spark, data_dir)),
    )


def deal_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from creation to close for won deals at three grains, with exact medians."""
    return store_result(
        tables.VELOCITY, gold.velocity(_read_opportunities(spark, data_dir))
    )


def bookings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly count and value of won deals."""
    return store_result(
        tables.BOOKINGS, gold.bookings(_read_opportunities(spark, data_dir))
    )


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "crm_records")


def _read_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.conform(_read_versions(spark, data_dir), tables.OPPORTUNITY)
