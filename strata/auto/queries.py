"""Ad hoc auto claim queries over a directory of raw Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strata.auto import claims, fraud, tables, vehicles
from strata.operators import profile
from strata.sources.datasets import read_dataset
from strata.storage.catalog import Table
from strata.storage.warehouse import Warehouse, store_result

LATEST_QUARTER = date(2025, 10, 1)


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with the ``?`` sentinel replaced by null and the empty trailing column dropped."""
    return store_result(tables.SILVER_CLAIMS, _read_clean_claims(spark, data_dir))


def silver_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a claims table in place, overwriting its schema and comments, and profile its columns.

    The table is read through the catalog, so the profile matches what a SQL user would see.
    """
    warehouse = Warehouse.scratch(spark, "auto")
    raw_claims = warehouse.replace(
        Table(tables.SILVER_CLAIMS.name, "Auto claims, not cleaned yet"),
        _read_raw_claims(spark, data_dir),
    )
    warehouse.replace(tables.SILVER_CLAIMS, claims.clean_claims(raw_claims))
    silver_table = spark.table(warehouse.qualified_name(tables.SILVER_CLAIMS))
    commented_cols = [
        field.name for field in silver_table.schema if field.metadata.get("comment")
    ]
    return profile.profile_completeness(silver_table).select(
        "column_name",
        "column_position",
        col("column_name").isin(commented_cols).alias("has_comment"),
        "row_count",
        "non_null_count",
    )


def sentinel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the string columns in the raw claims that contain the ``?`` sentinel."""
    return claims.find_placeholders(_read_raw_claims(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw claims, flagging all-null and constant columns."""
    return profile.profile_columns(_read_raw_claims(spark, data_dir))


def claims_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim count, cost and reported fraud rate by incident severity."""
    return store_result(
        tables.BY_SEVERITY,
        claims.summarize_by_severity(_read_clean_claims(spark, data_dir)),
    )


def fraud_by_state_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by policy state and occupation, flagging small groups as unreliable."""
    return store_result(
        tables.FRAUD_BY_STATE_OCCUPATION,
        claims.summarize_fraud_by_state_occupation(_read_clean_claims(spark, data_dir)),
    )


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and average claim amount by policy state."""
    return store_result(
        tables.FRAUD_BY_STATE,
        claims.summarize_fraud_by(_read_clean_claims(spark, data_dir), "policy_state"),
    )


def claims_vehicle_enriched(
    spark: SparkSession, data_dir: str, vehicle_table: DataFrame | None = None
) -> DataFrame:
    """Enrich claims with vehicle class and list price from ``vehicle_table`` (default: ``vehicle_reference``)."""
    return store_result(
        tables.ENRICHED_CLAIMS, _read_enriched_claims(spark, data_dir, vehicle_table)
    )


def claims_with_known_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims matched to a vehicle class in the reference table."""
    return vehicles.matched_claims(_read_enriched_claims(spark, data_dir))


def vehicle_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vehicle reference table's coverage of claims and distinct make/model pairs."""
    return vehicles.match_coverage(_read_enriched_claims(spark, data_dir))


def claim_cost_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average claim amount by vehicle class, excluding claims with no class."""
    return vehicles.cost_by_class(_read_enriched_claims(spark, data_dir))


def vehicle_models_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and total amount for each make/model pair with no vehicle class."""
    return vehicles.unclassified_models(_read_enriched_claims(spark, data_dir))


def fraud_scores(
    spark: SparkSession, data_dir: str, score_from: date = LATEST_QUARTER
) -> DataFrame:
    """Score the latest quarter's claims for fraud with a model trained on all earlier claims."""
    return _build_fraud_warehouse(spark, data_dir, score_from).read(tables.FRAUD_SCORES)


def fraud_model_quality(
    spark: SparkSession, data_dir: str, score_from: date = LATEST_QUARTER
) -> DataFrame:
    """Return precision, recall, ROC AUC and PR AUC for the fraud model."""
    return _build_fraud_warehouse(spark, data_dir, score_from).read(
        tables.FRAUD_MODEL_METRICS
    )


def _read_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "auto_claims")


def _read_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.clean_claims(_read_raw_claims(spark, data_dir))


def _read_enriched_claims(
    spark: SparkSession, data_dir: str, vehicle_table: DataFrame | None = None
) -> DataFrame:
    if vehicle_table is None:
        vehicle_table = read_dataset(spark, data_dir, "vehicle_reference")
    return vehicles.enrich_claims(_read_clean_claims(spark, data_dir), vehicle_table)


def _build_fraud_warehouse(
    spark: SparkSession, data_dir: str, score_from: date
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "auto")
    fraud.refresh_fraud_scores(
        warehouse, _read_clean_claims(spark, data_dir), score_from
    )
    return warehouse
