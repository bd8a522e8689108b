"""Ad hoc underwriting queries over a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from strata.sources.datasets import read_dataset, stream_dataset
from strata.storage.warehouse import Warehouse, store_result
from strata.underwriting import job, tables


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream policy-years through the data quality rules into the conformed silver table."""
    return job.update_silver(
        Warehouse.scratch(spark, "underwriting"),
        stream_dataset(spark, data_dir, "policy_years"),
    )


def _read_raw_policy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "policy_years")
