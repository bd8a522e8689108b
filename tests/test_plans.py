"""Tests for query plan properties that matter at scale: column pruning, predicate pushdown and scan counts."""

from __future__ import annotations

import re

from strata.auto import queries as auto
from strata.crm import gold as revenue
from strata.crm import silver as records
from strata.health import gold as costs
from strata.health.silver import union_claims
from strata.operators.joins import lookup_join
from strata.sources.datasets import read_dataset
from strata.telematics import queries as telematics
from tests.support import get_physical_plan


def get_scanned_columns(df):
    """Return the set of column names read by each Parquet scan in the physical plan."""
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    ]


def test_cost_trends_scans_only_required_claim_columns(spark, data_dir):
    claims_df = union_claims(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("inpatient_claims", "outpatient_claims")
        )
    )
    required_columns = {"claim_id", "claim_start_dt", "insc_claim_amt_reimbursed"}
    assert get_scanned_columns(costs.cost_trends(claims_df)) == [
        required_columns,
        required_columns,
    ]


def test_partition_audit_scans_only_kafka_metadata(spark, data_dir):
    metadata_columns = {"kafka_partition", "kafka_offset", "kafka_timestamp"}
    assert get_scanned_columns(telematics.partition_audit(spark, data_dir)) == [
        metadata_columns
    ]


def test_velocity_scans_opportunities_once_for_all_grains(spark, data_dir):
    velocity_df = revenue.velocity(
        records.conform(read_dataset(spark, data_dir, "crm_records"), "Opportunity")
    )
    assert len(get_scanned_columns(velocity_df)) == 1
    assert "EqualTo(object_name,Opportunity)" in get_physical_plan(velocity_df)


def test_all_columns_are_profiled_in_one_scan(spark, data_dir):
    assert len(get_scanned_columns(auto.column_profile(spark, data_dir))) == 1
    assert len(get_scanned_columns(auto.sentinel_scan(spark, data_dir))) == 1


def test_hot_key_salting_preserves_column_pruning(spark, tmp_path, no_broadcast):
    spark.range(5000).selectExpr(
        "0L AS key", "id AS amount", "id AS unused"
    ).write.parquet(str(tmp_path / "facts"))
    joined_df = lookup_join(
        spark.read.parquet(str(tmp_path / "facts")),
        spark.range(9).toDF("key"),
        ["key"],
        "inner",
    )
    assert "_lane" in get_physical_plan(joined_df) and get_scanned_columns(
        joined_df.groupBy().sum("amount")
    ) == [{"key", "amount"}]
