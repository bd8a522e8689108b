"""Ad hoc audits over a directory of raw Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.health.silver import union_claims
from strata.operators.integrity import (
    KeyConstraint,
    ForeignKey,
    audit_primary_keys,
    audit_foreign_keys,
)
from strata.retail.master_data import parse_customer_lines, parse_store_lines
from strata.sources.datasets import read_dataset

SOURCE_KEYS = {
    "beneficiaries": "bene_id",
    "inpatient_claims": "claim_id",
    "outpatient_claims": "claim_id",
    "provider_labels": "provider_id",
    "policy_years": "policy_num",
    "auto_claims": "policy_number",
    "retail_transactions": "transaction_id",
}


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and non-empty rows, and non-null, distinct and duplicate keys, for each raw source."""
    return audit_primary_keys(
        {
            name: KeyConstraint(read_dataset(spark, data_dir, name), key)
            for name, key in SOURCE_KEYS.items()
        }
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with no matching patient, provider label, product, customer or store, before joins mask them."""
    read_table = partial(read_dataset, spark, data_dir)
    claims = union_claims(
        read_table("inpatient_claims"), read_table("outpatient_claims")
    )
    sales = read_table("retail_transactions")
    raw_lines = read_table("retail_files")
    return audit_foreign_keys(
        {
            "claim_patient": ForeignKey(claims, read_table("beneficiaries"), "bene_id"),
            "claim_label": ForeignKey(
                claims, read_table("provider_labels"), "provider_id"
            ),
            "transaction_product": ForeignKey(
                sales, read_table("product_extracts"), "product_id"
            ),
            "transaction_customer": ForeignKey(
                sales, parse_customer_lines(raw_lines), "customer_id"
            ),
            "transaction_store": ForeignKey(
                sales, parse_store_lines(raw_lines), "store_id"
            ),
        }
    )
