"""Reference SQL over the raw tables that defines the expected audit results."""

from __future__ import annotations

from strata.functions.expected_sql import count_where, rounded
from strata.health.expected_sql import SILVER_CLAIMS
from strata.retail.expected_sql import BRONZE_CUSTOMERS, BRONZE_STORES

SOURCE_KEY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
    count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NULL) AS non_empty_rows,
    count({key}) AS non_null_keys, count(DISTINCT {key}) AS distinct_keys,
    (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count({key}) > 1)) AS repeated_keys
FROM {table}"""
    for table, key in [
        ("beneficiaries", "bene_id"),
        ("inpatient_claims", "claim_id"),
        ("outpatient_claims", "claim_id"),
        ("provider_labels", "provider_id"),
        ("policy_years", "policy_num"),
        ("auto_claims", "policy_number"),
        ("retail_transactions", "transaction_id"),
    ]
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{fk_name}' AS link_name, count(*) AS child_rows, {count_where("child IS NULL")} AS null_key_rows,
    count(parent) AS matched_rows, count(child) - count(parent) AS orphan_rows,
    count(DISTINCT child) FILTER (parent IS NULL) AS orphan_keys,
    {rounded("100.0 * count(parent) / nullif(count(*), 0)", 1)} AS pct_matched
FROM (SELECT {key} AS child FROM {child_table}) LEFT JOIN (SELECT DISTINCT {key} AS parent FROM {parent_table})
    ON child = parent"""
    for fk_name, child_table, parent_table, key in [
        ("claim_patient", f"({SILVER_CLAIMS})", "beneficiaries", "bene_id"),
        ("claim_label", f"({SILVER_CLAIMS})", "provider_labels", "provider_id"),
        (
            "transaction_product",
            "retail_transactions",
            "product_extracts",
            "product_id",
        ),
        (
            "transaction_customer",
            "retail_transactions",
            f"({BRONZE_CUSTOMERS})",
            "customer_id",
        ),
        ("transaction_store", "retail_transactions", f"({BRONZE_STORES})", "store_id"),
    ]
)
