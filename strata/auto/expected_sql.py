"""Reference SQL over the raw tables that defines the expected auto claim query results."""

from __future__ import annotations

from strata.functions.expected_sql import (
    unpivot_table,
    count_where,
    percent_where,
    rounded,
)

_CLEANED = "('collision_type', 'property_damage', 'police_report_available')"
_FRAUD_RATE = percent_where("fraud_reported = 'Y'")
_MEAN_CLAIM = rounded("avg(total_claim_amount)", 2)
_MAKE_MODEL = "auto_make || ' ' || auto_model"

SILVER_CLAIMS = """
SELECT * EXCLUDE (_c39) REPLACE (
    nullif(collision_type, '?') AS collision_type, nullif(property_damage, '?') AS property_damage,
    nullif(police_report_available, '?') AS police_report_available
) FROM auto_claims"""

SILVER_CLAIM_COLUMNS = f"""
SELECT column_name, column_position, column_name IN {_CLEANED} AS has_comment, count(is_cell) AS row_count,
    count(value) AS non_null_count
FROM ({unpivot_table(f"({SILVER_CLAIMS})")}) GROUP BY column_name, column_position"""

SENTINEL_SCAN = f"""
SELECT column_name, count(*) AS sentinel_rows, column_name IN {_CLEANED} AS is_cleaned
FROM ({unpivot_table("auto_claims")}) WHERE value = '?' GROUP BY column_name"""

COLUMN_PROFILE = f"""
SELECT column_name, count(is_cell) AS row_count, count(value) AS non_null_count,
    count(DISTINCT value) AS distinct_count, count(value) = 0 AS is_all_null, count(DISTINCT value) = 1 AS is_constant
FROM ({unpivot_table("auto_claims")}) GROUP BY column_name"""

CLAIMS_BY_SEVERITY = f"""
SELECT incident_severity, count(*) AS claim_count, {_MEAN_CLAIM} AS avg_claim_amount,
    sum(total_claim_amount)::BIGINT AS total_claim_amount, {_FRAUD_RATE} AS pct_fraud_reported,
    printf('%.1f%%', {_FRAUD_RATE}) AS fraud_rate_label
FROM auto_claims GROUP BY incident_severity"""

FRAUD_BY_STATE_OCCUPATION = f"""
SELECT policy_state, insured_occupation, count(*) AS claim_count, {_FRAUD_RATE} AS pct_fraud_reported,
    {_MEAN_CLAIM} AS avg_claim_amount, count(*) >= 20 AS is_reliable
FROM auto_claims GROUP BY policy_state, insured_occupation"""

FRAUD_BY_STATE = f"""
SELECT policy_state, count(*) AS claim_count, {_FRAUD_RATE} AS pct_fraud_reported, {_MEAN_CLAIM} AS avg_claim_amount
FROM auto_claims GROUP BY policy_state"""

CLAIMS_VEHICLE_ENRICHED = """
SELECT policy_number, auto_make, auto_model, auto_year, incident_severity, total_claim_amount, fraud_reported,
    vehicle_class, typical_msrp_usd
FROM auto_claims LEFT JOIN vehicle_reference USING (auto_make, auto_model)"""

VEHICLE_MATCH_COVERAGE = f"""
SELECT count(*) AS total_claims, count(vehicle_class) AS claims_with_reference_match,
    {rounded(f"100.0 * {count_where('vehicle_class IS NOT NULL')} / nullif(count(*), 0)", 1)} AS pct_matched,
    count(DISTINCT {_MAKE_MODEL}) AS distinct_make_models,
    count(DISTINCT {_MAKE_MODEL}) FILTER (vehicle_class IS NOT NULL) AS matched_make_models
FROM ({CLAIMS_VEHICLE_ENRICHED})"""

CLAIM_COST_BY_VEHICLE_CLASS = f"""
SELECT vehicle_class, count(*) AS claim_count, avg(total_claim_amount) AS avg_claim_amount
FROM ({CLAIMS_VEHICLE_ENRICHED}) WHERE vehicle_class IS NOT NULL GROUP BY vehicle_class"""

VEHICLE_MODELS_UNCLASSIFIED = f"""
SELECT auto_make, auto_model, count(*) AS claim_count, sum(total_claim_amount)::BIGINT AS total_claim_amount
FROM ({CLAIMS_VEHICLE_ENRICHED}) WHERE vehicle_class IS NULL AND {_MAKE_MODEL} IS NOT NULL
GROUP BY auto_make, auto_model"""

CLAIMS_WITH_KNOWN_VEHICLE = (
    f"SELECT * FROM ({CLAIMS_VEHICLE_ENRICHED}) WHERE vehicle_class IS NOT NULL"
)
