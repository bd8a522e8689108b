"""Reference SQL over the raw tables that defines the expected results of the health queries."""

from __future__ import annotations

from strata.functions.expected_sql import (
    age,
    month,
    percent_where,
    parse_iso_date,
    rounded,
)
from strata.health.states import STATE_NAMES

_CLAIM_FIELDS = f"""
    {parse_iso_date("claim_start_dt")} AS claim_start_dt, {parse_iso_date("claim_end_dt")} AS claim_end_dt,
    insc_claim_amt_reimbursed AS claim_amount_reimbursed, deductible_amt_paid,
    attending_physician AS attending_physician_id, diagnosis_code_1 AS primary_diagnosis_code"""

SILVER_BENEFICIARIES = f"""
SELECT bene_id, {parse_iso_date("b.dob")} AS dob, {parse_iso_date("b.dod")} AS dod,
    {parse_iso_date("b.dod")} IS NOT NULL AS is_deceased, {age(parse_iso_date("b.dob"))} AS age,
    gender AS gender_code, race AS race_code, state_code, county_code,
    coalesce(chronic_diabetes = 1, false) AS has_diabetes,
    coalesce(chronic_heart_failure = 1, false) AS has_heart_failure,
    coalesce(chronic_kidney_disease = 1, false) AS has_kidney_disease,
    coalesce(chronic_cancer = 1, false) AS has_cancer,
    coalesce(chronic_ischemic_heart = 1, false) AS has_ischemic_heart,
    coalesce(chronic_stroke = 1, false) AS has_stroke,
    ip_annual_reimbursement, op_annual_reimbursement
FROM beneficiaries b"""

SILVER_CLAIMS = f"""
SELECT c.*, (SELECT max(potential_fraud) FROM provider_labels l WHERE l.provider_id = c.provider_id)
    AS provider_potential_fraud_flag
FROM (
    SELECT claim_id, bene_id, provider_id, 'Inpatient' AS claim_type, {_CLAIM_FIELDS},
        ({parse_iso_date("discharge_dt")} - {parse_iso_date("admission_dt")})::INT AS length_of_stay_days
    FROM inpatient_claims
    UNION ALL
    SELECT claim_id, bene_id, provider_id, 'Outpatient', {_CLAIM_FIELDS}, NULL FROM outpatient_claims
) c"""

_PATIENT_ATTRIBUTES = f"""
SELECT bene_id, bool_or(has_diabetes)::INT AS diabetes, bool_or(has_heart_failure)::INT AS heart_failure,
    {age("min(dob)")} AS age
FROM ({SILVER_BENEFICIARIES}) GROUP BY bene_id"""

PROVIDER_RISK_FEATURES = f"""
SELECT provider_id, count(claim_id) AS total_claims, count(DISTINCT c.bene_id) AS distinct_beneficiaries,
    sum(claim_amount_reimbursed) AS total_reimbursed_amt, avg(claim_amount_reimbursed) AS avg_claim_amount,
    max(claim_amount_reimbursed) AS max_claim_amount, avg((claim_type = 'Inpatient')::INT) AS pct_inpatient_claims,
    avg(diabetes) AS pct_patients_diabetes, avg(heart_failure) AS pct_patients_heart_failure,
    avg(age) AS avg_patient_age, max(provider_potential_fraud_flag) AS potential_fraud_label
FROM ({SILVER_CLAIMS}) c LEFT JOIN ({_PATIENT_ATTRIBUTES}) p ON c.bene_id = p.bene_id
GROUP BY provider_id"""

PROVIDER_PATIENT_MIX = f"""
SELECT provider_id, count(*) AS patient_count, count(p.bene_id) AS known_patients,
    avg(diabetes) AS share_diabetes, avg(heart_failure) AS share_heart_failure
FROM (SELECT DISTINCT provider_id, bene_id FROM ({SILVER_CLAIMS})) c LEFT JOIN ({_PATIENT_ATTRIBUTES}) p ON c.bene_id = p.bene_id
WHERE provider_id IS NOT NULL AND c.bene_id IS NOT NULL
GROUP BY provider_id"""

_COST_AGGREGATES = f"""sum(claim_amount_reimbursed) AS total_reimbursed,
    {rounded("avg(claim_amount_reimbursed)", 2)} AS avg_claim_amount"""

PROVIDER_UTILIZATION = f"""
SELECT provider_id, claim_type, count(claim_id) AS total_claims, count(DISTINCT bene_id) AS distinct_patients,
    {_COST_AGGREGATES}, {rounded("avg(length_of_stay_days)", 1)} AS avg_length_of_stay_days
FROM ({SILVER_CLAIMS}) GROUP BY provider_id, claim_type"""

CHRONIC_PREVALENCE_BY_STATE = rf"""
SELECT state_code AS ssa_state_code,
    CASE WHEN regexp_full_match(trim(state_code), '\+?\d+') THEN {STATE_NAMES}[try_cast(state_code AS INT)] END
        AS state_name,
    count(*) AS total_beneficiaries,
    {percent_where("has_diabetes")} AS pct_diabetes, {percent_where("has_heart_failure")} AS pct_heart_failure,
    {percent_where("has_kidney_disease")} AS pct_kidney_disease, {percent_where("has_cancer")} AS pct_cancer,
    {rounded("avg(age)", 1)} AS avg_age
FROM ({SILVER_BENEFICIARIES}) GROUP BY state_code"""

CLAIMS_COST_TRENDS = f"""
SELECT {month("claim_start_dt")} AS claim_month, claim_type, count(claim_id) AS claim_count, {_COST_AGGREGATES}
FROM ({SILVER_CLAIMS}) WHERE claim_start_dt IS NOT NULL GROUP BY claim_month, claim_type"""

PROVIDER_FRAUD_SUMMARY = f"""
SELECT provider_potential_fraud_flag AS fraud_label, count(DISTINCT provider_id) AS provider_count,
    count(claim_id) AS total_claims, {_COST_AGGREGATES}
FROM ({SILVER_CLAIMS}) GROUP BY fraud_label"""

CLAIM_TYPE_OVERVIEW = f"""
SELECT * FROM (
    SELECT claim_type, CASE claim_type WHEN 'Inpatient' THEN 1 ELSE 2 END AS display_order,
        sum(total_claims)::BIGINT AS total_claims, sum(total_reimbursed) AS total_reimbursed,
        avg(avg_claim_amount) AS avg_of_provider_averages
    FROM ({PROVIDER_UTILIZATION}) GROUP BY claim_type
) JOIN (
    SELECT claim_type, {month("min(claim_start_dt)")} AS earliest_month, {month("max(claim_start_dt)")} AS latest_month,
        count(DISTINCT {month("claim_start_dt")}) AS month_count
    FROM ({SILVER_CLAIMS}) GROUP BY claim_type
) USING (claim_type)"""

REPEATED_CLAIMS = f"""
SELECT claim_type, claim_id, count(*) AS deliveries, min(claim_amount_reimbursed) AS lowest_amount,
    max(claim_amount_reimbursed) AS highest_amount,
    {rounded("sum(claim_amount_reimbursed) - highest_amount", 2)} AS counted_in_excess
FROM ({SILVER_CLAIMS}) GROUP BY claim_type, claim_id HAVING count(claim_id) > 1"""

TOP_STATES_BY_DIABETES = f"""
SELECT (row_number() OVER (ORDER BY pct_diabetes DESC, ssa_state_code NULLS LAST))::INT AS state_rank,
    ssa_state_code, state_name, total_beneficiaries, pct_diabetes
FROM ({CHRONIC_PREVALENCE_BY_STATE}) QUALIFY state_rank <= 15"""

TOP_STATE_CONDITIONS = f"""
SELECT ssa_state_code, state_name, total_beneficiaries,
    unnest(['Diabetes', 'Heart failure', 'Kidney disease', 'Cancer']) AS condition_name,
    unnest([pct_diabetes, pct_heart_failure, pct_kidney_disease, pct_cancer]) AS prevalence_pct
FROM (
    SELECT * FROM ({CHRONIC_PREVALENCE_BY_STATE})
    ORDER BY round(10 * (pct_diabetes + pct_heart_failure + pct_kidney_disease + pct_cancer)) DESC,
        ssa_state_code NULLS LAST
    LIMIT 15
)"""

PROVIDER_RANKING_PRECISION_RECALL = f"""
WITH judged AS (
    SELECT {rounded("coalesce(total_reimbursed_amt, 0)", 0)}::BIGINT AS threshold,
        (potential_fraud_label = 'Yes')::INT AS positive
    FROM ({PROVIDER_RISK_FEATURES}) WHERE potential_fraud_label IN ('Yes', 'No')
)
SELECT DISTINCT threshold, count(*) OVER best_paid AS flagged, (sum(positive) OVER best_paid)::BIGINT AS true_positives,
    avg(positive) OVER best_paid AS precision_at,
    sum(positive) OVER best_paid / nullif(sum(positive) OVER (), 0) AS recall_at
FROM judged WINDOW best_paid AS (ORDER BY threshold DESC)"""
