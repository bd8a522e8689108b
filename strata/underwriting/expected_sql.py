"""Reference SQL for the expected results of the underwriting queries, over the raw table."""

from __future__ import annotations

from strata.functions.expected_sql import count_where, rounded

_IS_VALID = "policy_num IS NOT NULL AND policy_year BETWEEN 2000 AND 2020"
_ENTITY_TYPE_EXPR = """CASE entity_code WHEN 1 THEN 'Village' WHEN 2 THEN 'City' WHEN 3 THEN 'County' WHEN 4 THEN 'Misc'
    WHEN 5 THEN 'School' WHEN 6 THEN 'Town' ELSE 'Unknown' END"""
_SEGMENT_COLUMNS = "is_low_fire_class, has_no_claim_credit, alarm_credit_pct"
_CLAIM_AGGREGATES = (
    "sum(claim_count)::BIGINT AS total_claims, sum(claim_amount) AS total_claim_amount"
)
_SEVERITY_EXPR = rounded("sum(claim_amount) / nullif(sum(claim_count), 0)", 2)

SILVER_POLICY_YEARS = f"""
SELECT policy_num, policy_year, premium, deduct AS deductible, bc_cov AS coverage_amount, {_ENTITY_TYPE_EXPR} AS entity_type,
    alarm_credit AS alarm_credit_pct, fire5 = 1 AS is_low_fire_class, no_claim_credit = 1 AS has_no_claim_credit,
    freq AS claim_count, bc_claim AS claim_amount, freq > 0 AS has_claim,
    CASE WHEN freq > 0 THEN {rounded("bc_claim / freq", 2)} END AS avg_claim_severity
FROM policy_years WHERE {_IS_VALID}"""

POLICY_RULE_REPORT = " UNION ALL ".join(
    f"""
SELECT '{name}' AS rule_name, '{action}' AS on_failure, {count_where(condition)} AS passed_rows,
    {count_where(f"({condition}) IS NOT TRUE")} AS failed_rows,
    {count_where(f"({condition}) IS NOT TRUE AND {_IS_VALID}")} AS failed_rows_kept
FROM policy_years"""
    for name, action, condition in [
        ("valid_policy_num", "drop", "policy_num IS NOT NULL"),
        ("valid_year", "drop", "policy_year BETWEEN 2000 AND 2020"),
        ("non_negative_premium", "warn", "premium >= 0"),
        ("non_negative_claim", "warn", "bc_claim >= 0"),
    ]
)

# Excludes the approximate median, which has no single expected value.
EXACT_LOSS_BY_RISK_FACTOR = f"""
SELECT {_SEGMENT_COLUMNS}, count(*) AS policy_year_count, count(*) >= 50 AS is_reliable, {_CLAIM_AGGREGATES},
    {_SEVERITY_EXPR} AS avg_severity, {rounded("sum(claim_count) / count(*)", 3)} AS claim_frequency_rate
FROM ({SILVER_POLICY_YEARS}) GROUP BY {_SEGMENT_COLUMNS}"""

LOSS_BY_ENTITY_YEAR = f"""
SELECT entity_type, policy_year, count(*) AS policy_count, sum(premium) AS total_premium, {_CLAIM_AGGREGATES},
    {_SEVERITY_EXPR} AS avg_severity
FROM ({SILVER_POLICY_YEARS}) GROUP BY entity_type, policy_year"""

LOSS_RATIO_BY_ENTITY = f"""
SELECT entity_type, sum(premium) AS total_premium, sum(claim_amount) AS total_claim_amount,
    {rounded("100 * sum(claim_amount) / nullif(sum(premium::DECIMAL(38, 9)), 0)", 1)} AS loss_ratio_pct
FROM ({SILVER_POLICY_YEARS}) GROUP BY entity_type"""

ENTITY_CODE_DOMAIN_CHECK = f"""
SELECT entity_code, {_ENTITY_TYPE_EXPR} AS entity_type, count(is_row) AS row_count,
    count(DISTINCT policy_num) AS distinct_policies,
    CASE WHEN entity_type = 'Unknown' THEN 'unexpected' WHEN count(is_row) = 0 THEN 'missing' ELSE 'ok' END AS finding
FROM (
    SELECT entity_code, policy_num, true AS is_row FROM policy_years
    UNION ALL
    SELECT unnest([1, 2, 3, 4, 5, 6]), NULL, NULL
) GROUP BY entity_code"""

SEGMENT_TOP_POLICIES = f"""
SELECT {_SEGMENT_COLUMNS},
    (row_number() OVER (PARTITION BY {_SEGMENT_COLUMNS} ORDER BY total_claims DESC, policy_num))::INT AS policy_rank,
    policy_num, total_claims, total_claim_amount,
    total_claims / sum(total_claims) OVER (PARTITION BY {_SEGMENT_COLUMNS}) AS share_of_claims
FROM (SELECT {_SEGMENT_COLUMNS}, policy_num, {_CLAIM_AGGREGATES} FROM ({SILVER_POLICY_YEARS}) WHERE claim_count > 0 GROUP BY ALL)
QUALIFY policy_rank <= 2"""

# The rating cells of the frequency model. The fitted rates are omitted because they are computed iteratively.
RATING_CELLS = f"""
SELECT entity_type, {_SEGMENT_COLUMNS}, count(*) AS policy_year_count, sum(claim_count)::BIGINT AS total_claims
FROM ({SILVER_POLICY_YEARS})
WHERE claim_count >= 0 AND is_low_fire_class IS NOT NULL AND has_no_claim_credit IS NOT NULL
    AND alarm_credit_pct IS NOT NULL
GROUP BY ALL"""
