"""Underwriting table definitions and the source CSV schema."""

from __future__ import annotations

from strata.sources.csv import CsvFeed
from strata.storage.catalog import Table

BRONZE_POLICY_YEARS = Table(
    "bronze_policy_years", "One policy in one year per row, as delivered"
)
SILVER_POLICY_YEARS = Table(
    "silver_policy_years",
    "Policy-years that passed the dropping rules, with risk flags and entity names",
    {"avg_claim_severity": "Amount per claim; null for a year without claims"},
)
RULE_RESULTS = Table(
    "quality_policy_year_rules",
    "Rows that passed and failed each quality rule, over all runs",
)
LOSS_BY_RISK_FACTOR = Table(
    "gold_loss_experience_by_risk_factor",
    "Claim frequency and severity per risk segment",
    {
        "is_reliable": "False for segments so small that one policy can decide their figures",
        "median_claim_severity": "Approximate median of the yearly loss, among policy-years with a claim",
    },
)
LOSS_BY_ENTITY_YEAR = Table(
    "gold_loss_experience_by_entity_year",
    "Premium, claims and severity per entity and year",
)
LOSS_RATIO = Table(
    "gold_loss_ratio_summary",
    "Claims paid as a percentage of premium collected, per entity type",
)

POLICY_YEAR_FEED = CsvFeed(
    "policy_years",
    "policy_num bigint, policy_year int, premium double, deduct int, bc_cov double, freq int, fire5 int, "
    "no_claim_credit int, entity_code int, alarm_credit int, bc_claim double",
    multi_line=False,
)
