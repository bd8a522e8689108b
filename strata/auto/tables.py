"""Auto claim table definitions and the source CSV schema."""

from __future__ import annotations

from strata.auto.claims import CLEANED_COLUMNS
from strata.sources.csv import CsvFeed
from strata.storage.catalog import Table

BRONZE_CLAIMS = Table("bronze_claims", "Auto claims as delivered")
SILVER_CLAIMS = Table(
    "silver_claims",
    "Auto claims without the empty trailing column and with real nulls for unknown incident details",
    {name: "Null where the source file says '?'" for name in CLEANED_COLUMNS},
)
BY_SEVERITY = Table(
    "gold_claims_by_severity",
    "Claim volume, cost and reported fraud per incident severity",
)
FRAUD_BY_STATE_OCCUPATION = Table(
    "gold_fraud_risk_summary",
    "Reported fraud per policy state and occupation, for drill-down",
    {"is_reliable": "False for groups with too few claims to trust their rate"},
)
FRAUD_BY_STATE = Table(
    "gold_fraud_risk_by_state", "Reported fraud and mean claim per policy state"
)
ENRICHED_CLAIMS = Table(
    "gold_claims_enriched_with_vehicle_reference",
    "Every claim with the class and list price of its vehicle",
    {"vehicle_class": "Null where the vehicle table lacks the make and model"},
)
FRAUD_SCORES = Table(
    "gold_claim_fraud_scores",
    "Fraud score of every recent claim, learned from earlier claims",
)
FRAUD_MODEL_METRICS = Table(
    "gold_claim_fraud_metrics",
    "Quality of the fraud scores on the recent, labelled claims",
)

# Every line has a trailing comma, which produces a 40th column that is always empty.
CLAIM_FEED = CsvFeed(
    "auto_claims",
    "months_as_customer int, age int, policy_number bigint, policy_bind_date date, policy_state string, "
    "policy_csl string, policy_deductable int, policy_annual_premium double, umbrella_limit int, insured_zip int, "
    "insured_sex string, insured_education_level string, insured_occupation string, insured_hobbies string, "
    "insured_relationship string, capital_gains int, capital_loss int, incident_date date, incident_type string, "
    "collision_type string, incident_severity string, authorities_contacted string, incident_state string, "
    "incident_city string, incident_location string, incident_hour_of_the_day int, number_of_vehicles_involved int, "
    "property_damage string, bodily_injuries int, witnesses int, police_report_available string, "
    "total_claim_amount int, injury_claim int, property_claim int, vehicle_claim int, auto_make string, "
    "auto_model string, auto_year int, fraud_reported string, _c39 string",
)
