"""Health table definitions and the schemas of their source files."""

from __future__ import annotations

from strata.sources.csv import CsvFeed
from strata.storage.catalog import Table

BRONZE_BENEFICIARY = Table("bronze_beneficiary", "Insured persons as delivered")
BRONZE_BENEFICIARY_TEXT = Table(
    "bronze_beneficiary_text", "Insured persons as delivered, every value kept as text"
)
BRONZE_INPATIENT = Table("bronze_inpatient", "Claims for hospital stays as delivered")
BRONZE_OUTPATIENT = Table("bronze_outpatient", "Claims for visits as delivered")
BRONZE_FRAUD_LABELS = Table(
    "bronze_fraud_labels", "Fraud verdicts on providers as delivered"
)

SILVER_BENEFICIARY = Table(
    "silver_beneficiary",
    "Insured persons with real dates, age and chronic condition flags",
    {
        "age": "Whole years on the day of the run",
        "is_deceased": "Whether a readable date of death is known",
    },
)
SILVER_CLAIMS = Table(
    "silver_claims",
    "Inpatient and outpatient claims in one layout, one row per delivered row",
    {
        "claim_type": "Inpatient or Outpatient",
        "claim_amount_reimbursed": "Amount paid by the insurer; corrections are negative",
        "length_of_stay_days": "Days from admission to discharge; null for outpatient claims",
        "provider_potential_fraud_flag": "The verdict on the provider, not on this claim; null without one",
    },
)
PROVIDER_FEATURES = Table(
    "silver_provider_ml_features",
    "One row per provider with the inputs of the fraud model",
    {
        "pct_patients_diabetes": "Fraction of the claims, not of the patients",
        "pct_patients_heart_failure": "Fraction of the claims, not of the patients",
        "potential_fraud_label": "Training label; positives are rare, so go by precision and recall",
    },
)
STATE_LOOKUP = Table("ref_state_codes", "Names of the state codes in beneficiary files")

PROVIDER_UTILIZATION = Table(
    "gold_provider_utilization_summary",
    "Claim volume, patients, cost and length of stay per provider and claim type",
    {"avg_length_of_stay_days": "Inpatient claims only"},
)
CHRONIC_PREVALENCE = Table(
    "gold_chronic_disease_prevalence",
    "Percentage of beneficiaries with each chronic condition, per state",
    {
        "ssa_state_code": "The code as delivered",
        "state_name": "Null for a code outside the lookup",
    },
)
COST_TRENDS = Table(
    "gold_claims_cost_trends",
    "Monthly claim volume and cost per claim type",
    {"claim_month": "First day of the month in which the claim started"},
)
RUNNING_COST_TRENDS = Table(
    "gold_claims_cost_trends_running",
    "Monthly claim volume and cost, updated as claims arrive",
    {
        "amount_count": "Claims with an amount, kept so that later claims can correct the mean"
    },
)
FRAUD_SUMMARY = Table(
    "gold_fraud_risk_summary",
    "Providers, claims and cost per fraud verdict",
    {"fraud_label": "Null for providers without a verdict"},
)
FRAUD_SCORES = Table(
    "gold_provider_fraud_scores",
    "Fraud score of every provider, from a model blind to its label",
)
FRAUD_MODEL_METRICS = Table(
    "gold_provider_fraud_metrics", "Quality of the fraud scores on held-out providers"
)

_CHRONIC_CONDITIONS = (
    "alzheimer heart_failure kidney_disease cancer obstr_pulmonary depression diabetes ischemic_heart osteoporosis "
    "rheumatoid_arthritis stroke"
).split()
_CLAIM_HEADER_SCHEMA = (
    "bene_id string, claim_id string, claim_start_dt string, claim_end_dt string, provider_id string, "
    "insc_claim_amt_reimbursed double, attending_physician string, operating_physician string, other_physician string"
)
_CLAIM_CODES_SCHEMA = ", ".join(
    [f"diagnosis_code_{number} string" for number in range(1, 11)]
    + [f"procedure_code_{number} string" for number in range(1, 7)]
)

# Schemas are applied by position, and inpatient and outpatient files order their columns differently.
FEEDS = {
    BRONZE_BENEFICIARY: CsvFeed(
        "beneficiaries",
        "bene_id string, dob string, dod string, gender string, race string, renal_disease_indicator string, "
        "state_code string, county_code string, months_cover_a int, months_cover_b int, "
        + "".join(f"chronic_{condition} int, " for condition in _CHRONIC_CONDITIONS)
        + "ip_annual_reimbursement double, ip_annual_deductible double, "
        "op_annual_reimbursement double, op_annual_deductible double",
    ),
    BRONZE_INPATIENT: CsvFeed(
        "inpatient_claims",
        f"{_CLAIM_HEADER_SCHEMA}, admission_dt string, admit_diagnosis_code string, deductible_amt_paid double, "
        f"discharge_dt string, diagnosis_group_code string, {_CLAIM_CODES_SCHEMA}",
    ),
    BRONZE_OUTPATIENT: CsvFeed(
        "outpatient_claims",
        f"{_CLAIM_HEADER_SCHEMA}, {_CLAIM_CODES_SCHEMA}, deductible_amt_paid double, admit_diagnosis_code string",
    ),
    BRONZE_FRAUD_LABELS: CsvFeed(
        "provider_labels", "provider_id string, potential_fraud string"
    ),
}
UNTYPED_BENEFICIARY_FEED = CsvFeed("beneficiaries")
