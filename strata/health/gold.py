"""The four gold tables, each computed from conformed claims or beneficiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from strata.functions.aggregates import percent_of_rows, rounded_mean, row_count
from strata.functions.dates import month_start
from strata.functions.numbers import ratio
from strata.health.providers import AMOUNT

# The conditions whose prevalence is reported, with their display names.
REPORTED_CONDITIONS = {
    "diabetes": "Diabetes",
    "heart_failure": "Heart failure",
    "kidney_disease": "Kidney disease",
    "cancer": "Cancer",
}


def utilization(claims: DataFrame) -> DataFrame:
    """Aggregate claim volume, distinct patients, cost and length of stay by provider and claim type."""
    return claims.groupBy("provider_id", "claim_type").agg(
        count("claim_id").alias("total_claims"),
        count_distinct("bene_id").alias("distinct_patients"),
        F.sum(AMOUNT).alias("total_reimbursed"),
        rounded_mean(AMOUNT, 2).alias("avg_claim_amount"),
        rounded_mean("length_of_stay_days", 1).alias("avg_length_of_stay_days"),
    )


def chronic_prevalence(beneficiaries: DataFrame, states: DataFrame) -> DataFrame:
    """Compute condition prevalence and mean age by state code. State names are joined after aggregation."""
    agg_exprs = [
        row_count().alias("total_beneficiaries"),
        *(
            percent_of_rows(f"has_{name}").alias(f"pct_{name}")
            for name in REPORTED_CONDITIONS
        ),
        rounded_mean("age", 1).alias("avg_age"),
    ]
    state_metrics = beneficiaries.groupBy(
        col("state_code").alias("ssa_state_code")
    ).agg(*agg_exprs)
    with_state_names = state_metrics.join(
        states, col("ssa_state_code").try_cast("int") == col("state_number"), "left"
    )
    return with_state_names.select(
        "ssa_state_code", "state_name", *state_metrics.columns[1:]
    )


def cost_trends(claims: DataFrame) -> DataFrame:
    """Aggregate claim volume and cost by month and claim type, excluding claims without a start date."""
    return add_up_costs(monthly_costs(claims)).drop("amount_count")


def monthly_costs(claims: DataFrame) -> DataFrame:
    """Map each claim with a start date to its month and additive measures. Supports streaming DataFrames."""
    return claims.filter(col("claim_start_dt").isNotNull()).select(
        month_start("claim_start_dt").alias("claim_month"),
        "claim_type",
        col("claim_id").isNotNull().cast("int").alias("claim_count"),
        col(AMOUNT).alias("total_reimbursed"),
        col(AMOUNT).isNotNull().cast("int").alias("amount_count"),
    )


def add_up_costs(costs: DataFrame) -> DataFrame:
    """Aggregate ``monthly_costs`` rows or previously computed totals by month and claim type."""
    return costs.groupBy("claim_month", "claim_type").agg(
        *(
            F.sum(name).alias(name)
            for name in ("claim_count", "total_reimbursed", "amount_count")
        ),
        ratio(F.sum("total_reimbursed"), F.sum("amount_count"), 2).alias(
            "avg_claim_amount"
        ),
    )


def fraud_summary(claims: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Summarize providers, claims and cost by fraud label. Claims are pre-aggregated by provider before the join."""
    provider_totals = claims.groupBy("provider_id").agg(
        count("claim_id").alias("claims"),
        F.sum(AMOUNT).alias("paid"),
        count(AMOUNT).alias("amounts"),
    )
    labelled_totals = provider_totals.join(fraud_labels, "provider_id", "left")
    return labelled_totals.groupBy(col("verdict").alias("fraud_label")).agg(
        count("provider_id").alias("provider_count"),
        F.sum("claims").alias("total_claims"),
        F.sum("paid").alias("total_reimbursed"),
        ratio(F.sum("paid"), F.sum("amounts"), 2).alias("avg_claim_amount"),
    )
