"""Chart-ready results, computed from the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc

from strata.functions.aggregates import row_count
from strata.functions.codes import decode
from strata.functions.numbers import round_half_away
from strata.health import tables
from strata.health.gold import REPORTED_CONDITIONS
from strata.health.providers import AMOUNT
from strata.health.silver import INPATIENT
from strata.operators.ranking import get_top_n
from strata.storage.warehouse import Warehouse

_STATE_COLUMNS = ["ssa_state_code", "state_name", "total_beneficiaries"]


def dashboard(
    warehouse: Warehouse, condition: str = "diabetes"
) -> dict[str, DataFrame]:
    """Return chart data keyed by title and sorted for display. The state charts show the given ``condition``."""
    costs = warehouse.read(tables.COST_TRENDS)
    prevalence = warehouse.read(tables.CHRONIC_PREVALENCE)
    claim_types = claim_type_overview(
        warehouse.read(tables.PROVIDER_UTILIZATION), costs
    )
    top_state_rates = top_state_conditions(prevalence).filter(
        col("condition_name") == REPORTED_CONDITIONS[condition]
    )
    return {
        "Monthly cost": costs.orderBy("claim_month", "claim_type"),
        "Providers by fraud verdict": warehouse.read(tables.FRAUD_SUMMARY).orderBy(
            desc("provider_count")
        ),
        "Claim types": claim_types.orderBy("display_order"),
        "States with the highest prevalence": top_states(prevalence, condition),
        "States with the most chronic illness": top_state_rates.orderBy(
            desc("prevalence_pct")
        ),
    }


def claim_type_overview(utilization: DataFrame, cost_trends: DataFrame) -> DataFrame:
    """Summarize volume, cost and months covered for each claim type.

    ``avg_of_provider_averages`` weights all providers equally, regardless of claim volume.
    """
    totals = utilization.groupBy("claim_type").agg(
        decode("claim_type", {INPATIENT: 1}, default=2).alias("display_order"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("total_reimbursed").alias("total_reimbursed"),
        avg("avg_claim_amount").alias("avg_of_provider_averages"),
    )
    month_coverage = cost_trends.groupBy("claim_type").agg(
        F.min("claim_month").alias("earliest_month"),
        F.max("claim_month").alias("latest_month"),
        row_count().alias("month_count"),
    )
    return totals.join(month_coverage, "claim_type", "left").fillna({"month_count": 0})


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Find claims that appear more than once. Silver does not deduplicate claims, so totals include every copy.

    ``counted_in_excess`` is the sum of a claim's amounts minus its highest amount.
    """
    grouped_claims = claims.filter(col("claim_id").isNotNull()).groupBy(
        "claim_type", "claim_id"
    )
    return grouped_claims.agg(
        row_count().alias("deliveries"),
        F.min(AMOUNT).alias("lowest_amount"),
        F.max(AMOUNT).alias("highest_amount"),
        round_half_away(F.sum(AMOUNT) - F.max(AMOUNT), 2).alias("counted_in_excess"),
    ).filter(col("deliveries") > 1)


def top_states(prevalence: DataFrame, condition: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` states by prevalence of ``condition``, ranked from 1."""
    rate_col = f"pct_{condition}"
    order_by = [desc(rate_col), asc_nulls_last("ssa_state_code")]
    return get_top_n(
        prevalence.select(*_STATE_COLUMNS, rate_col), order_by, n, "state_rank"
    )


def top_state_conditions(prevalence: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` states by summed prevalence, unpivoted to one row per state and condition."""
    combined_rate = sum(
        col(f"pct_{name}").cast("decimal(4,1)") for name in REPORTED_CONDITIONS
    )
    top_n_states = prevalence.orderBy(
        combined_rate.desc(), asc_nulls_last("ssa_state_code")
    ).limit(n)
    rate_cols = [
        col(f"pct_{name}").alias(display_name)
        for name, display_name in REPORTED_CONDITIONS.items()
    ]
    return top_n_states.unpivot(
        _STATE_COLUMNS, rate_cols, "condition_name", "prevalence_pct"
    )
