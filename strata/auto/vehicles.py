"""Claim enrichment from an externally managed vehicle reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, count_if, lit

from strata.functions.aggregates import row_count, sum_or_zero
from strata.functions.numbers import percent
from strata.operators.joins import lookup_join

VEHICLE_JOIN_KEYS = ["auto_make", "auto_model"]


def enrich_claims(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left join vehicle class and list price onto claims. A claim with several matches yields one row per match.

    ``vehicles`` may come from ``DatabaseTable.read``. It is read lazily and is not cached.
    """
    facts = claims.select(
        "policy_number",
        *VEHICLE_JOIN_KEYS,
        "auto_year",
        "incident_severity",
        "total_claim_amount",
        "fraud_reported",
    )
    vehicle_lookup = vehicles.select(
        *VEHICLE_JOIN_KEYS, "vehicle_class", col("typical_msrp_usd").cast("double")
    )
    return lookup_join(
        facts, vehicle_lookup, VEHICLE_JOIN_KEYS, spread_by=["policy_number"]
    )


def matched_claims(enriched: DataFrame) -> DataFrame:
    """Return the enriched claims with a non-null vehicle class."""
    return enriched.filter(col("vehicle_class").isNotNull())


def match_coverage(enriched: DataFrame) -> DataFrame:
    """Return a single-row summary of how many claims and make/model pairs matched a vehicle class."""
    make_model = concat("auto_make", lit(" "), "auto_model")
    counts_by_model = enriched.groupBy(make_model.alias("make_model")).agg(
        row_count().alias("claims"), count("vehicle_class").alias("matches")
    )
    return counts_by_model.agg(
        sum_or_zero("claims").alias("total_claims"),
        sum_or_zero("matches").alias("claims_with_reference_match"),
        percent(F.sum("matches"), F.sum("claims")).alias("pct_matched"),
        count("make_model").alias("distinct_make_models"),
        count_if(col("matches") > 0).alias("matched_make_models"),
    )


def cost_by_class(enriched: DataFrame) -> DataFrame:
    """Compute the claim count and average claim amount for each known vehicle class."""
    by_class = matched_claims(enriched).groupBy("vehicle_class")
    return by_class.agg(
        row_count().alias("claim_count"),
        avg("total_claim_amount").alias("avg_claim_amount"),
    )


def unclassified_models(enriched: DataFrame) -> DataFrame:
    """Aggregate claim count and amount by unclassified make/model, to prioritize reference table additions."""
    unmatched_by_model = (
        enriched.filter(col("vehicle_class").isNull())
        .dropna(subset=VEHICLE_JOIN_KEYS)
        .groupBy(*VEHICLE_JOIN_KEYS)
    )
    return unmatched_by_model.agg(
        row_count().alias("claim_count"),
        F.sum("total_claim_amount").alias("total_claim_amount"),
    )
