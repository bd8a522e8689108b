"""Gold revenue tables built from silver opportunities. Every rate is reported with its denominator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    struct,
    when,
)

from strata.crm.silver import LOST, VERSION_ORDER_COLUMNS, WON, is_live
from strata.crm.tables import OPPORTUNITY
from strata.functions.aggregates import (
    percent_of_rows,
    rounded_mean,
    row_count,
    sum_where,
)
from strata.functions.codes import decode
from strata.functions.dates import iso_timestamp, month_start, utc_date
from strata.functions.numbers import round_half_away
from strata.operators.distributions import summarize_histogram
from strata.operators.rollups import Grain, explode_by_grain

# The stages of the sales process, in order.
STAGES = (
    "Prospecting",
    "Qualification",
    "Needs Analysis",
    "Value Proposition",
    "Id. Decision Makers",
    "Perception Analysis",
    "Proposal/Price Quote",
    "Negotiation/Review",
    WON,
    LOST,
)
UNKNOWN_STAGE_ORDER = 99


def funnel(opportunities: DataFrame) -> DataFrame:
    """Aggregate deal count and value per stage. Also count null amounts, which are common in early stages."""
    stage_order = {stage: position for position, stage in enumerate(STAGES, start=1)}
    return opportunities.groupBy("stage").agg(
        decode("stage", stage_order, default=UNKNOWN_STAGE_ORDER).alias("stage_order"),
        decode("stage", {WON: WON, LOST: LOST}, default="Open").alias("stage_type"),
        row_count().alias("opportunity_count"),
        F.sum("amount").alias("total_amount"),
        rounded_mean("amount", 2).alias("avg_amount"),
        count_if(col("amount").isNull()).alias("opportunities_missing_amount"),
    )


def stage_transitions(versions: DataFrame) -> DataFrame:
    """Compute the count and median days in stage for each stage transition, from the full version history.

    A deal's stage entry date is the UTC date of its first live version in that stage.
    """
    deals = versions.filter((col("object_name") == OPPORTUNITY) & is_live())
    history = deals.select("record_id", *VERSION_ORDER_COLUMNS, "stage_name").distinct()
    version_window = Window.partitionBy("record_id").orderBy(*VERSION_ORDER_COLUMNS)
    stage = struct("stage_name")
    modified_date = utc_date(iso_timestamp("system_modstamp"))
    entries = history.withColumn(
        "is_entry", ~lag(stage).over(version_window).eqNullSafe(stage)
    ).filter("is_entry")
    transitions = entries.withColumn("day", modified_date).select(
        lag(stage).over(version_window).alias("left"),
        col("stage_name").alias("to_stage"),
        datediff("day", lag("day").over(version_window)).alias("days"),
    )
    grouped = transitions.dropna(subset="left").groupBy(
        col("left.stage_name").alias("from_stage"), "to_stage", "days"
    )
    return summarize_histogram(
        grouped.count(), ["from_stage", "to_stage"], "days", "count"
    ).select(
        "from_stage",
        "to_stage",
        col("row_count").alias("move_count"),
        col("median").alias("median_days_in_stage"),
    )


def win_rate_by_lead_source(opportunities: DataFrame) -> DataFrame:
    """Aggregate closed deal outcomes per lead source."""
    return (
        opportunities.filter("is_closed")
        .groupBy(_lead_source())
        .agg(*_outcome_aggregates())
    )


def rep_performance(opportunities: DataFrame) -> DataFrame:
    """Aggregate closed deal outcomes and average won deal size per sales rep."""
    avg_won_size = rounded_mean(when(col("is_won"), col("amount")), 2).alias(
        "avg_won_deal_size"
    )
    return (
        opportunities.filter("is_closed")
        .groupBy("sales_rep")
        .agg(*_outcome_aggregates(), avg_won_size)
    )


def velocity(opportunities: DataFrame) -> DataFrame:
    """Summarize days from creation to close for won deals: overall, per sales rep and per lead source.

    The exact median is computed from a histogram of cycle lengths, which avoids collecting each group's deals.
    """
    won_deals = opportunities.filter("is_won").select(
        "sales_rep",
        _lead_source(),
        datediff("close_date", utc_date("created_at")).alias("days"),
        lit(1).alias("deal"),
    )
    grains = [
        Grain("Overall"),
        Grain("Sales Rep", "sales_rep"),
        Grain("Lead Source", "lead_source"),
    ]
    histogram = (
        explode_by_grain(won_deals, grains)
        .groupBy("grain", "member", "days")
        .agg(count("deal").alias("deals"))
    )
    return summarize_histogram(histogram, ["grain", "member"], "days", "deals").select(
        col("grain").alias("dimension"),
        when(col("grain") == "Overall", "All")
        .otherwise(col("member"))
        .alias("dimension_value"),
        col("row_count").alias("won_count"),
        round_half_away("mean", 1).alias("avg_cycle_days"),
        col("median").alias("median_cycle_days"),
        col("minimum").alias("min_cycle_days"),
        col("maximum").alias("max_cycle_days"),
    )


def bookings(opportunities: DataFrame) -> DataFrame:
    """Aggregate won deal count and value per close month. Deals without a close date have a null month."""
    by_month = opportunities.filter("is_won").groupBy(
        month_start("close_date").alias("booking_month")
    )
    return by_month.agg(
        row_count().alias("deals_won"),
        F.sum("amount").alias("bookings_amount"),
        rounded_mean("amount", 2).alias("avg_deal_size"),
    )


def _lead_source() -> Column:
    return coalesce("lead_source", lit("(none)")).alias("lead_source")


def _outcome_aggregates() -> list[Column]:
    return [
        row_count().alias("closed_count"),
        count_if("is_won").alias("won_count"),
        percent_of_rows("is_won").alias("win_rate_pct"),
        sum_where(col("is_won"), "amount").alias("won_amount"),
    ]
