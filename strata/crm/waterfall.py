"""Waterfall of changes in open deal value between extraction runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from strata.crm.silver import LOST, VERSION_ORDER_COLUMNS, WON, is_live
from strata.crm.tables import OPPORTUNITY
from strata.functions.aggregates import row_count, sum_or_zero
from strata.functions.codes import decode

_EXITS = ("won", "lost", "deleted")
_MOVEMENTS = ("entered", "revalued", *_EXITS)

# Balances are running sums of movements. Decimals avoid floating-point drift, so entries and exits cancel exactly.
_AMOUNT_TYPE = "decimal(36,10)"


def open_deal_waterfall(versions: DataFrame) -> DataFrame:
    """Return seven rows per run: the opening balance, the five movement types and the closing balance.

    Each version is compared with its deal's previous state, so the cost does not grow with the number of runs.
    """

    def sum_for(column: str, *movements: str) -> Column:
        return sum_or_zero(when(col("movement").isin(*movements), col(column)))

    # Aggregate to one row per run before computing running balances.
    by_run = (
        versions.select("run_no")
        .distinct()
        .join(_aggregate_movements(versions), "run_no", "left")
        .groupBy("run_no")
    )
    net_deals = sum_for("deals", "entered") - sum_for("deals", *_EXITS)
    net_amount = sum_for("amount", *_MOVEMENTS)
    closing_deals, closing_amount = (
        F.sum(net).over(Window.orderBy("run_no")) for net in (net_deals, net_amount)
    )
    line_items = {
        "opening": (
            closing_deals - net_deals,
            closing_amount.cast(_AMOUNT_TYPE) - net_amount.cast(_AMOUNT_TYPE),
        ),
        **{
            movement: (sum_for("deals", movement), sum_for("amount", movement))
            for movement in _MOVEMENTS
        },
        "closing": (closing_deals, closing_amount),
    }
    line_structs = [
        struct(
            lit(name).alias("movement"),
            count.alias("deal_count"),
            amount.cast("double").alias("total_amount"),
        )
        for name, (count, amount) in line_items.items()
    ]
    return by_run.agg(array(*line_structs).alias("lines")).select(
        "run_no", inline("lines")
    )


def _aggregate_movements(versions: DataFrame) -> DataFrame:
    """Aggregate deal count and signed amount per run and movement. Late-arriving older versions cause no movement."""
    status = when(
        is_live(), decode("stage_name", {WON: "won", LOST: "lost"}, default="open")
    ).otherwise("deleted")
    open_amount = (
        when(status == "open", zeroifnull("amount")).otherwise(0).cast(_AMOUNT_TYPE)
    )
    state = struct(
        *VERSION_ORDER_COLUMNS, status.alias("status"), open_amount.alias("value")
    ).alias("state")
    history = (
        versions.filter(col("object_name") == OPPORTUNITY)
        .select("record_id", "run_no", state)
        .distinct()
    )
    deal_window = Window.partitionBy("record_id").orderBy("run_no")
    previous_state = F.max("state").over(
        deal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    history = history.withColumn("before", previous_state).withColumn(
        "after", greatest("before", "state")
    )

    was_open = col("before.status").eqNullSafe("open")
    is_open = col("after.status") == "open"
    amount_delta = col("after.value") - zeroifnull("before.value")
    movement = (
        when(was_open & is_open, when(amount_delta != 0, "revalued"))
        .when(is_open, "entered")
        .when(was_open, col("after.status"))
    )
    grouped = history.groupBy("run_no", movement.alias("movement"))
    return grouped.agg(row_count().alias("deals"), F.sum(amount_delta).alias("amount"))
