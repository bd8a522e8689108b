"""Restatement of product history and downstream sales tables after corrected or late-arriving snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, struct, to_json, when, xxhash64

from strata.functions.aggregates import row_count
from strata.operators.history import (
    apply_corrections,
    rebuild_history,
    get_snapshot_dates,
)
from strata.operators.point_in_time import differences, point_in_time_join
from strata.plans.reuse import scratch_tables
from strata.retail import gold, pricing, tables
from strata.retail.products import PRODUCTS, product_history
from strata.storage.warehouse import Warehouse


def restate(
    warehouse: Warehouse,
    snapshots: DataFrame,
    corrections: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Rebuild history, priced sales and category revenue from the corrected snapshots; return the affected sales.

    For each date, the correction with the highest ``delivery_no`` replaces the original snapshot. Affected
    sales can only be computed before the old history is overwritten, so they are written first, with a
    checksum of the new history. A rerun that finds a matching checksum skips that write.
    """
    dimension = product_history(warehouse)
    corrected_snapshots = apply_corrections(snapshots, corrections, PRODUCTS)
    snapshot_dates = get_snapshot_dates(corrected_snapshots, PRODUCTS)
    with scratch_tables(warehouse.spark, "restatement") as materialize:
        restated_history = materialize(
            rebuild_history(corrected_snapshots, PRODUCTS, snapshot_dates)
        )
        checksum = list(
            restated_history.agg(
                row_count(), bit_xor(xxhash64(to_json(struct("*"))))
            ).first()
        )
        if warehouse.notes(tables.RESTATED_SALES).get("checksum") != checksum:
            affected_sales = find_affected_sales(
                transactions, dimension.read(), restated_history
            )
            warehouse.replace(tables.RESTATED_SALES, affected_sales, checksum=checksum)
        dimension.replace(restated_history, snapshot_dates, snapshots)
    priced_sales = warehouse.replace(
        tables.PRICED_TRANSACTIONS,
        pricing.price_transactions(transactions, dimension.read()),
    )
    warehouse.replace(
        tables.SALES_BY_CATEGORY, gold.aggregate_by_category(priced_sales)
    )
    return warehouse.read(tables.RESTATED_SALES)


def find_affected_sales(
    transactions: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return sales whose price or category differs between two histories, with before and after values.

    The histories are diffed first, so sales are joined only once and do not need a unique key.
    """
    changed_intervals = differences(
        old_history, new_history, PRODUCTS.key, ["category", "unit_price"]
    )
    sales = point_in_time_join(
        transactions,
        changed_intervals,
        PRODUCTS.key,
        "transaction_date",
        ["transaction_id"],
    )
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("changed")
    )
    sides = ("before", "after")
    return sales.select(
        "transaction_id",
        "transaction_date",
        "product_id",
        change_type.alias("change_type"),
        *(
            col(side)[name].alias(f"{name}_{side}")
            for name in ("category", "unit_price")
            for side in sides
        ),
        *(
            pricing.compute_revenue(col(side)["unit_price"]).alias(f"revenue_{side}")
            for side in sides
        ),
    )
