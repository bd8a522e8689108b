"""Chart-ready results, computed from the gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    inline,
    lit,
    struct,
)

from strata.operators.ranking import get_top_n
from strata.retail import tables
from strata.storage.warehouse import Warehouse


def dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the data for each retail chart, keyed by title and sorted for display."""
    impact = unpivot_price_impact(warehouse.read(tables.PRICE_HISTORY_IMPACT))
    return {
        "Revenue by category": warehouse.read(tables.SALES_BY_CATEGORY).orderBy(
            desc("total_revenue")
        ),
        "Revenue by store": warehouse.read(tables.SALES_BY_STORE).orderBy(
            desc("total_revenue")
        ),
        "Revenue with and without price history": impact.orderBy(
            "product_id", "product_name", "metric_type"
        ),
        "Top customers": top_customers(warehouse.read(tables.CUSTOMER_SUMMARY)),
    }


def top_customers(customer_summary: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top customers by total spend, ranked from 1."""
    order_by = [
        desc_nulls_last("total_spent"),
        *map(asc_nulls_last, ("customer_id", "city", "age")),
    ]
    ranked = get_top_n(customer_summary, order_by, limit, "spend_rank")
    return ranked.select(
        "spend_rank", "customer_id", "city", "total_transactions", "total_spent"
    )


def unpivot_price_impact(impact: DataFrame) -> DataFrame:
    """Unpivot correct and naive revenue into rows. ``is_no_data`` distinguishes missing revenue from a true zero."""
    naive_revenue = col("naive_current_price_revenue")

    def build_metric(metric_type: str, revenue: Column, is_no_data: Column) -> Column:
        return struct(
            lit(metric_type).alias("metric_type"),
            revenue.alias("revenue"),
            is_no_data.alias("is_no_data"),
        )

    metrics = array(
        build_metric(
            "Correct (Point-in-Time)", col("correct_point_in_time_revenue"), lit(False)
        ),
        build_metric(
            "Naive (Current Price)",
            coalesce(naive_revenue, lit(0.0)),
            naive_revenue.isNull(),
        ),
    )
    return impact.select("product_id", "product_name", inline(metrics))
