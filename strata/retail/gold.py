"""Gold-layer revenue summaries. Priced sales are aggregated before they are joined to stores or customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from strata.functions.aggregates import (
    money_sum,
    rounded_mean,
    rounded_money_sum,
    row_count,
)
from strata.operators.history import IS_CURRENT
from strata.operators.point_in_time import current_only_join
from strata.plans.reuse import materialize


def aggregate_by_category(priced_sales: DataFrame) -> DataFrame:
    """Aggregate transactions, units and revenue by the product's category at the time of sale."""
    return priced_sales.groupBy("category").agg(
        row_count().alias("transaction_count"),
        F.sum("quantity").alias("units_sold"),
        rounded_money_sum("revenue").alias("total_revenue"),
        rounded_mean("revenue", 2).alias("avg_transaction_revenue"),
    )


def aggregate_by_store(priced_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate transactions and revenue by store name and region. Stores are deduplicated before the join."""
    distinct_stores = stores.select("store_id", "store_name", "region").distinct()
    store_sales = _aggregate_sales(priced_sales, "store_id").join(
        distinct_stores, "store_id"
    )
    return store_sales.groupBy("store_name", "region").agg(
        F.sum("sales").alias("transaction_count"),
        rounded_money_sum("revenue").alias("total_revenue"),
    )


def aggregate_by_customer(priced_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate transactions and spend by customer, including customers with no purchases."""
    customer_spend = priced_sales.groupBy("customer_id").agg(
        count("transaction_id").alias("total_transactions"),
        rounded_money_sum("revenue").alias("total_spent"),
        rounded_mean("revenue", 2).alias("avg_transaction_value"),
    )
    distinct_customers = customers.select("customer_id", "city", "age").distinct()
    return distinct_customers.join(customer_spend, "customer_id", "left").fillna(
        {"total_transactions": 0}
    )


def compute_category_restatement(
    priced_sales: DataFrame, history: DataFrame
) -> DataFrame:
    """Break down revenue by category at the time of sale and by current category.

    A report by current category would move the revenue of reclassified products and omit discontinued ones.
    """
    product_sales = materialize(
        _aggregate_sales(priced_sales, "product_id", "category"), "product_sales"
    )
    categories = history.select(
        "product_id", col("category").alias("current_category"), IS_CURRENT
    )
    effect = (
        when(col(IS_CURRENT).isNull(), "discontinued")
        .when(col("category").eqNullSafe(col("current_category")), "unchanged")
        .otherwise("reclassified")
    )
    products = current_only_join(product_sales, categories, "product_id", "left")
    return products.groupBy("category", "current_category", effect.alias("effect")).agg(
        F.sum("sales").alias("transaction_count"),
        rounded_money_sum("revenue").alias("total_revenue"),
    )


def _aggregate_sales(priced_sales: DataFrame, *keys: str) -> DataFrame:
    return priced_sales.groupBy(*keys).agg(
        row_count().alias("sales"), money_sum("revenue").alias("revenue")
    )
