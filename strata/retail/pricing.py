"""Point-in-time pricing of sales, and the revenue discrepancy from using current prices instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, zeroifnull

from strata.functions.exact import to_exact_decimal, exact_product, exact_sum
from strata.operators.history import END, IS_CURRENT, START_DATE
from strata.operators.point_in_time import point_in_time_join, find_unmatched_facts


def conform_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Select the transaction columns, dropping ingestion metadata. Supports streaming DataFrames."""
    return raw_transactions.select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        col("discount").alias("discount_pct"),
        "payment_method",
    )


def compute_revenue(price: Column) -> Column:
    """Return the revenue of a sale at ``price``, net of discount."""
    return col("quantity") * price * (1 - col("discount_pct"))


def add_revenue(
    transactions: DataFrame,
    history: DataFrame,
    *attributes: str,
    volatile: DataFrame | None = None,
) -> DataFrame:
    """Add ``unit_price``, ``revenue`` and the given product attributes as of the transaction date.

    Sales with no matching product version are dropped.
    """
    versions = history.select("product_id", START_DATE, END, "unit_price", *attributes)
    sales = point_in_time_join(
        transactions,
        versions,
        "product_id",
        "transaction_date",
        ["transaction_id"],
        volatile,
    )
    return sales.withColumn("revenue", compute_revenue(col("unit_price")))


def price_transactions(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each sale with its revenue and all product attributes as of the transaction date."""
    return add_revenue(
        transactions, history, "product_name", "category", "subcategory", "cost_price"
    ).select(
        *transactions.columns,
        "product_name",
        "category",
        "subcategory",
        col("unit_price").alias("price_at_time_of_sale"),
        col("cost_price").alias("cost_at_time_of_sale"),
        "revenue",
    )


def price_arrivals(
    transactions: DataFrame, history: DataFrame, volatile: DataFrame
) -> DataFrame:
    """Return each sale with the product version that priced it. Stateless, so sales may arrive arbitrarily late."""
    return add_revenue(transactions, history, "category", volatile=volatile).select(
        "transaction_id",
        "transaction_date",
        "product_id",
        START_DATE,
        "category",
        "unit_price",
        "revenue",
    )


def find_unpriced_transactions(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the sales dropped during pricing, each with a reason."""
    sales = transactions.select(
        "transaction_id", "transaction_date", "product_id", "quantity"
    )
    return find_unmatched_facts(
        sales, history, "product_id", "transaction_date", unknown_key="unknown_product"
    )


def compute_price_history_impact(
    priced_sales: DataFrame, history: DataFrame
) -> DataFrame:
    """Compare point-in-time revenue with current-price revenue for products that have a closed version.

    The current price is constant per product, so it is applied after aggregation to avoid joining the
    sales again. The discrepancy is the difference of two large totals, so for precision, quantities are
    summed per price and discount and then multiplied as exact decimals. A product falls back to floating
    point only if one of its values has more than 20 integer digits or is not finite.
    """
    subtotals = priced_sales.groupBy(
        "product_id",
        "product_name",
        col("price_at_time_of_sale").alias("price"),
        "discount_pct",
    )
    subtotals = subtotals.agg(
        count("transaction_id").alias("sales"), F.sum("quantity").alias("quantity")
    )
    subtotals = subtotals.withColumn(
        "units", exact_product("quantity", 1 - to_exact_decimal("discount_pct"))
    )
    approx_units = compute_revenue(lit(1.0))
    approx_revenue = compute_revenue(col("price"))
    product_sales = subtotals.withColumn(
        "correct", exact_product("units", "price")
    ).groupBy("product_id", "product_name")
    product_sales = product_sales.agg(
        F.sum("sales").alias("sales"),
        exact_sum("units", approx_units).alias("units"),
        exact_sum("correct", approx_revenue).alias("correct"),
        F.sum(approx_units).alias("rough_units"),
        F.sum(approx_revenue).alias("rough_correct"),
    )
    products = history.groupBy("product_id").agg(
        F.max(when(col(IS_CURRENT), col("unit_price"))).alias("price_now"),
        bool_or(IS_CURRENT).alias("is_listed"),
        bool_or(~col(IS_CURRENT)).alias("has_past"),
    )
    revenue = col("correct")
    approx_revenue = col("rough_correct")
    naive_revenue = exact_product("units", "price_now")
    approx_naive_revenue = col("rough_units") * col("price_now")
    discrepancy = when(approx_naive_revenue.isNull(), revenue).otherwise(
        revenue - naive_revenue
    )
    return product_sales.join(products.filter("has_past"), "product_id").select(
        "product_id",
        "product_name",
        col("sales").alias("correct_transaction_count"),
        _round_to_cents(revenue, approx_revenue).alias("correct_point_in_time_revenue"),
        when(col("is_listed"), col("sales"))
        .otherwise(0)
        .alias("naive_transaction_count"),
        _round_to_cents(naive_revenue, approx_naive_revenue).alias(
            "naive_current_price_revenue"
        ),
        _round_to_cents(
            discrepancy, approx_revenue - zeroifnull(approx_naive_revenue)
        ).alias("revenue_discrepancy"),
    )


def _round_to_cents(amount: Column, approx_amount: Column) -> Column:
    return coalesce(F.round(amount, 2).cast("double"), F.round(approx_amount, 2))
