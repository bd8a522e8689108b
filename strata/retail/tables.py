"""Retail table definitions and the schemas of their source files."""

from __future__ import annotations

from strata.sources.csv import CsvFeed
from strata.storage.catalog import Table

BRONZE_CUSTOMERS = Table("bronze_customers", "Customers as delivered")
BRONZE_STORES = Table("bronze_stores", "Stores as delivered")
BRONZE_TRANSACTIONS = Table(
    "bronze_transactions", "Sales as delivered, one product per row"
)
BRONZE_PRODUCTS = Table(
    "bronze_products", "The first product snapshot, from which history starts"
)
BRONZE_PRODUCT_CHANGES = Table(
    "bronze_product_changes", "Every later product snapshot as delivered"
)
BRONZE_PRODUCT_CORRECTIONS = Table(
    "bronze_product_corrections", "Snapshots of past days that were delivered again"
)
BRONZE_PRODUCT_EXPORT = Table(
    "bronze_product_export", "The last export of current products, read back"
)

SILVER_CUSTOMERS = Table(
    "silver_customers", "Customers with their age and tenure on the day of the run"
)
SILVER_STORES = Table("silver_stores", "Stores without load columns")
SILVER_TRANSACTIONS = Table(
    "silver_transactions",
    "Sales, not priced yet",
    {"discount_pct": "A fraction, 0.1 for 10%"},
)
PRODUCT_HISTORY = Table(
    "silver_dim_products",
    "Every version of every product",
    {
        "product_sk": "Identifies one version",
        "effective_start_date": "The first day of the version",
        "effective_end_date": "The first day after the version; null while it is open",
    },
)
PRICED_TRANSACTIONS = Table(
    "silver_transactions_enriched",
    "Sales with the product's attributes and price as of the day of sale",
    {"revenue": "Quantity times price, less the discount"},
)
PRICED_ARRIVALS = Table(
    "silver_transactions_priced",
    "Sales priced as of their own day, appended as they arrive",
)
RESTATED_SALES = Table(
    "silver_restated_sales",
    "The sales that the last restatement priced or classified differently",
    {
        "change_type": "added: priced only afterwards; removed: only before; changed: both times"
    },
)

SALES_BY_CATEGORY = Table(
    "gold_sales_by_category",
    "Transactions, units and revenue per category as of the sale",
)
SALES_BY_STORE = Table(
    "gold_sales_by_store", "Transactions and revenue per store name and region"
)
CUSTOMER_SUMMARY = Table(
    "gold_customer_summary",
    "Purchases and spend per customer, those without any included",
)
PRICE_HISTORY_IMPACT = Table(
    "gold_price_history_impact",
    "For changed and discontinued products, revenue at the price of the sale beside revenue at today's price",
    {
        "revenue_discrepancy": "What pricing by current versions would miss; negative where it would overstate"
    },
)

PRODUCT_COLUMNS = "product_id string, product_name string, category string, subcategory string, unit_price double, cost_price double"
_SNAPSHOT_COLUMNS = f"line_id bigint, extract_date date, {PRODUCT_COLUMNS}"

# Subsequent snapshots use a separate directory so they are never mistaken for the initial load.
FEEDS = {
    BRONZE_CUSTOMERS: CsvFeed(
        "master_data",
        "customer_id string, first_name string, last_name string, gender string, birth_date date, city string, "
        "join_date date",
        "Customers*.csv",
        multi_line=False,
    ),
    BRONZE_STORES: CsvFeed(
        "master_data",
        "store_id string, store_name string, city string, region string",
        "Stores*.csv",
        multi_line=False,
    ),
    BRONZE_TRANSACTIONS: CsvFeed(
        "transactions",
        "transaction_id string, transaction_date date, customer_id string, product_id string, store_id string, "
        "quantity int, discount double, payment_method string",
    ),
    BRONZE_PRODUCTS: CsvFeed("products", _SNAPSHOT_COLUMNS),
    BRONZE_PRODUCT_CHANGES: CsvFeed("product_changes", _SNAPSHOT_COLUMNS),
    BRONZE_PRODUCT_CORRECTIONS: CsvFeed(
        "product_corrections",
        f"line_id bigint, extract_date date, delivery_no int, {PRODUCT_COLUMNS}",
    ),
}
