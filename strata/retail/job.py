"""The daily retail job and the one-time product history backfill that precedes it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from strata.operators.integrity import compute_control_totals
from strata.operators.point_in_time import find_volatile_entities
from strata.plans.concurrency import map_concurrently, run_concurrently
from strata.retail import gold, master_data, pricing, tables
from strata.retail.products import product_history
from strata.retail.restatement import restate
from strata.storage.catalog import Table
from strata.storage.files import HadoopFileSystem
from strata.storage.warehouse import Warehouse
from strata.streaming.ingest import ingest_csv, ingest_csv_feeds
from strata.streaming.sinks import append_each_batch, stream_table

# Tables to reconcile, each mapped to the column that sums to total revenue, if it has one.
_REVENUE_COLUMNS = {
    tables.BRONZE_CUSTOMERS: None,
    tables.BRONZE_STORES: None,
    tables.BRONZE_TRANSACTIONS: None,
    tables.PRODUCT_HISTORY: None,
    tables.PRICED_TRANSACTIONS: "revenue",
    tables.SALES_BY_CATEGORY: "total_revenue",
    tables.SALES_BY_STORE: None,
    tables.CUSTOMER_SUMMARY: None,
    tables.PRICE_HISTORY_IMPACT: None,
}


def run_job(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: date,
    splittable: Collection[str] = (),
) -> None:
    """Update the silver tables and product history concurrently, then price sales and overwrite the gold tables."""
    transactions, history = run_concurrently(
        warehouse.spark,
        lambda: _update_silver(warehouse, landing_dir, as_of, splittable),
        lambda: _update_history(warehouse, landing_dir),
    )
    priced_sales = warehouse.replace(
        tables.PRICED_TRANSACTIONS, pricing.price_transactions(transactions, history)
    )
    warehouse.replace_all(
        {
            tables.SALES_BY_CATEGORY: gold.aggregate_by_category(priced_sales),
            **_build_remaining_gold_tables(warehouse),
        }
    )


def run_restatement(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Ingest corrected and late-arriving snapshots and restate the downstream tables.

    Returns the sales whose price or category changed.
    """
    snapshots = _load_all_snapshots(warehouse, landing_dir)
    corrections = _ingest_snapshots(
        warehouse, tables.BRONZE_PRODUCT_CORRECTIONS, landing_dir
    )
    affected_sales = restate(
        warehouse, snapshots, corrections, warehouse.read(tables.SILVER_TRANSACTIONS)
    )
    warehouse.replace_all(_build_remaining_gold_tables(warehouse))
    return affected_sales


def backfill_history(warehouse: Warehouse, landing_dir: str) -> None:
    """Backfill product history from the initial load, overwriting any existing history.

    The daily job backfills only if no history exists yet.
    """
    initial_load = ingest_csv(
        warehouse,
        tables.BRONZE_PRODUCTS,
        tables.FEEDS[tables.BRONZE_PRODUCTS],
        landing_dir,
    )
    product_history(warehouse).backfill(initial_load)


def run_sales_update(
    warehouse: Warehouse, landing_dir: str, splittable: Collection[str] = ()
) -> DataFrame:
    """Incrementally ingest new sales files and price only the new sales; for use between daily runs."""
    sales_table = tables.BRONZE_TRANSACTIONS
    ingest_csv_feeds(
        warehouse, {sales_table: tables.FEEDS[sales_table]}, landing_dir, splittable
    )
    return price_arriving_sales(warehouse, stream_table(warehouse, sales_table))


def price_arriving_sales(
    warehouse: Warehouse, raw_transactions: DataFrame
) -> DataFrame:
    """Price a stream's new sales as of their transaction date, append them and return the target table.

    Each micro-batch rereads the stored product history to pick up the latest merge.
    """
    history = product_history(warehouse)
    sales = pricing.conform_transactions(raw_transactions)
    volatile = find_volatile_entities(history.read(), history.dimension.key)
    return append_each_batch(
        warehouse,
        tables.PRICED_ARRIVALS,
        sales,
        lambda batch: pricing.price_arrivals(batch, history.read(), volatile),
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the job's main tables, and total revenue for the two whose totals must match."""
    sources = {
        table.name: (warehouse.read(table), column)
        for table, column in _REVENUE_COLUMNS.items()
    }
    return compute_control_totals(sources, "total_revenue")


def _update_silver(
    warehouse: Warehouse, landing_dir: str, as_of: date, splittable: Collection[str]
) -> DataFrame:
    """Rebuild the silver customer, store and transaction tables, and return the transactions."""
    sources = (
        tables.BRONZE_CUSTOMERS,
        tables.BRONZE_STORES,
        tables.BRONZE_TRANSACTIONS,
    )
    bronze = ingest_csv_feeds(
        warehouse,
        {table: tables.FEEDS[table] for table in sources},
        landing_dir,
        splittable,
    )
    *_, transactions = warehouse.replace_all(
        {
            tables.SILVER_CUSTOMERS: master_data.conform_customers(
                bronze[tables.BRONZE_CUSTOMERS], as_of
            ),
            tables.SILVER_STORES: master_data.conform_stores(
                bronze[tables.BRONZE_STORES]
            ),
            tables.SILVER_TRANSACTIONS: pricing.conform_transactions(
                bronze[tables.BRONZE_TRANSACTIONS]
            ),
        }
    )
    return transactions


def _update_history(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    history = product_history(warehouse)
    snapshots = _load_all_snapshots(warehouse, landing_dir)
    if history.merged_through() is None:
        history.backfill(warehouse.read(tables.BRONZE_PRODUCTS))
    history.merge_new_snapshots(snapshots)
    return history.read()


def _load_all_snapshots(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Ingest and union the initial load, whose files may still be arriving, and all later snapshots."""
    sources = (tables.BRONZE_PRODUCTS, tables.BRONZE_PRODUCT_CHANGES)
    initial_load, later_snapshots = map_concurrently(
        warehouse.spark,
        lambda table: _ingest_snapshots(warehouse, table, landing_dir),
        sources,
    )
    return initial_load.unionByName(later_snapshots)


def _ingest_snapshots(
    warehouse: Warehouse, table: Table, landing_dir: str
) -> DataFrame:
    # The feed's folder may not exist until its first snapshot arrives.
    HadoopFileSystem(warehouse.spark, landing_dir).make_folder(
        tables.FEEDS[table].path(landing_dir)
    )
    return ingest_csv(warehouse, table, tables.FEEDS[table], landing_dir)


def _build_remaining_gold_tables(warehouse: Warehouse) -> dict[Table, DataFrame]:
    priced_sales = warehouse.read(tables.PRICED_TRANSACTIONS)
    return {
        tables.SALES_BY_STORE: gold.aggregate_by_store(
            priced_sales, warehouse.read(tables.SILVER_STORES)
        ),
        tables.CUSTOMER_SUMMARY: gold.aggregate_by_customer(
            priced_sales, warehouse.read(tables.SILVER_CUSTOMERS)
        ),
        tables.PRICE_HISTORY_IMPACT: pricing.compute_price_history_impact(
            priced_sales, warehouse.read(tables.PRODUCT_HISTORY)
        ),
    }
