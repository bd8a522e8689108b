"""Ad hoc retail queries over a directory of raw Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strata.functions.dates import REPORTING_DATE
from strata.operators.history import (
    END,
    IS_CURRENT,
    START_DATE,
    rebuild_history,
    get_snapshot,
)
from strata.operators.history_checks import audit_history, compute_merge_metrics
from strata.plans.reuse import materialize
from strata.retail import gold, job, master_data, pricing, products, reports, tables
from strata.retail.products import PRODUCTS, PRODUCTS_TRACK_ALL_CHANGES
from strata.retail.restatement import restate
from strata.session import new_work_folder
from strata.sources.datasets import read_dataset, stream_dataset
from strata.sources.landing import build_file_inventory
from strata.storage.dimension import StoredDimension
from strata.storage.warehouse import Warehouse, store_result


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, header and row counts of each landed file, flagging exports with only empty rows."""
    return build_file_inventory(_read_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lines that a permissive load would silently parse as nulls, with the reason for each."""
    return master_data.find_malformed_customer_lines(_read_lines(spark, data_dir))


def silver_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers with their age and tenure."""
    return store_result(
        tables.SILVER_CUSTOMERS, _load_customers(spark, data_dir, as_of)
    )


def product_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after its initial load, backdated to cover all earlier sales."""
    return _backfill_dimension(_read_extracts(spark, data_dir)).read()


def product_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product dimension after incrementally merging each subsequent snapshot."""
    return _merge_snapshots(_read_extracts(spark, data_dir)).read()


def product_history_same_day_correction(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the stored dimension with each day's corrections merged right after its original snapshot."""
    dimension = products.product_history(Warehouse.scratch(spark, "retail"))
    dimension.replay_deliveries(
        _read_extracts(spark, data_dir),
        read_dataset(spark, data_dir, "product_corrections"),
    )
    columns = [
        "product_sk",
        "product_id",
        "version_no",
        *PRODUCTS.attributes,
        START_DATE,
        END,
        IS_CURRENT,
    ]
    return dimension.numbered().select(
        *columns, col(START_DATE).eqNullSafe(col(END)).alias("is_zero_length")
    )


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price or category changes when stored history is restated from corrected snapshots."""
    extracts = _read_extracts(spark, data_dir)
    transactions = _load_transactions(spark, data_dir)
    dimension = _rebuild_dimension(extracts)
    dimension.warehouse.replace(
        tables.PRICED_TRANSACTIONS,
        pricing.price_transactions(transactions, dimension.read()),
    )
    return restate(
        dimension.warehouse,
        extracts,
        read_dataset(spark, data_dir, "product_corrections"),
        transactions,
    )


def product_history_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product history in which renames and changes to or from null also create new versions."""
    return rebuild_history(_read_extracts(spark, data_dir), PRODUCTS_TRACK_ALL_CHANGES)


def product_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open versions, overlaps, gaps and overall validity for each product in the stored dimension."""
    extracts = _read_extracts(spark, data_dir)
    dimension = _merge_snapshots(extracts)
    return audit_history(
        dimension.read(),
        get_snapshot(extracts, PRODUCTS, dimension.merged_through()),
        PRODUCTS.key,
    )


def product_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merge metrics for each snapshot, including an idempotency check."""
    extracts = _read_extracts(spark, data_dir)
    return compute_merge_metrics(_merge_snapshots(extracts).read(), extracts, PRODUCTS)


def product_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current products to CSV and read them back."""
    dimension = _rebuild_dimension(_read_extracts(spark, data_dir))
    return products.export_current_products(
        dimension.warehouse, dimension.current(), new_work_folder(spark, "outbox")
    )


def transactions_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its revenue and the product version valid on the transaction date."""
    history = _materialize_history(spark, data_dir, *PRODUCTS.attributes)
    return store_result(
        tables.PRICED_TRANSACTIONS,
        pricing.price_transactions(_load_transactions(spark, data_dir), history),
    )


def transactions_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching product version, with the reason for each."""
    return pricing.find_unpriced_transactions(
        _load_transactions(spark, data_dir), _materialize_history(spark, data_dir)
    )


def transactions_priced_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price streaming sales as of their transaction date, so late-arriving sales get the historical price."""
    dimension = _rebuild_dimension(_read_extracts(spark, data_dir))
    transaction_stream = stream_dataset(spark, data_dir, "retail_transactions")
    return job.price_arriving_sales(dimension.warehouse, transaction_stream)


def price_history_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current-price revenue with point-in-time revenue for changed and discontinued products."""
    return store_result(
        tables.PRICE_HISTORY_IMPACT, _compute_price_impact(spark, data_dir)
    )


def price_impact_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history impact in long format for charting, with two rows per product."""
    return reports.unpivot_price_impact(_compute_price_impact(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, units and revenue by category, using the category and price as of the sale."""
    return store_result(
        tables.SALES_BY_CATEGORY,
        gold.aggregate_by_category(_price_transactions(spark, data_dir, "category")),
    )


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that a report without product history would recategorize or drop."""
    history = _materialize_history(spark, data_dir, "category", "unit_price")
    return gold.compute_category_restatement(
        pricing.add_revenue(_load_transactions(spark, data_dir), history, "category"),
        history,
    )


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions and revenue by store name and region."""
    stores = master_data.parse_store_lines(_read_lines(spark, data_dir))
    return store_result(
        tables.SALES_BY_STORE,
        gold.aggregate_by_store(_price_transactions(spark, data_dir), stores),
    )


def customer_spend_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate purchases and spend by customer, including customers with no purchases."""
    summary = gold.aggregate_by_customer(
        _price_transactions(spark, data_dir), _load_customers(spark, data_dir, as_of)
    )
    return store_result(tables.CUSTOMER_SUMMARY, summary)


def top_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The 20 customers who spent the most."""
    return reports.top_customers(
        gold.aggregate_by_customer(
            _price_transactions(spark, data_dir),
            _load_customers(spark, data_dir, as_of),
        )
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "retail_files")


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "product_extracts")


def _load_customers(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return master_data.conform_customers(
        master_data.parse_customer_lines(_read_lines(spark, data_dir)), as_of
    )


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.conform_transactions(
        read_dataset(spark, data_dir, "retail_transactions")
    )


def _backfill_dimension(extracts: DataFrame) -> StoredDimension:
    dimension = products.product_history(
        Warehouse.scratch(extracts.sparkSession, "retail")
    )
    dimension.backfill(extracts)
    return dimension


def _merge_snapshots(extracts: DataFrame) -> StoredDimension:
    dimension = _backfill_dimension(extracts)
    dimension.merge_new_snapshots(extracts)
    return dimension


def _rebuild_dimension(extracts: DataFrame) -> StoredDimension:
    """Build the same dimension as ``_merge_snapshots`` in a single pass over all snapshots."""
    dimension = products.product_history(
        Warehouse.scratch(extracts.sparkSession, "retail")
    )
    dimension.rebuild(extracts)
    return dimension


def _materialize_history(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Materialize selected attributes of every version so the downstream join has size statistics."""
    history = rebuild_history(_read_extracts(spark, data_dir), PRODUCTS)
    return materialize(
        history.select(PRODUCTS.key, START_DATE, END, IS_CURRENT, *attributes),
        "product_history",
    )


def _price_transactions(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    history = _materialize_history(spark, data_dir, "unit_price", *attributes)
    return pricing.add_revenue(
        _load_transactions(spark, data_dir), history, *attributes
    )


def _compute_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    history = _materialize_history(spark, data_dir, "product_name", "unit_price")
    priced_sales = pricing.add_revenue(
        _load_transactions(spark, data_dir), history, "product_name"
    )
    return pricing.compute_price_history_impact(
        priced_sales.withColumnRenamed("unit_price", "price_at_time_of_sale"), history
    )
