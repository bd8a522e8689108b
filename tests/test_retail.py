"""Tests for the retail queries and the daily job."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.operators.history import merge_snapshot
from strata.retail import expected_sql as expected
from strata.retail import job, products, queries, reports, tables
from strata.sources.datasets import read_dataset
from strata.storage.dimension import HistoryError
from tests.support import (
    ParquetStreamSource,
    assert_matches_sql,
    assert_rows_equal,
    delete_last_checkpoint_commit,
    read_raw_rows,
    parametrize_with_sql,
    write_csv,
    write_text,
)


@pytest.fixture
def deliver(landing):
    """Seed one sale each of products a and b in each of three months, and return a helper that adds a landing CSV."""

    def write_landing_file(folder, *lines):
        write_text(
            landing / folder / f"{len(list(landing.rglob('*.csv')))}.csv",
            "\n".join(["header", *lines]),
        )

    write_landing_file("master_data")
    months = ("2024-12", "2025-02", "2025-03")
    write_landing_file(
        "transactions",
        *(
            f"t,{month}-15,c,{product_id},s,1,0,"
            for product_id in "ab"
            for month in months
        ),
    )
    return write_landing_file


@parametrize_with_sql(
    (queries.landing_file_inventory, expected.LANDING_FILE_INVENTORY),
    (queries.malformed_lines, expected.MALFORMED_LINES),
    (queries.silver_customers, expected.SILVER_CUSTOMERS),
    (queries.product_history_backfill, expected.PRODUCT_HISTORY_BACKFILL),
    (queries.product_history_merge, expected.PRODUCT_HISTORY),
    (queries.product_history_same_day_correction, expected.CORRECTED_PRODUCT_HISTORY),
    (queries.restated_sales, expected.RESTATED_SALES),
    (queries.product_history_null_safe, expected.PRODUCT_HISTORY_NULL_SAFE),
    (queries.product_history_audit, expected.PRODUCT_HISTORY_AUDIT),
    (queries.product_merge_metrics, expected.PRODUCT_MERGE_METRICS),
    (queries.product_extract_export, expected.EXPORTED_PRODUCTS),
    (queries.transactions_point_in_time, expected.TRANSACTIONS_POINT_IN_TIME),
    (queries.transactions_unpriced, expected.TRANSACTIONS_UNPRICED),
    (queries.transactions_priced_stream, expected.PRICED_ARRIVALS),
    (queries.price_history_impact, expected.PRICE_HISTORY_IMPACT),
    (queries.price_impact_long, expected.PRICE_IMPACT_LONG),
    (queries.revenue_by_category, expected.REVENUE_BY_CATEGORY),
    (queries.category_restatement, expected.CATEGORY_RESTATEMENT),
    (queries.revenue_by_store, expected.REVENUE_BY_STORE),
    (queries.customer_spend_summary, expected.CUSTOMER_SPEND_SUMMARY),
    (queries.top_customers, expected.TOP_CUSTOMERS),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@parametrize_with_sql(
    (queries.transactions_point_in_time, expected.TRANSACTIONS_POINT_IN_TIME),
    (queries.transactions_unpriced, expected.TRANSACTIONS_UNPRICED),
    (queries.transactions_priced_stream, expected.PRICED_ARRIVALS),
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, data_dir, no_broadcast, query, sql
):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_job_backfills_once_then_merges_incrementally(
    warehouse, restarted, landing, data_dir
):
    def run_and_collect_keys(target_warehouse):
        job.run_job(target_warehouse, str(landing), date(2026, 1, 1))
        return {
            row.product_sk
            for row in target_warehouse.read(tables.PRODUCT_HISTORY).collect()
        }

    lines = read_raw_rows(data_dir, "retail_files")
    snapshot_rows = read_raw_rows(data_dir, "product_extracts")
    for file_name in {line["file_name"] for line in lines}:
        file_lines = sorted(
            (line["line_no"], line["line_text"])
            for line in lines
            if line["file_name"] == file_name
        )
        write_text(
            landing / "master_data" / file_name,
            "".join(f"{text}\n" for _, text in file_lines),
        )
    write_csv(
        landing / "transactions" / "sales.csv",
        read_raw_rows(data_dir, "retail_transactions"),
    )
    first_extract_date = min(row["extract_date"] for row in snapshot_rows)
    write_csv(
        landing / "products" / "first.csv",
        [row for row in snapshot_rows if row["extract_date"] == first_extract_date],
    )
    initial_keys = run_and_collect_keys(warehouse)
    incremental_rows = [
        row for row in snapshot_rows if row["extract_date"] > first_extract_date
    ]
    write_csv(landing / "product_changes" / "later.csv", incremental_rows)
    merged_keys = run_and_collect_keys(restarted)

    assert initial_keys < merged_keys == run_and_collect_keys(restarted)
    charts = reports.dashboard(restarted)
    assert_matches_sql(
        charts["Revenue by category"], data_dir, expected.REVENUE_BY_CATEGORY
    )
    assert_matches_sql(charts["Revenue by store"], data_dir, expected.REVENUE_BY_STORE)
    assert_matches_sql(
        charts["Revenue with and without price history"],
        data_dir,
        expected.PRICE_IMPACT_LONG,
    )
    assert_matches_sql(charts["Top customers"], data_dir, expected.TOP_CUSTOMERS)


def test_streaming_sales_are_priced_exactly_once_across_restart(
    spark, warehouse, restarted, landing, data_dir
):
    products.product_history(warehouse).rebuild(
        read_dataset(spark, data_dir, "product_extracts")
    )
    sales = read_raw_rows(data_dir, "retail_transactions")
    source = ParquetStreamSource(
        spark, landing, read_dataset(spark, data_dir, "retail_transactions").schema
    )
    job.price_arriving_sales(warehouse, source.deliver(sales[300:]))
    delete_last_checkpoint_commit(warehouse, tables.PRICED_ARRIVALS.name)
    priced_df = job.price_arriving_sales(restarted, source.deliver(sales[:300]))
    assert_matches_sql(priced_df, data_dir, expected.PRICED_ARRIVALS)


def test_product_export_is_idempotent(spark, warehouse, tmp_path, data_dir):
    history = products.product_history(warehouse)
    history.rebuild(read_dataset(spark, data_dir, "product_extracts"))
    products.export_current_products(
        warehouse, history.read(), str(tmp_path / "outbox")
    )
    second_export_df = products.export_current_products(
        warehouse, history.read(), str(tmp_path / "outbox")
    )
    assert_matches_sql(second_export_df, data_dir, expected.EXPORTED_PRODUCTS)


def test_snapshots_split_across_runs_preserve_all_products_and_sales(
    warehouse, landing, deliver
):
    for folder, line in [
        ("products", "1,2025-01-01,a,A,Home,,1,1"),
        ("products", "2,2025-01-01,b,B,Home,,10,1"),
        ("product_changes", "3,2025-03-01,a,A,Home,,2,1"),
        ("product_changes", "4,2025-03-01,b,B,Home,,10,1"),
    ]:
        deliver(folder, line)
        job.run_job(warehouse, str(landing), date(2026, 1, 1))
    assert_rows_equal(
        products.product_history(warehouse).current().select("product_id"),
        [("a",), ("b",)],
    )
    assert_rows_equal(
        warehouse.read(tables.SALES_BY_CATEGORY), [("Home", 6, 6, 34.0, 5.67)]
    )


def test_late_snapshot_fails_job_until_restatement(
    warehouse, restarted, landing, deliver, monkeypatch
):
    deliver("products", "1,2025-01-01,a,A,Home,,1,1", "2,2025-01-01,b,B,Home,,10,1")
    deliver(
        "product_changes", "3,2025-03-01,a,A,Home,,1,1", "4,2025-03-01,b,B,Home,,10,1"
    )
    job.run_job(warehouse, str(landing), date(2026, 1, 1))
    deliver(
        "product_changes", "5,2025-02-01,a,A,Home,,3,1", "6,2025-02-01,b,B,Home,,10,1"
    )
    with pytest.raises(HistoryError, match="restate"):
        job.run_job(warehouse, str(landing), date(2026, 1, 1))

    deliver("product_corrections", "1,2025-03-01,2,a,A,Home,,1,1")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("strata.retail.pricing.price_transactions", lambda *_: 1 / 0)
        job.run_restatement(warehouse, str(landing))
    restated_df = job.run_restatement(restarted, str(landing)).select(
        "product_id", "change_type", "revenue_after"
    )
    assert_rows_equal(restated_df, [("a", "changed", 3.0), ("b", "removed", None)])
    assert_rows_equal(
        restarted.read(tables.SALES_BY_CATEGORY), [("Home", 5, 5, 25.0, 5.0)]
    )
    job.run_job(restarted, str(landing), date(2026, 1, 1))
    assert_rows_equal(
        restarted.read(tables.SALES_BY_CATEGORY), [("Home", 5, 5, 25.0, 5.0)]
    )


def test_audit_and_metrics_detect_merge_that_fails_to_expire_deleted_products(
    spark, data_dir, monkeypatch
):
    def merge_without_deletes(current_df, snapshot_df, dimension, day, revision):
        deleted_df = current_df.join(snapshot_df, dimension.key, "left_anti").select(
            *snapshot_df.columns
        )
        return merge_snapshot(
            current_df, snapshot_df.unionByName(deleted_df), dimension, day, revision
        )

    monkeypatch.setattr(
        "strata.storage.dimension.merge_snapshot", merge_without_deletes
    )
    assert (
        not queries.product_history_audit(spark, data_dir)
        .filter("NOT is_valid")
        .isEmpty()
    )
    assert (
        queries.product_merge_metrics(spark, data_dir)
        .agg(F.sum("rows_touched_on_repeat"))
        .first()[0]
        > 0
    )
