"""Tests for the command-line interface."""

from __future__ import annotations

import uuid
from datetime import date

import pytest

from strata.cli import main
from strata.health.expected_sql import CLAIMS_COST_TRENDS
from strata.storage.dimension import HistoryError
from strata.telematics.expected_sql import DISTINCT_EVENTS, MESSAGES_AFTER_REPAIRS
from strata.underwriting.expected_sql import LOSS_RATIO_BY_ENTITY
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_raw_rows,
    write_csv,
    write_text,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command against an isolated warehouse and returns its table namespace."""
    namespace = f"test_{uuid.uuid4().hex}"

    def run_command(*args):
        main(
            [
                *map(str, args),
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--namespace",
                namespace,
            ]
        )
        return namespace

    return run_command


def test_runs_job_and_prints_report(spark, tmp_path, landing, data_dir, capsys):
    write_csv(
        landing / "policy_years" / "all.csv", read_raw_rows(data_dir, "policy_years")
    )
    main(["underwriting", "--warehouse", str(tmp_path), "--landing", str(landing)])
    assert "gold_loss_ratio_summary" in capsys.readouterr().out
    assert_matches_sql(
        spark.sql("FROM underwriting.gold_loss_ratio_summary"),
        data_dir,
        LOSS_RATIO_BY_ENTITY,
    )
    main(["report", "underwriting", "--warehouse", str(tmp_path)])
    assert "Loss ratio by entity type" in capsys.readouterr().out


def test_lists_query_descriptions_and_rejects_unknown_queries(capsys):
    main(["queries"])
    assert (
        "retail.top_customers: The 20 customers who spent the most."
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "retail.read_dataset", "--data", "anywhere"])


def test_health_costs_builds_running_totals_from_claim_files(
    spark, run, landing, data_dir
):
    for name in ("inpatient_claims", "outpatient_claims"):
        write_csv(landing / name / "all.csv", read_raw_rows(data_dir, name))
    namespace = run("health-costs", "--landing", landing)
    costs_df = spark.table(f"{namespace}.gold_claims_cost_trends_running")
    assert_matches_sql(costs_df.drop("amount_count"), data_dir, CLAIMS_COST_TRENDS)


def test_prices_sales_and_exports_products_after_backfill(
    spark, run, landing, tmp_path
):
    write_text(
        landing / "products" / "first.csv",
        "header\n1,2025-01-01,p1,Kettle,Home,Kitchen,20.0,8.0\n",
    )
    write_text(
        landing / "transactions" / "sales.csv",
        "header\nt1,2024-06-01,c1,p1,s1,2,0.25,Card\n",
    )
    run("retail-backfill", "--landing", landing)
    run("retail-export", "--outbox", tmp_path / "outbox")
    namespace = run(
        "retail-sales", "--landing", landing, "--splittable", "transactions"
    )
    assert (
        spark.table(f"{namespace}.silver_transactions_priced").first().revenue == 30.0
    )
    (export_path,) = (tmp_path / "outbox" / "product_export").glob("*.csv")
    assert export_path.read_text().splitlines()[1] == "p1,Kettle,Home,Kitchen,20.0,8.0"


def test_retail_merge_builds_scd2_history_and_rejects_empty_snapshots(
    spark, run, landing
):
    def merge_snapshot(as_of_date, *lines):
        write_text(landing / as_of_date / "Products.csv", "\n".join(["header", *lines]))
        return run(
            "retail-merge", "--snapshot", landing / as_of_date, "--as-of", as_of_date
        )

    merge_snapshot(
        "2025-01-01", "p1,Kettle,Home,Kitchen,20,8", "p2,Mug,Home,Kitchen,5,1"
    )
    namespace = merge_snapshot(
        "2025-02-01", "p1,Kettle,Home,Kitchen,22,8", "p1,Kettle,Home,Kitchen,21,8"
    )
    with pytest.raises(HistoryError, match="no product"):
        merge_snapshot("2025-03-01", ",,,,,")
    versions_df = spark.table(f"{namespace}.silver_dim_products").select(
        "product_id", "unit_price", "effective_end_date"
    )
    assert_rows_equal(
        versions_df,
        [
            ("p1", 20.0, date(2025, 2, 1)),
            ("p1", 22.0, None),
            ("p2", 5.0, date(2025, 2, 1)),
        ],
    )


def test_loads_telematics_tables_and_current_crm_records_from_parquet(
    spark, run, data_dir
):
    run("telematics", "--messages", f"{data_dir}/telematics_messages.parquet")
    run("crm-current", "--versions", f"{data_dir}/crm_records.parquet")
    namespace = run("crm-fold")
    for name in (
        "quarantine_telematics_messages",
        "gold_driving_hourly",
        "silver_current_records",
    ):
        assert not spark.table(f"{namespace}.{name}").isEmpty()
    assert_matches_sql(
        spark.table(f"{namespace}.silver_telematics_distinct_events"),
        data_dir,
        DISTINCT_EVENTS,
    )


def test_replays_repairs_separately_from_message_ingestion(spark, run, data_dir):
    run("telematics-repair", "--messages", f"{data_dir}/telematics_messages.parquet")
    namespace = run(
        "telematics-repair", "--repairs", f"{data_dir}/telematics_repairs.parquet"
    )
    unrepaired_df = spark.table(f"{namespace}.quarantine_telematics_unrepaired").select(
        "kafka_partition", "kafka_offset"
    )
    expected_sql = f"SELECT kafka_partition, kafka_offset FROM ({MESSAGES_AFTER_REPAIRS}) WHERE stored_in = 'quarantine'"
    assert_matches_sql(unrepaired_df, data_dir, expected_sql)


def test_verifies_crm_landings_after_job(run, landing, data_dir, capsys):
    run(
        "crm",
        "--landing",
        landing,
        "--source",
        f"{data_dir}/crm_records.parquet",
        "--run-id",
        "first",
    )
    run("crm-verify", "--landing", landing)
    assert "run=first/table=lead/object=Lead" in capsys.readouterr().out
