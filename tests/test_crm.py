"""Tests for the CRM queries and the end-to-end job from source system to revenue tables."""

from __future__ import annotations

from datetime import date

import pytest

from strata.crm import audits, job, queries, reports, tables
from strata.crm import expected_sql as expected
from strata.sources.datasets import read_dataset
from tests.support import (
    ParquetStreamSource,
    assert_matches_sql,
    assert_rows_equal,
    read_raw_rows,
    parametrize_with_sql,
)


@pytest.fixture
def source(table):
    """Provide a factory for source data with one account and the given deals: (id, modified day, stage, deleted, account)."""

    def make_source(*deals):
        def format_timestamp(day):
            return f"2025-03-{day:02d}T06:00:00.000+0000"

        account = (
            "Account",
            "acme",
            format_timestamp(1),
            False,
            format_timestamp(1),
            None,
            None,
            None,
            None,
        )
        rows = [
            (
                "Opportunity",
                record_id,
                format_timestamp(day),
                is_deleted,
                format_timestamp(1),
                stage,
                100.0,
                "2025-03-11",
                account_id,
            )
            for record_id, day, stage, is_deleted, account_id in deals
        ]
        return table(
            [account, *rows],
            "object_name string, record_id string, system_modstamp string, is_deleted boolean, created_date string, "
            "stage_name string, amount double, close_date string, account_id string",
        )

    return make_source


@parametrize_with_sql(
    (queries.silver_opportunities, expected.SILVER_OPPORTUNITIES),
    (queries.silver_other_objects, expected.SILVER_OTHER_OBJECTS),
    (queries.orphan_records, expected.ORPHAN_RECORDS),
    (queries.missing_field_breakdown, expected.MISSING_FIELD_BREAKDOWN),
    (queries.incomplete_opportunities, expected.INCOMPLETE_OPPORTUNITIES),
    (queries.open_deal_waterfall, expected.OPEN_DEAL_WATERFALL),
    (queries.version_audit, expected.VERSION_AUDIT),
    (queries.load_recap, expected.LOAD_RECAP),
    (queries.deal_funnel, expected.DEAL_FUNNEL),
    (queries.deal_stage_moves, expected.DEAL_STAGE_MOVES),
    (queries.win_rate_by_lead_source, expected.WIN_RATE_BY_LEAD_SOURCE),
    (queries.rep_performance, expected.REP_PERFORMANCE),
    (queries.deal_velocity, expected.DEAL_VELOCITY),
    (queries.bookings_trend, expected.BOOKINGS_TREND),
)
def test_query_matches_expected_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_orphan_records_match_sql_with_broadcast_disabled(
    spark, data_dir, no_broadcast
):
    assert_matches_sql(
        queries.orphan_records(spark, data_dir), data_dir, expected.ORPHAN_RECORDS
    )


def test_job_loads_incrementally_and_full_refresh_captures_late_changes(
    warehouse, restarted, landing, source
):
    deals = [
        (record_id, 5, "Prospecting", False, "acme")
        for record_id in ("wins", "is deleted", "changes late")
    ]
    job.load_changes(warehouse, source(*deals), str(landing), "first")
    updated_df = source(
        ("wins", 6, "Closed Won", False, "gone"),
        ("is deleted", 6, "Prospecting", True, "acme"),
        ("changes late", 5, "Closed Lost", False, "acme"),
    )
    report = job.run_job(restarted, updated_df, str(landing), "second")
    assert report.orphaned_opportunities == 1
    funnel_df = reports.dashboard(restarted)["Deals by stage"]
    assert [row.stage for row in funnel_df.collect()] == ["Prospecting", "Closed Won"]

    job.run_job(restarted, updated_df, str(landing), "third", full_refresh=True)
    charts = reports.dashboard(restarted)
    assert_rows_equal(
        charts["Win rate by lead source"], [("(none)", 2, 1, 50.0, 100.0)]
    )
    assert_rows_equal(
        charts["Days to close by sales rep"],
        [("Sales Rep", None, 1, 10.0, 10.0, 10, 10)],
    )
    assert_rows_equal(charts["Monthly bookings"], [(date(2025, 3, 1), 1, 100.0, 100.0)])
    counts = dict(job.reconcile(restarted).collect())
    assert (
        counts["bronze_opportunity"],
        counts["silver_opportunity"],
        counts["silver_lead"],
    ) == (8, 2, 0)
    landed_df = job.build_extractor(restarted, str(landing)).landed_records(
        updated_df.schema
    )
    flagged_df = audits.flag_missed_versions(
        landed_df, refresh_no=3, version=["stage_name"]
    )
    assert_rows_equal(
        flagged_df.filter("was_missed").select("record_id"), [("changes late",)]
    )


def test_current_records_are_independent_of_arrival_order(
    spark, warehouse, landing, data_dir
):
    versions = read_raw_rows(data_dir, "crm_records")
    feed = ParquetStreamSource(
        spark, landing, read_dataset(spark, data_dir, "crm_records").schema
    )
    job.update_current_records(
        warehouse, feed.deliver([row for row in versions if row["run_no"] in (2, 4, 6)])
    )
    current_df = job.update_current_records(
        warehouse, feed.deliver([row for row in versions if row["run_no"] != 4])
    )
    expected_sql = (
        f"SELECT * EXCLUDE (address, api_attributes) FROM ({expected.LIVE_RECORDS})"
    )
    assert_matches_sql(
        current_df.drop("address", "api_attributes"), data_dir, expected_sql
    )


def test_bronze_growth_tracks_row_counts_and_schema_evolution(spark, table):
    loads = {
        ("Lead", 1): table([("a", "f")], "id string, _source_file string"),
        ("Lead", 3): table(
            [("a", None), ("b", "West"), ("c", None)], "id string, territory string"
        ),
    }
    growth_df = audits.bronze_growth(spark, loads, "territory")
    assert_rows_equal(
        growth_df, [("Lead", 1, 0, 1, 1, 1, 0), ("Lead", 3, 1, 2, 3, 2, 1)]
    )


def test_object_names_differing_by_case_map_to_distinct_tables():
    assert (
        len(
            {
                tables.bronze_table(name).name
                for name in ("Lead", "lead", "LEAD", "Le ad")
            }
        )
        == 4
    )
