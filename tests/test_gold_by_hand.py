"""Tests for gold tables on small inputs, with hand-computed results for nulls, ties and duplicates."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from strata.auto import claims as auto
from strata.auto import vehicles
from strata.crm import audits, silver
from strata.crm import gold as deals
from strata.crm.waterfall import open_deal_waterfall
from strata.health import gold as costs
from strata.health.silver import deduplicate_provider_labels
from strata.health.states import state_lookup
from strata.retail import gold as sales
from strata.retail import pricing, reports
from strata.retail.restatement import find_affected_sales
from strata.telematics import gold as driving
from tests.support import assert_rows_equal

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
WON, LOST = "Closed Won", "Closed Lost"
HISTORY_SCHEMA = (
    "product_id string, category string, unit_price double, effective_start_date date, effective_end_date date, "
    "is_current boolean"
)


@pytest.fixture
def versions(table):
    """Return a factory that builds Opportunity rows from (id, run, modified day, stage, amount, deleted[, overrides])."""

    def build_versions(*rows):
        column_names = [
            column.split()[0] for column in silver.VERSION_COLUMNS.split(", ")
        ] + ["description"]
        records = [
            {
                "object_name": "Opportunity",
                "created_date": "2025-01-01T23:30:00.000-0100",
                "record_id": record_id,
            }
            | {
                "run_no": run_no,
                "system_modstamp": f"2025-03-{day:02d}T06:00:00.000+0000",
                "stage_name": stage,
            }
            | {"amount": amount, "is_deleted": is_deleted, **dict(*overrides)}
            for record_id, run_no, day, stage, amount, is_deleted, *overrides in rows
        ]
        return table(
            [map(record.get, column_names) for record in records],
            f"{silver.VERSION_COLUMNS}, description string",
        )

    return build_versions


@pytest.fixture
def opportunities(versions):
    versions_df = versions(
        ("a", 1, 1, "Prospecting", 1.0, False),
        *[
            (
                "a",
                2,
                1,
                WON,
                10.005,
                False,
                {"lead_source": "Web", "sales_rep": "Ann", "close_date": "2025-01-12"},
            )
        ]
        * 2,
        (
            "b",
            1,
            1,
            WON,
            None,
            False,
            {"lead_source": "Web", "sales_rep": "Ann", "close_date": "2025-01-05"},
        ),
        ("c", 1, 1, LOST, 7.0, False, {"lead_source": "Web"}),
        ("d", 1, 1, LOST, 3.0, False, {"lead_source": ""}),
        ("e", 1, 1, WON, 4.0, False, {"close_date": "2025-02-30"}),
        ("f", 1, 1, None, None, False),
        ("g", 1, 1, "closed won", 2.0, False),
        ("deleted", 1, 2, WON, 99.0, True),
        ("deleted", 2, 1, WON, 99.0, False),
        ("not known to be live", 1, 1, WON, 99.0, None),
    )
    return silver.conform(versions_df, "Opportunity")


@pytest.fixture
def priced(table):
    rows = [
        *[("t1", "c1", "s1", "Home", 2, 10.0)] * 2,
        (None, "c1", "s2", "Home", -1, -4.995),
        ("t3", "c2", "s3", None, None, None),
        ("t4", None, "unknown", "home", 1, 1.0),
    ]
    id_schema = "transaction_id string, customer_id string, store_id string"
    return table(rows, f"{id_schema}, category string, quantity int, revenue double")


def test_funnel(opportunities):
    closed_stages = [
        (WON, 9, WON, 3, 14.005, 7.0, 1),
        (LOST, 10, LOST, 2, 10.0, 5.0, 0),
    ]
    unknown_stages = [
        (None, 99, "Open", 1, None, None, 1),
        ("closed won", 99, "Open", 1, 2.0, 2.0, 0),
    ]
    assert_rows_equal(deals.funnel(opportunities), closed_stages + unknown_stages)


def test_win_rates(opportunities):
    by_source = [
        ("Web", 3, 2, 66.7, 10.005),
        ("", 1, 0, 0.0, 0.0),
        ("(none)", 1, 1, 100.0, 4.0),
    ]
    assert_rows_equal(deals.win_rate_by_lead_source(opportunities), by_source)
    by_rep = [("Ann", 2, 2, 100.0, 10.005, 10.01), (None, 3, 1, 33.3, 4.0, 4.0)]
    assert_rows_equal(deals.rep_performance(opportunities), by_rep)


def test_velocity_and_bookings(opportunities):
    cycle_stats = (6.5, 6.5, 3, 10)
    undated_stats = (1, None, None, None, None)
    expected = [
        ("Sales Rep", "Ann", 2, *cycle_stats),
        ("Lead Source", "Web", 2, *cycle_stats),
        ("Overall", "All", 3, *cycle_stats),
    ]
    expected += [
        ("Sales Rep", None, *undated_stats),
        ("Lead Source", "(none)", *undated_stats),
    ]
    assert_rows_equal(deals.velocity(opportunities), expected)
    assert_rows_equal(
        deals.bookings(opportunities), [(JAN, 2, 10.005, 10.01), (None, 1, 4.0, 4.0)]
    )


def test_version_audit_accounts_for_every_row(versions):
    versions_df = versions(
        *[("restored", 1, 1, WON, 1.0, True)] * 3,
        ("restored", 2, 1, WON, 1.0, False),
        ("deleted", 1, 2, WON, 1.0, True),
        ("deleted", 2, 1, WON, 1.0, False),
        ("unknown", 1, 1, WON, 1.0, None),
        ("plain", 1, 1, WON, 1.0, False),
    )
    assert_rows_equal(
        audits.version_audit(versions_df), [("Opportunity", 8, 4, 2, 2, 2, 2, 1)]
    )


def test_only_latest_non_deleted_version_is_flagged_for_repair(versions):
    non_null_source = {"lead_source": ""}
    versions_df = versions(
        ("mended", 1, 1, WON, None, False, non_null_source),
        ("mended", 2, 1, WON, 0.0, False, non_null_source),
        *[("open", 1, 1, WON, 5.0, False, {"description": "two\nlines"})] * 2,
        ("unknown", 1, 1, WON, 5.0, None),
    )
    expected = [
        ("mended", 1, False, "", None, None, False),
        ("unknown", 1, None, None, 5.0, None, False),
    ]
    expected += [("open", 1, False, None, 5.0, "two\nlines", True)] * 2
    assert_rows_equal(audits.find_incomplete_opportunities(versions_df), expected)


def test_waterfall_reconciles_all_movements_to_zero_closing_balance(versions):
    versions_df = versions(
        *[("a", 1, 1, None, 0.1, False)] * 2,
        ("b", 1, 5, "Prospecting", 0.2, False),
        ("c", 1, 1, "Prospecting", None, False),
        ("a", 2, 2, None, 0.7, False),
        ("b", 2, 4, WON, 9.0, False),
        ("c", 2, 2, "Qualification", 0.0, False),
        ("x", 3, 1, None, None, False, {"object_name": "Lead"}),
        ("a", 5, 3, WON, 50.0, False),
        ("b", 5, 5, LOST, 0.2, False),
        ("c", 5, 3, WON, 8.0, None),
    )
    balance = (3, 0.9)
    totals_by_run = {
        1: {"entered": (3, 0.3), "closing": (3, 0.3)},
        2: {"opening": (3, 0.3), "revalued": (1, 0.6), "closing": balance},
        3: {"opening": balance, "closing": balance},
        5: {
            "opening": balance,
            "won": (1, -0.7),
            "lost": (1, -0.2),
            "deleted": (1, 0.0),
        },
    }
    movements = ["opening", "entered", "revalued", "won", "lost", "deleted", "closing"]
    expected = [
        (run_no, name, *totals.get(name, (0, 0.0)))
        for run_no, totals in totals_by_run.items()
        for name in movements
    ]
    assert sorted(open_deal_waterfall(versions_df).collect()) == sorted(expected)


def test_revenue_by_category_and_store(priced, table):
    by_category = [
        ("Home", 3, 3, 15.01, 5.0),
        (None, 1, None, None, None),
        ("home", 1, 1, 1.0, 1.0),
    ]
    assert_rows_equal(sales.aggregate_by_category(priced), by_category)
    stores = [
        ("s1", "Mall", "East"),
        ("s1", "Mall", "East"),
        ("s2", "Mall", "East"),
        ("s3", None, None),
    ]
    stores = table(
        [*stores, ("s4", "Idle", "West")],
        "store_id string, store_name string, region string",
    )
    assert_rows_equal(
        sales.aggregate_by_store(priced, stores),
        [("Mall", "East", 3, 15.01), (None, None, 1, None)],
    )


def test_customers_without_purchases_are_included_and_ranked_last(priced, table):
    customers = [
        ("c1", "Ely", 30),
        ("c1", "Ely", 30),
        ("c2", None, None),
        ("c0", "Ely", 5),
        (None, "Ely", 1),
    ]
    summary = sales.aggregate_by_customer(
        priced, table(customers, "customer_id string, city string, age int")
    )
    ranking = [
        ("c1", "Ely", 2, 15.01),
        ("c0", "Ely", 0, None),
        ("c2", None, 1, None),
        (None, "Ely", 0, None),
    ]
    assert_rows_equal(
        reports.top_customers(summary),
        [(rank, *row) for rank, row in enumerate(ranking, 1)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_price_impact_preserves_precision(table, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    # Inputs: (quantity, price at sale, discount, current price). Expected: (correct revenue, naive revenue, difference).
    cases = {
        "seven places": (
            (100_000, 19.9999994, 0.0, 20.0),
            (1999999.94, 2000000.0, -0.06),
        ),
        "twelve digits": (
            (3, 1e11, 0.1, 100000000000.01),
            (2.7e11, 270000000000.03, -0.03),
        ),
        "tie": ((1, 1.005, 0.0, 2.01), (1.01, 2.01, -1.01)),
        "just below a tie": ((1, 0.01, 0.500000001, None), (0.0, None, 0.0)),
        "refund": ((-3, 0.35, 0.1, 1.0), (-0.95, -2.7, 1.76)),
        "no price then": ((2, None, 0.5, 3.0), (None, 3.0, None)),
        "no discount": ((2, 1.0, None, 3.0), (None, None, None)),
        "beyond decimals": ((2, 1e30, 0.5, 1.0), (1e30, 1.0, 1e30)),
        "not finite": ((2, 1.0, 0.5, math.inf), (1.0, math.inf, -math.inf)),
    }
    transactions = table(
        [(name, "t", "Thing", *inputs[:3]) for name, (inputs, _) in cases.items()],
        "product_id string, transaction_id string, product_name string, quantity int, price_at_time_of_sale double, "
        "discount_pct double",
    )
    history = [
        (name, None, inputs[1], JAN, FEB, False) for name, (inputs, _) in cases.items()
    ]
    history += [
        (name, None, inputs[3], FEB, None, True) for name, (inputs, _) in cases.items()
    ]
    expected = [
        (name, "Thing", 1, correct, 1, naive, diff)
        for name, (_, (correct, naive, diff)) in cases.items()
    ]
    assert sorted(
        pricing.compute_price_history_impact(
            transactions, table(history, HISTORY_SCHEMA)
        ).collect()
    ) == sorted(expected)


def test_find_affected_sales_handles_null_transaction_ids(table):
    before = [("p", "A", 2.0, JAN, MAR, False), ("q", "A", None, JAN, None, True)]
    after = [
        ("p", "A", 2.0, JAN, FEB, False),
        ("p", "B", 9.0, FEB, FEB, False),
        ("p", "A", 2.0, FEB, None, True),
    ]
    after += [("q", "A", 4.0, JAN, FEB, False)]
    rows = [
        (None, day, product, 3, 0.5)
        for product in "pq"
        for day in (JAN, FEB, MAR, MAR, None)
    ]
    key_schema = "transaction_id string, transaction_date date, product_id string"
    transactions = table(rows, f"{key_schema}, quantity int, discount_pct double")
    expected = [(None, MAR, "p", "added", None, "A", None, 2.0, None, 3.0)] * 2
    expected += [(None, JAN, "q", "changed", "A", "A", None, 4.0, None, 6.0)]
    expected += [
        (None, day, "q", "removed", "A", *[None] * 5) for day in (FEB, MAR, MAR)
    ]
    assert_rows_equal(
        find_affected_sales(
            transactions, table(before, HISTORY_SCHEMA), table(after, HISTORY_SCHEMA)
        ),
        expected,
    )


def test_sessionize_trips_splits_on_gaps_over_30_minutes(table):
    rows = [
        ("v", "speeding", 80.0, "2025-11-03T23:45:00Z"),
        ("v", "Speeding", None, "2025-11-04T00:45:00+01:00"),
        ("v", "hard_brake", 10.0, "2025-11-04T00:15:00Z"),
        ("v", None, None, "2025-11-04T00:45:00.000001Z"),
        ("v", "speeding", 99.0, "2025-11-04T00:30:00"),
        (None, "speeding", 99.0, "2025-11-04T00:30:00Z"),
    ]
    events = table(
        rows,
        "vehicle_id string, event_type string, speed_mph double, event_timestamp string",
    )
    overnight_trip = (
        "v",
        datetime(2025, 11, 3, 23, 45),
        datetime(2025, 11, 4, 0, 15),
        3,
        2,
        45.0,
        80.0,
    )
    assert_rows_equal(
        driving.sessionize_trips(events),
        [
            overnight_trip,
            ("v", *[datetime(2025, 11, 4, 0, 45, 0, 1)] * 2, 1, 0, None, None),
        ],
    )
    by_event_type = [
        ("speeding", 3, 50.0, 92.7),
        ("Speeding", 1, 16.7, None),
        ("hard_brake", 1, 16.7, 10.0),
    ]
    assert_rows_equal(
        driving.summarize_events(events), [*by_event_type, (None, 1, 16.7, None)]
    )


def test_claim_matches_once_per_vehicle_row_with_non_null_class(table):
    key_schema = "auto_make string, auto_model string"
    rows = [
        (1, "Saab", "93", 100, "Y"),
        (2, "Saab", None, 50, "y"),
        (3, "Audi", "A3", None, None),
    ]
    claims = table(
        rows,
        f"policy_number bigint, {key_schema}, total_claim_amount int, fraud_reported string",
    )
    claims = claims.selectExpr("*", "2020 AS auto_year", "'Minor' AS incident_severity")
    lookup = [
        ("Saab", "93", "Sedan", 1.0),
        ("Saab", "93", "Coupe", None),
        ("Saab", None, "Any", 1.0),
    ]
    lookup = table(
        [*lookup, ("Audi", "A3", None, 2.0)],
        f"{key_schema}, vehicle_class string, typical_msrp_usd double",
    )
    matched = vehicles.matched_claims(vehicles.enrich_claims(claims, lookup))
    assert_rows_equal(
        matched.select("policy_number", "vehicle_class"), [(1, "Sedan"), (1, "Coupe")]
    )
    assert_rows_equal(
        auto.summarize_by_severity(claims).select("claim_count", "pct_fraud_reported"),
        [(3, 33.3)],
    )


def test_fraud_rate_is_reliable_with_at_least_20_claims(table):
    rows = (
        [("OH", "?", "Y", 1)]
        + [("OH", "?", "y", 2)] * 7
        + [("OH", "?", None, None)] * 12
    )
    rows += [(None, None, "Y", None)] * 19
    key_schema = "policy_state string, insured_occupation string"
    claims = table(rows, f"{key_schema}, fraud_reported string, total_claim_amount int")
    expected = [("OH", "?", 20, 5.0, 1.88, True), (None, None, 19, 100.0, None, False)]
    assert_rows_equal(auto.summarize_fraud_by_state_occupation(claims), expected)


def test_health_costs_include_duplicates_and_ignore_nulls(table):
    rows = [
        *[("p1", "Inpatient", "c1", "ann", date(2025, 1, 31), 1.005, 3)] * 2,
        ("p1", "Inpatient", None, None, JAN, None, -2),
        ("p2", "Outpatient", "c2", "ann", FEB, -2.5, None),
        (None, "Outpatient", "c3", "bob", None, None, None),
    ]
    key_schema = (
        "provider_id string, claim_type string, claim_id string, bene_id string"
    )
    claims = table(
        rows,
        f"{key_schema}, claim_start_dt date, claim_amount_reimbursed double, length_of_stay_days int",
    )
    outpatient_rows = [
        ("p2", "Outpatient", 1, 1, -2.5, -2.5, None),
        (None, "Outpatient", 1, 1, None, None, None),
    ]
    assert_rows_equal(
        costs.utilization(claims),
        [("p1", "Inpatient", 2, 1, 2.01, 1.01, 1.3), *outpatient_rows],
    )
    assert_rows_equal(
        costs.cost_trends(claims),
        [(JAN, "Inpatient", 2, 2.01, 1.01), (FEB, "Outpatient", 1, -2.5, -2.5)],
    )
    labels = [
        ("p1", "No"),
        ("p1", "Yes"),
        ("p1", "Yes"),
        ("p2", "yes"),
        ("p2", None),
        (None, "No"),
        ("idle", "No"),
    ]
    deduplicated_labels = deduplicate_provider_labels(
        table(labels, "provider_id string, potential_fraud string")
    )
    by_label = [
        ("Yes", 1, 2, 2.01, 1.01),
        ("yes", 1, 1, -2.5, -2.5),
        (None, 0, 1, None, None),
    ]
    assert_rows_equal(costs.fraud_summary(claims, deduplicated_labels), by_label)


def test_state_codes_are_grouped_as_strings_and_looked_up_as_numbers(spark, table):
    rows = [
        ("05", True, 70),
        ("05", None, 71),
        ("05", False, None),
        ("5", True, None),
        ("XX", False, 1),
        (None,) * 3,
    ]
    beneficiaries = table(rows, "state_code string, is_ill boolean, age int")
    beneficiaries = beneficiaries.withColumns(
        {f"has_{name}": beneficiaries.is_ill for name in costs.REPORTED_CONDITIONS}
    )
    matched = [
        ("05", "California", 3, *[33.3] * 4, 70.5),
        ("5", "California", 1, *[100.0] * 4, None),
    ]
    unmatched = [("XX", None, 1, *[0.0] * 4, 1.0), (None, None, 1, *[0.0] * 4, None)]
    assert_rows_equal(
        costs.chronic_prevalence(beneficiaries, state_lookup(spark)),
        matched + unmatched,
    )
