"""Tests for date, numeric and code column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, lit, sequence

from strata.functions.aggregates import (
    approximate_median,
    distinct_estimate,
    distinct_sketch,
    money_sum,
    rounded_mean,
)
from strata.functions.codes import decode, is_code
from strata.functions.dates import (
    age_in_years,
    iso_date,
    iso_timestamp,
    utc_date,
    utc_hour,
)
from strata.functions.numbers import percent, percent_label
from tests.odd_tables import INVALID_DATES
from tests.support import assert_rows_equal


@pytest.fixture
def assert_maps(table):
    """Return a helper asserting that an expression over column ``x`` maps each input to its expected value."""

    def check(expression, data_type, cases):
        assert_rows_equal(
            table([[x] for x in cases], f"x {data_type}").select("x", expression),
            cases.items(),
        )

    return check


def test_iso_date_parses_only_valid_iso_dates(assert_maps):
    invalid_cases = dict.fromkeys(
        [*INVALID_DATES, "2025-03-01\n", "0000-01-01", "NA", None]
    )
    assert_maps(
        iso_date("x"), "string", {"2024-02-29": date(2024, 2, 29), **invalid_cases}
    )


def test_iso_timestamp_requires_utc_offset(assert_maps):
    cases = {
        "2025-07-01T06:00:00.000+0000": datetime(2025, 7, 1, 6),
        "2025-07-01T06:00:00,25-01:30": datetime(2025, 7, 1, 7, 30, 0, 250_000),
        "2025-07-01T06:00Z": datetime(2025, 7, 1, 6),
        "2025-07-01T06:00:00": None,
        "2025-07-01 06:00:00Z": None,
        "2025-07-01T25:00:00Z": None,
    }
    assert_maps(iso_timestamp("x"), "string", cases)


def test_utc_date_and_hour_ignore_session_time_zone(assert_maps, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_maps(
        utc_date(iso_timestamp("x")),
        "string",
        {"1969-12-31T23:59:59.5Z": date(1969, 12, 31)},
    )
    assert_maps(
        utc_hour(iso_timestamp("x")),
        "string",
        {"2025-01-01T23:59:00Z": datetime(2025, 1, 1, 23)},
    )


def test_age_in_years_truncates_toward_zero(assert_maps):
    ages = {
        date(2000, 1, 1): 26,
        date(2025, 1, 1): 0,
        date(2026, 12, 1): 0,
        date(2028, 6, 1): -2,
        None: None,
    }
    assert_maps(age_in_years("x", date(2026, 1, 1)), "date", ages)


def test_unknown_codes_fall_back_to_default(assert_maps):
    assert_maps(
        decode("x", {1: "one"}, default="other"),
        "int",
        {1: "one", 2: "other", None: "other"},
    )
    assert_maps(is_code("x", 1), "int", {1: True, 2: False, None: False})


def test_percent_rounds_half_up_and_handles_division_by_zero(assert_maps):
    assert_maps(percent(lit(1), "x"), "int", {16: 6.3, -16: -6.3, 0: None, None: None})
    assert_maps(
        percent_label("x"), "double", {7.0: "7.0%", 100.0: "100.0%", None: None}
    )


def test_rounded_mean_rounds_ties_away_from_zero_despite_float_error(table):
    amounts = table([[0.01], [0.06]], "x double")
    assert tuple(amounts.agg(F.round(avg("x"), 2), rounded_mean("x", 2)).first()) == (
        0.03,
        0.04,
    )


def test_money_sum_does_not_accumulate_float_error(spark):
    amounts = spark.range(0, 100_001, numPartitions=1).select(lit(1234.565).alias("x"))
    float_sum, exact_sum = amounts.agg(F.sum("x"), money_sum("x")).first()
    assert float_sum != exact_sum == 123_457_734.565


def test_money_sum_preserves_small_amounts_in_large_totals(spark):
    amounts = spark.range(0, 101_000, numPartitions=1).selectExpr(
        "if(id < 1000, 1e9, 1e-5) AS x"
    )
    assert amounts.agg(money_sum("x")).first()[0] == 1_000_000_000_001


def test_money_sum_includes_amounts_outside_exact_range(table):
    groups = {
        "huge": [1e15, 2.0, None],
        "alone": [1e300],
        "endless": [math.inf, 1.0],
        "none": [None],
    }
    amounts = table(
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    totals = dict(amounts.groupBy("name").agg(money_sum("x")).collect())
    assert totals == {
        "huge": 1e15 + 2,
        "alone": 1e300,
        "endless": math.inf,
        "none": None,
    }


def test_approximate_median_rank_error_is_within_tolerance(spark):
    sizes = spark.range(1).select(
        explode(lit([1, 2, 999, *range(1000, 6000, 125), 60_000, 300_001])).alias("n")
    )
    positions = sizes.select(
        "n", explode(sequence(lit(1), "n")).alias("position")
    ).repartition(7)
    medians = positions.groupBy("n").agg(approximate_median("position")).collect()
    assert all(abs(position - (n + 1) / 2) <= 0.5 + n / 1000 for n, position in medians)


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate(df):
        return (
            df.agg(distinct_sketch("id").alias("sketch"))
            .agg(distinct_estimate("sketch"))
            .first()[0]
        )

    ids = spark.range(0, 50_000, numPartitions=1)
    assert (
        estimate(ids)
        == estimate(ids.union(ids).repartition(5))
        == pytest.approx(50_000, rel=0.03)
    )
