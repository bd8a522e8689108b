"""Tests for primary and foreign key audits, column profiling and data quality rules."""

from __future__ import annotations

from strata.audit import expected_sql as expected
from strata.audit import queries
from strata.operators.conform import sentinel_to_null
from strata.operators.integrity import (
    KeyConstraint,
    ForeignKey,
    compute_control_totals,
    audit_primary_keys,
    audit_foreign_keys,
)
from strata.operators.profile import profile_columns
from tests.support import assert_matches_sql, assert_rows_equal, parametrize_with_sql


@parametrize_with_sql(
    (queries.source_key_audit, expected.SOURCE_KEY_AUDIT),
    (queries.foreign_key_audit, expected.FOREIGN_KEY_AUDIT),
)
def test_query_matches_expected_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_empty_tables_report_zero_counts(table):
    empty_df = table([], "id int, amount double")
    assert_rows_equal(
        audit_primary_keys({"t": KeyConstraint(empty_df, "id")}),
        [("t", "id", 0, 0, 0, 0, 0)],
    )
    assert_rows_equal(
        audit_foreign_keys({"t": ForeignKey(empty_df, empty_df, "id")}),
        [("t", 0, 0, 0, 0, 0, None)],
    )
    assert_rows_equal(
        compute_control_totals({"t": (empty_df, "amount")}, "total"), [("t", 0, None)]
    )
    assert_rows_equal(
        profile_columns(empty_df.select("id")), [("id", 0, 0, 0, True, False)]
    )


def test_duplicate_parent_keys_do_not_fan_out_child_rows(table):
    child_df = table([[1], [1], [2], [2], [None]], "id int")
    parent_df = table([[1], [1], [3], [None]], "id int")
    assert_rows_equal(
        audit_foreign_keys({"t": ForeignKey(child_df, parent_df, "id")}),
        [("t", 5, 1, 2, 2, 1, 40.0)],
    )


def test_profile_handles_special_column_names_and_treats_signed_zeros_as_equal(table):
    df = table([(0.0, ""), (-0.0, " "), (None, None)], "`a.b` double, `c d` string")
    assert_rows_equal(
        profile_columns(df),
        [("a.b", 3, 2, 1, False, True), ("c d", 3, 2, 2, False, False)],
    )


def test_sentinel_to_null_defaults_to_all_string_columns(table):
    df = table([("?", " ?", 1), ("??", "?", 2)], "a string, b string, n int")
    assert_rows_equal(sentinel_to_null(df, "?"), [(None, " ?", 1), ("??", None, 2)])
