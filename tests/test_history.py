"""Tests for SCD Type 2 history: merges, rebuilds, storage, audits and point-in-time joins."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from strata.operators.history import (
    END,
    IS_CURRENT,
    START_DATE,
    Dimension,
    merge_snapshot,
    rebuild_history,
)
from strata.operators.history_checks import audit_history, compute_merge_metrics
from strata.operators.point_in_time import (
    current_only_join,
    point_in_time_join,
    find_unmatched_facts,
)
from strata.storage.catalog import Table
from strata.storage.dimension import HistoryError, StoredDimension
from tests.support import assert_rows_equal, get_physical_plan

ITEM_DIMENSION = Dimension(
    "item", "item_sk", ("name", "color", "price"), ("color", "price"), "day", "line"
)
LINES_SCHEMA = "line int, day date, item string, name string, color string, price int"
SNAPSHOT_SCHEMA = "item string, name string, color string, price int"
VERSIONS_SCHEMA = (
    f"item string, price int, {START_DATE} date, {END} date, {IS_CURRENT} boolean"
)
INITIAL_START_DATE = ITEM_DIMENSION.backdated_to
JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))


def generate_snapshot_rows(snapshot_dates):
    """Generate seeded random snapshot rows with inserts, deletes, duplicates, updates and nulls."""
    choice = random.Random(4).choice
    rows = [
        (
            snapshot_date,
            item,
            choice("ab"),
            choice(["red"] * 6 + ["blue", None]),
            choice([1, 1, 1, 1, 2, None, None]),
        )
        for snapshot_date in snapshot_dates
        for item in [None, *map(str, range(150))]
        for _ in range(choice([0, 1, 1, 1, 1, 1, 1, 2]))
    ]
    return [(line_number, *row) for line_number, row in enumerate(rows)]


def reference_scd2_merge(rows, null_safe):
    """Merge snapshots in date order in plain Python, closing changed or deleted versions and opening new ones."""
    closed = []
    current = {}
    snapshot_dates = sorted({row[1] for row in rows})
    for snapshot_date in snapshot_dates:
        snapshot = {
            item: values
            for _, row_date, item, *values in rows
            if row_date == snapshot_date and item is not None
        }
        for item, (values, start) in list(current.items()):
            tracked_pairs = zip(values[1:], snapshot.get(item, values)[1:])
            if item not in snapshot or any(
                old != new and (null_safe or None not in (old, new))
                for old, new in tracked_pairs
            ):
                closed.append(
                    (item, *current.pop(item)[0], start, snapshot_date, False)
                )
        for item, values in snapshot.items():
            current.setdefault(
                item,
                (
                    values,
                    (
                        INITIAL_START_DATE
                        if snapshot_date == snapshot_dates[0]
                        else snapshot_date
                    ),
                ),
            )
    return closed + [
        (item, *values, start, None, True) for item, (values, start) in current.items()
    ]


@pytest.fixture
def stored(warehouse, table):
    """Return a stored dimension backfilled with items a and b."""
    items = StoredDimension(warehouse, Table("items", "Items"), ITEM_DIMENSION)
    items.backfill(
        table(
            [(1, JAN, "a", "A", "red", 1), (2, JAN, "b", "B", "red", 1)], LINES_SCHEMA
        )
    )
    return items


@pytest.mark.parametrize("null_safe", [True, False])
def test_rebuild_history_matches_reference_merge(table, null_safe):
    rows = generate_snapshot_rows([date(2025, month, 1) for month in range(1, 13)])
    history = rebuild_history(
        table(rows, LINES_SCHEMA), replace(ITEM_DIMENSION, null_safe=null_safe)
    )
    assert_rows_equal(history.drop("item_sk"), reference_scd2_merge(rows, null_safe))


@pytest.mark.parametrize("null_safe", [True, False])
def test_incremental_merges_match_rebuild_with_unique_surrogate_keys(
    warehouse, table, null_safe
):
    snapshots = table(generate_snapshot_rows([JAN, FEB, MAR, APR]), LINES_SCHEMA)
    dimension = replace(ITEM_DIMENSION, null_safe=null_safe)
    items = StoredDimension(warehouse, Table("items", "Items"), dimension)
    items.backfill(snapshots)
    assert items.merge_new_snapshots(snapshots) == [FEB, MAR, APR]
    assert items.merge_new_snapshots(snapshots) == []
    rebuilt = rebuild_history(snapshots, dimension).collect()
    assert_rows_equal(items.read(), rebuilt)
    assert len({row.item_sk for row in rebuilt}) == len(rebuilt)


def test_merge_is_idempotent_and_preserves_closed_version_files(stored, table):
    snapshot = table([("a", "A", "red", 2), ("c", "C", "red", 1)], SNAPSHOT_SCHEMA)
    stored.merge(snapshot, FEB)
    before = stored.read().collect()
    closed_files = set(stored.read().inputFiles()) - set(stored.current().inputFiles())
    stored.merge(snapshot, FEB)
    assert_rows_equal(stored.read(), before)
    assert closed_files and closed_files <= set(stored.read().inputFiles())


def test_same_day_correction_gets_new_surrogate_keys(stored, table):
    stored.merge(table([("a", "A", "red", 2)], SNAPSHOT_SCHEMA), FEB)
    stored.merge(table([("a", "A", "red", 3)], SNAPSHOT_SCHEMA), FEB)
    versions = stored.read().filter("item = 'a'")
    assert_rows_equal(
        versions.select("price", START_DATE, END),
        [(1, INITIAL_START_DATE, FEB), (2, FEB, FEB), (3, FEB, None)],
    )
    assert versions.select("item_sk").distinct().count() == 3


def test_invalid_merge_raises_and_leaves_history_unchanged(stored, table):
    before = stored.read().collect()
    with pytest.raises(HistoryError, match="2 current versions"):
        stored.merge(
            table([("c", "C", "red", 1), ("c", "C", "red", 2)], SNAPSHOT_SCHEMA), FEB
        )
    with pytest.raises(HistoryError, match="older"):
        stored.merge(table([], SNAPSHOT_SCHEMA), date(2024, 1, 1))
    assert_rows_equal(stored.read(), before)
    assert stored.merged_through() == JAN


def test_merge_rejects_out_of_order_snapshot(stored, table):
    stored.merge(table([("a", "A", "red", 3)], SNAPSHOT_SCHEMA), MAR)
    with pytest.raises(HistoryError, match="lines of 2025-02-01 are older"):
        stored.merge_new_snapshots(
            table(
                [(3, FEB, "a", "A", "red", 2), (4, APR, "a", "A", "red", 4)],
                LINES_SCHEMA,
            )
        )
    assert stored.merged_days() == [JAN, MAR]


def test_merge_rejects_late_rows_for_earlier_merged_snapshot(stored, table):
    rows = [(3, FEB, "a", "A", "red", 2), (4, MAR, "a", "A", "red", 3)]
    stored.merge_new_snapshots(table(rows, LINES_SCHEMA))
    with pytest.raises(HistoryError, match="lines of 2025-02-01 are older"):
        stored.merge_new_snapshots(
            table([*rows, (5, FEB, "b", "B", "red", 1)], LINES_SCHEMA)
        )


def test_merge_and_validation_share_one_shuffle(stored, table):
    versions = merge_snapshot(
        stored.current(),
        table([("a", "A", "red", 3)], SNAPSHOT_SCHEMA),
        ITEM_DIMENSION,
        FEB,
    )
    assert (
        get_physical_plan(
            versions.selectExpr("*", f"count_if({IS_CURRENT}) OVER (PARTITION BY item)")
        ).count("Exchange")
        == 1
    )


def test_merge_requires_initial_load(warehouse, table):
    items = StoredDimension(warehouse, Table("items", "Items"), ITEM_DIMENSION)
    with pytest.raises(HistoryError, match="initial load"):
        items.merge_new_snapshots(table([(1, JAN, "a", "A", "red", 1)], LINES_SCHEMA))


def test_audit_history_detects_integrity_violations(table):
    history = [
        *[("returned", 1, JAN, FEB, False), ("returned", 1, MAR, None, True)],
        *[("overlapping", 1, JAN, MAR, False), ("overlapping", 2, FEB, None, True)],
        *[("twice open", 1, JAN, None, True), ("twice open", 2, FEB, None, True)],
        *[("never closed", 1, JAN, None, True), ("wrongly closed", 1, JAN, FEB, False)],
    ]
    active_items = table(
        [["returned"], ["overlapping"], ["twice open"], ["wrongly closed"]],
        "item string",
    )
    audit = audit_history(table(history, VERSIONS_SCHEMA), active_items, "item")
    assert_rows_equal(
        audit.select("item", "overlap_count", "gap_days", "is_valid"),
        [
            ("returned", 0, 28, True),
            ("overlapping", 1, 0, False),
            ("twice open", 1, 0, False),
            ("never closed", 0, 0, False),
            ("wrongly closed", 0, 0, False),
        ],
    )


def test_merge_metrics_detect_unmerged_snapshot(stored, table):
    snapshots = table(
        [
            (1, JAN, "a", "A", "red", 1),
            (2, JAN, "b", "B", "red", 1),
            (3, FEB, "a", "A", "red", 2),
        ],
        LINES_SCHEMA,
    )
    assert (
        compute_merge_metrics(stored.read(), snapshots, ITEM_DIMENSION)
        .first()
        .rows_touched_on_repeat
        == 3
    )


def test_every_fact_has_point_in_time_match_or_unmatched_reason(table):
    history = table(
        [
            ("a", 1, FEB, MAR, False),
            ("a", 2, MAR, APR, False),
            ("a", 3, MAY, None, True),
        ],
        VERSIONS_SCHEMA,
    )
    facts = table(
        [*(("a", day) for day in (JAN, FEB, MAR, APR, MAY, None)), (None, FEB)],
        "item string, sold date",
    )
    joined = point_in_time_join(facts, history, "item", "sold")
    assert_rows_equal(joined.select("sold", "price"), [(FEB, 1), (MAR, 2), (MAY, 3)])
    assert_rows_equal(
        find_unmatched_facts(facts, history, "item", "sold", "unknown"),
        [
            ("a", JAN, "before_first_version"),
            ("a", APR, "not_listed"),
            ("a", None, "no_date"),
            (None, FEB, "unknown"),
        ],
    )
    assert_rows_equal(
        current_only_join(facts, history, "item").select("price"), [(3,)] * 6
    )


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_point_in_time_join_handles_frequently_changing_entity(
    table, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(6)
    change_dates = sorted(JAN + timedelta(days) for days in rng.sample(range(300), 200))
    intervals = [interval for interval in pairwise(change_dates) if rng.random() < 0.9]
    intervals = [
        (INITIAL_START_DATE, change_dates[0]),
        *intervals,
        (change_dates[-1], None),
    ]
    versions = [
        ("busy", price, start, end, end is None)
        for price, (start, end) in enumerate(intervals)
    ]
    versions += [("steady", 1, FEB, MAR, False), ("steady", 2, MAR, None, True)]
    sales = [
        (item, JAN + timedelta(days))
        for item in ("busy", "steady")
        for days in [-9999, *range(-70, 400), 9999]
    ]
    expected_prices = {
        (item, sale_date): price
        for item, sale_date in sales
        for version_item, price, start, end, _ in versions
        if item == version_item and start <= sale_date < (end or date.max)
    }

    facts = table(sales, "item string, sold date")
    history = table(versions, VERSIONS_SCHEMA)
    joined = point_in_time_join(facts, history, "item", "sold")
    assert "_period" in get_physical_plan(joined)
    assert_rows_equal(
        joined.select("item", "sold", "price"),
        [(*sale, price) for sale, price in expected_prices.items()],
    )
    assert_rows_equal(
        find_unmatched_facts(facts, history, "item", "sold", "unknown").drop("reason"),
        set(sales) - set(expected_prices),
    )


def test_point_in_time_join_scans_facts_once_and_handles_skew_without_broadcast(
    spark, table, set_conf, no_broadcast
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "24")
    change_dates = [JAN + timedelta(3 * i) for i in range(33)]
    versions = [
        ("busy", price, *interval, interval[1] is None)
        for price, interval in enumerate(pairwise([*change_dates, None]))
    ]
    versions += [(item, 1, JAN, None, True) for item in ["hot", *map(str, range(500))]]
    item_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN 'busy' ELSE string(id % 500) END AS item"
    facts = spark.range(90_000).selectExpr(
        "id", item_expr, f"date_add(DATE '{JAN}', int(id % 101)) AS sold"
    )

    joined = point_in_time_join(
        facts, table(versions, VERSIONS_SCHEMA), "item", "sold", ["id"]
    )
    by_partition = joined.groupBy(spark_partition_id())
    partition_stats = by_partition.agg(
        count("*").alias("rows"), F.sum("price").alias("paid")
    ).collect()
    assert get_physical_plan(joined).count("Range (0, 90000") == 1
    assert (
        max(stats.rows for stats in partition_stats) < 90_000 / 8
        and sum(stats.rows for stats in partition_stats) == 90_000
    )
    assert sum(stats.paid for stats in partition_stats) == sum(
        min(n % 101 // 3, 32) if n % 30 == 1 else 1 for n in range(90_000)
    )
