"""Tests for order-dependent operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise
from statistics import fmean, median

from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from strata.operators.distributions import summarize_histogram
from strata.operators.ranking import get_latest_per_key, get_top_n, add_running_totals
from strata.operators.rollups import Grain, explode_by_grain
from strata.operators.sequences import find_sequence_gaps
from tests.support import assert_rows_equal, get_physical_plan


def test_latest_per_key_deduplicates_before_shuffle(spark):
    versions_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id % 2 AS key", "id div 50 AS stamp", "id AS run"
    )
    latest_df = get_latest_per_key(versions_df, ["key"], ["stamp", "run"])
    assert_rows_equal(latest_df, [(0, 1, 98), (1, 1, 99)])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_top_n_avoids_global_sort(spark):
    top_df = get_top_n(spark.range(1000), [desc("id")], 2, "rank")
    assert_rows_equal(top_df, [(1, 999), (2, 998)])
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_df
    ) and "rangepartitioning" not in get_physical_plan(top_df)


def test_running_totals_accumulate_across_range_partitions(table, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    weights = random.Random(1).choices(range(10), k=500)
    totals_df = add_running_totals(
        table(enumerate(weights), "place int, weight bigint"), asc("place"), ["weight"]
    )
    assert_rows_equal(
        totals_df, zip(range(500), weights, accumulate(weights), [sum(weights)] * 500)
    )


def test_summarize_histogram_returns_exact_statistics(table):
    rng = random.Random(2)
    groups = {size: rng.choices(range(-5, 20), k=size) for size in (1, 2, 3, 4, 50, 51)}
    bin_counts = Counter(
        (group, value) for group, values in groups.items() for value in [*values, None]
    )
    histogram_df = table(
        [(*bin_key, count) for bin_key, count in bin_counts.items()] + [(0, None, 2)],
        "g int, x int, n bigint",
    )
    expected_rows = [
        (group, len(x) + 1, fmean(x), float(median(x)), min(x), max(x))
        for group, x in groups.items()
    ]
    assert_rows_equal(
        summarize_histogram(histogram_df, ["g"], "x", "n"),
        [*expected_rows, (0, 2, None, None, None, None)],
    )


def test_finds_gaps_within_and_across_bitmap_words_and_blocks(table):
    rng = random.Random(3)
    sequences = {
        "single": [7],
        "unbroken": list(range(60, 200)),
        "word edges": [0, 63, 64, 127],
        "dense": sorted(rng.sample(range(-300, 700), 600)),
        "block edge": [2**26 - 2, 2**26 + 1],
        "sparse": sorted(rng.sample(range(2**40), 50)),
    }
    rows = [
        (name, offset, offset)
        for name, offsets in sequences.items()
        for offset in offsets
    ]
    df = table(rows, "name string, at long, t long")
    expected_rows = [
        (
            name,
            len(offsets),
            offsets[0],
            offsets[-1],
            sum(gaps),
            max(gaps, default=0),
            offsets[0],
            offsets[-1],
        )
        for name, offsets in sequences.items()
        for gaps in [
            [current - previous - 1 for previous, current in pairwise(offsets)]
        ]
    ]
    assert_rows_equal(find_sequence_gaps(df, "name", "at", "t"), expected_rows)


def test_grand_total_is_returned_for_empty_input(table):
    exploded_df = explode_by_grain(
        table([], "shop string, sales int"), [Grain("all"), Grain("by shop", "shop")]
    )
    assert_rows_equal(
        exploded_df.groupBy("grain", "member").agg(F.count("sales")), [("all", None, 0)]
    )
