"""Tests for lookup joins: consistent results across join strategies and skew handling for hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id, when

from strata.operators.joins import estimate_salt_buckets, lookup_join, null_safe_join
from strata.plans.sizing import fits_broadcast, repartition_for_parallelism
from tests.support import assert_rows_equal, get_physical_plan

FACT_ROW_COUNT = 120_000


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third have key 0, a sixth have a null key, and the rest are evenly distributed."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 2000)
    return spark.range(0, FACT_ROW_COUNT, numPartitions=24).select(
        key.alias("key"), (col("id") % 5).alias("day")
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup covering half the fact keys, with two rows per key and a narrower join key type."""
    return spark.range(2000).select(
        (col("id") / 2).cast("int").alias("key"), (col("id") % 2 * 3).alias("since")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, no_broadcast, how):
    joined = lookup_join(facts, lookup, ["key"], how, col("day") > col("since"))
    expected = facts.join(
        lookup, (facts.key == lookup.key) & (facts.day > lookup.since), how
    ).drop(lookup.key)
    assert (
        "_lane" in get_physical_plan(joined)
        and get_physical_plan(joined).count(f"Range (0, {FACT_ROW_COUNT}") == 1
    )
    assert_rows_equal(
        joined.groupBy(joined.columns).count(),
        expected.groupBy(expected.columns).count().collect(),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    facts, lookup, no_broadcast, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "24")
    joined = lookup_join(facts, lookup.filter("since = 0"), ["key"])
    partition_stats = (
        joined.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), count("since"))
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < FACT_ROW_COUNT / 8


def test_large_lookup_is_not_broadcast(facts, lookup, no_broadcast):
    joined = lookup_join(facts, lookup, ["key"], "left_semi")
    assert "Broadcast" not in get_physical_plan(joined)
    assert joined.count() == facts.filter("key < 1000").count()


def test_only_skewed_keys_get_salt_buckets(facts):
    null_key_buckets, zero_key_buckets = sorted(
        estimate_salt_buckets(facts, ["key"]).values()
    )
    assert 1 < null_key_buckets < zero_key_buckets
    assert estimate_salt_buckets(facts.limit(0), ["key"]) == {}


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    plan = get_physical_plan(lookup_join(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_fits_broadcast_respects_threshold(lookup, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert not fits_broadcast(lookup)
    assert fits_broadcast(lookup.filter("key < 3"))


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    padded = spark.range(300_000).select(
        col("id").alias("key"), repeat(lit("x"), 500).alias("text")
    )
    padded.write.parquet(str(tmp_path / "lookup"))
    lookup = spark.read.parquet(str(tmp_path / "lookup"))
    uniform_facts = spark.range(3_000_000).toDF("key")
    assert "Broadcast" in get_physical_plan(uniform_facts.join(lookup, "key", "left"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(uniform_facts, lookup, ["key"])
    )


def test_lookup_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, lookup, ["key"], "full")


def test_null_safe_join_matches_null_keys(table):
    left = table([(None, 1), (2, 2)], "key int, a int")
    right = table([(None, 3)], "key int, b int")
    assert_rows_equal(null_safe_join(left, right, ["key"]), [(None, 1, 3)])


def test_repartitions_only_large_inputs_with_low_parallelism(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism

    def is_repartitioned(row_count, file_count):
        path = str(tmp_path / f"{row_count} in {file_count}")
        spark.range(0, row_count, numPartitions=file_count).write.parquet(
            path, mode="ignore"
        )
        return "Exchange" in get_physical_plan(
            repartition_for_parallelism(spark.read.parquet(path), ["id"])
        )

    assert is_repartitioned(1_000_000, 1) == (num_cores > 2)
    assert not is_repartitioned(1_000_000, num_cores)
    assert not is_repartitioned(100, 1)
