"""Tests for streaming writes to tables: upserts, incremental aggregation, deduplication and restart recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from strata.storage.catalog import Table
from strata.streaming.distinct import append_missing_rows, append_distinct
from strata.streaming.sinks import is_batch_applied
from strata.streaming.totals import update_totals
from strata.streaming.upsert import MergeOnReadTable
from tests.support import (
    ParquetStreamSource,
    assert_rows_equal,
    delete_last_checkpoint_commit,
    local_path,
)

READINGS = Table("readings", "Readings")
SCHEMA = "day int, key string, stamp int"


@pytest.fixture
def feed(spark, landing):
    return ParquetStreamSource(spark, landing, SCHEMA)


@pytest.fixture(params=["10mb", "-1"], ids=["small batches", "large batches"])
def any_batch_size(request, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", request.param)


def test_upsert_keeps_latest_row_and_is_idempotent(warehouse, table, any_batch_size):
    readings = MergeOnReadTable(warehouse, READINGS, ["day", "key"], ["stamp"])
    readings.merge(
        table(
            [(1, "a", 5), (2, "a", 5), (2, None, 5), (2, "idle", 5), (2, "a", 4)],
            SCHEMA,
        )
    )
    changes_df = table([(2, "a", 3), (2, None, 6), (2, None, 6), (3, "a", 1)], SCHEMA)
    readings.merge(changes_df)
    readings.merge(changes_df)
    assert_rows_equal(
        readings.read(),
        [(1, "a", 5), (2, "a", 5), (2, None, 6), (2, "idle", 5), (3, "a", 1)],
    )


def test_upsert_does_not_rewrite_base_files_until_compaction(spark, warehouse):
    readings = MergeOnReadTable(warehouse, READINGS, ["id"], ["stamp"])
    readings.merge(spark.range(200_000).withColumn("stamp", lit(1)))
    base_files = warehouse.read(readings.base).inputFiles()
    readings.merge(spark.range(0, 200_000, 1000).withColumn("stamp", lit(2)))
    assert (
        warehouse.read(readings.base).inputFiles() == base_files
        and warehouse.read(readings.changed).count() == 200
    )
    count_sql = f"SELECT stamp, count(*) FROM {warehouse.qualified_name(READINGS)} GROUP BY stamp"
    assert_rows_equal(spark.sql(count_sql), [(1, 199_800), (2, 200)])
    readings.fold()
    assert warehouse.read(readings.changed).isEmpty()
    assert_rows_equal(spark.sql(count_sql), [(1, 199_800), (2, 200)])


def test_empty_stream_creates_empty_table(warehouse, feed):
    readings = MergeOnReadTable(warehouse, READINGS, ["day", "key"], ["stamp"])
    assert readings.merge_available(feed.stream()).count() == 0
    assert_rows_equal(
        readings.merge_available(feed.deliver([(1, "a", 1)])), [(1, "a", 1)]
    )


def test_late_rows_are_aggregated_once_and_rewrite_only_affected_partitions(
    warehouse, restarted, feed
):
    def aggregate(df):
        return df.groupBy("day", "key").agg(F.sum("stamp").alias("stamp"))

    def process_batch(target_warehouse, rows):
        return update_totals(
            target_warehouse, READINGS, feed.deliver(rows), aggregate, col("day")
        )

    process_batch(warehouse, [(1, None, 1), (1, None, 2), (2, "a", 4)])
    unaffected_files = warehouse.read(READINGS, ["2"]).inputFiles()
    process_batch(warehouse, [(1, None, 8), (3, "a", 16)])
    delete_last_checkpoint_commit(warehouse, READINGS.name)
    assert_rows_equal(
        process_batch(restarted, []), [(1, None, 11), (2, "a", 4), (3, "a", 16)]
    )
    assert restarted.read(READINGS, ["2"]).inputFiles() == unaffected_files


def test_deduplication_reads_only_affected_partitions(
    warehouse, restarted, feed, any_batch_size
):
    append_distinct(
        warehouse,
        READINGS,
        feed.deliver([(1, "a", 1), (2, None, 1), (2, None, 1)]),
        col("day"),
    )
    (unaffected_file,) = local_path(warehouse.root).rglob("part=1/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so that the test fails if the next batch reads it.
    unaffected_file.write_bytes(b"not Parquet")
    append_distinct(
        restarted,
        READINGS,
        feed.deliver([(2, None, 1), (2, None, 2), (3, "a", 1)]),
        col("day"),
    )
    unaffected_file.write_bytes(original_bytes)
    assert_rows_equal(
        restarted.read(READINGS), [(1, "a", 1), (2, None, 1), (2, None, 2), (3, "a", 1)]
    )


def test_writes_one_file_per_small_partition_despite_many_tasks(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    append_missing_rows(spark.range(9000), str(tmp_path / "rows"), col("id") % 15)
    assert len(list(tmp_path.rglob("*.parquet"))) == 15


def test_lost_checkpoint_raises_instead_of_reprocessing(spark, warehouse):
    warehouse.replace(READINGS, spark.range(1), batch_id=3)
    assert (
        is_batch_applied(warehouse, READINGS, 3),
        is_batch_applied(warehouse, READINGS, 4),
    ) == (True, False)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        is_batch_applied(warehouse, READINGS, 0)
