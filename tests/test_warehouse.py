"""Tests for warehouse tables: atomic replacement and catalog registration."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from strata.plans.concurrency import run_concurrently
from strata.session import get_shared_folder
from strata.storage.catalog import Table
from strata.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, local_path

SHOPS = Table("shops", "The chain's shops \\ outlets", {"town": "Where it's found"})


def read_shops_from_catalog(warehouse):
    return warehouse.spark.table(warehouse.qualified_name(SHOPS))


def test_replacing_table_from_itself_updates_schema_and_comments(
    spark, warehouse, table
):
    original_df = warehouse.replace(SHOPS, table([(1, "x")], "id int, junk string"))
    pre_replace_df = read_shops_from_catalog(warehouse)
    warehouse.replace(SHOPS, original_df.select("id", lit("Ely").alias("town")))

    assert_rows_equal(warehouse.read(SHOPS), [(1, "Ely")])
    assert_rows_equal(read_shops_from_catalog(warehouse), [(1, "Ely")])
    assert_rows_equal(pre_replace_df, [(1, "x")])
    table_name = warehouse.qualified_name(SHOPS)
    assert spark.catalog.getTable(table_name).description == SHOPS.comment
    assert [column.description for column in spark.catalog.listColumns(table_name)] == [
        None,
        "Where it's found",
    ]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, warehouse):
    warehouse.replace(SHOPS, spark.range(2), day=1)
    with pytest.raises(Exception, match="broken row"):
        warehouse.replace(
            SHOPS, spark.range(9).filter("id < 8 OR raise_error('broken row')"), day=2
        )
    assert_rows_equal(read_shops_from_catalog(warehouse), [(0,), (1,)])
    assert warehouse.notes(SHOPS) == {"day": 1}


def test_staged_write_is_not_visible_until_appended(spark, warehouse):
    warehouse.replace(SHOPS, spark.range(1), first=True)
    staged_write = warehouse.draft(
        SHOPS, spark.range(1, 2).withColumn("town", lit("Ely"))
    )
    assert_rows_equal(read_shops_from_catalog(warehouse), [(0,)])
    warehouse.append(staged_write, second=True)
    assert_rows_equal(read_shops_from_catalog(warehouse), [(0, None), (1, "Ely")])
    assert warehouse.notes(SHOPS) == {"first": True, "second": True}


def test_append_registers_only_new_batch_and_hides_uncommitted_batches(
    spark, warehouse, restarted, monkeypatch
):
    for i in range(5):
        warehouse.append(
            warehouse.draft_batch(SHOPS, spark.range(i, i + 1, numPartitions=1))
        )
    warehouse.draft_batch(SHOPS, spark.range(90, 99))
    assert (
        warehouse.read(SHOPS).count() == read_shops_from_catalog(warehouse).count() == 5
    )

    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    warehouse.append(warehouse.draft_batch(SHOPS, spark.range(5, 6)))
    assert " ".join(statements).count(" PARTITION (") == 2
    restarted.ensure(SHOPS, StructType())
    for df in (
        warehouse.read(SHOPS),
        read_shops_from_catalog(warehouse),
        read_shops_from_catalog(restarted),
    ):
        assert_rows_equal(df, zip(range(6)))
    warehouse.publish(
        warehouse.draft_batch(SHOPS, warehouse.read(SHOPS).filter("id = 2"))
    )
    assert_rows_equal(read_shops_from_catalog(warehouse), [(2,)])
    assert len(warehouse.unused_folders()) == 7
    with pytest.raises(ValueError, match="both batches and other"):
        warehouse.append(warehouse.draft(SHOPS, spark.range(1)))


def test_reads_and_overwrites_individual_partitions(warehouse, table):
    warehouse.replace(
        SHOPS, table([(1, "old"), (2, "old")], "id int, town string"), col("id")
    )
    warehouse.append(
        warehouse.draft(SHOPS, table([(2, "new")], "id int, town string"), col("id")),
        replacing=["2"],
    )
    assert_rows_equal(read_shops_from_catalog(warehouse), [(1, "old"), (2, "new")])
    assert_rows_equal(warehouse.read(SHOPS, ["1"]), [(1, "old")])
    assert_rows_equal(
        warehouse.spark.read.parquet(*warehouse.unused_folders()), [(2, "old")]
    )


def test_reads_latest_table_version_after_restart(spark, warehouse, restarted):
    for row_count in range(1, 7):
        warehouse.replace(SHOPS, spark.range(0, row_count, numPartitions=1))
    restarted.ensure(SHOPS, StructType.fromDDL("ignored int"))
    assert (
        read_shops_from_catalog(restarted).count() == restarted.read(SHOPS).count() == 6
    )
    unused_dirs = set(map(local_path, restarted.unused_folders()))
    assert (
        len(unused_dirs) == 5
        and local_path(restarted.read(SHOPS).inputFiles()[0]).parent not in unused_dirs
    )


def test_reading_missing_table_raises_until_created(warehouse):
    with pytest.raises(LookupError, match="shops"):
        warehouse.read(SHOPS)
    warehouse.ensure(SHOPS, StructType.fromDDL("id int"))
    assert warehouse.read(SHOPS).columns == ["id"]
    assert (
        warehouse.read(SHOPS).count() == read_shops_from_catalog(warehouse).count() == 0
    )


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Jo's tables"), "awkward_folder")
    warehouse.replace(SHOPS, spark.range(3), col("id"))
    assert (
        read_shops_from_catalog(warehouse).count() == warehouse.read(SHOPS).count() == 3
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_only_scratch_database_is_dropped_on_exit(spark, tmp_path, table, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(
        "strata.storage.warehouse.atexit",
        SimpleNamespace(register=exit_handlers.append),
    )
    persistent = Warehouse(spark, str(tmp_path), "lasting_shops")
    scratch = Warehouse.scratch(spark, "shops")
    for warehouse in (persistent, scratch):
        warehouse.replace(SHOPS, table([(1,)], "id int"))
    for handler in exit_handlers:
        handler()
    assert not spark.catalog.databaseExists(scratch.namespace.name)
    assert_rows_equal(read_shops_from_catalog(persistent), [(1,)])
