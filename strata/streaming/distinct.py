"""Streaming deduplication that handles arbitrarily late duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from strata.operators.joins import null_safe_join
from strata.plans.reuse import cached
from strata.plans.sizing import fits_broadcast
from strata.storage.catalog import Table
from strata.storage.files import HadoopFileSystem
from strata.storage.warehouse import Warehouse, get_partition_values
from strata.streaming.sinks import for_each_available_batch

_PARTITION_COLUMN = "part"


def append_distinct(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, partition_expr: Column
) -> DataFrame:
    """Deduplicate the stream against the table, append the new rows, and return the table.

    Spark's streaming ``dropDuplicates`` either evicts state past the watermark or grows it without
    bound, so this checks the target table instead. ``partition_expr`` must be non-null and derived
    from the row's values, such as its date. Duplicates then always share a partition, and each
    micro-batch reads only the partitions it affects.
    """
    folder = warehouse.growing_folder(table, stream_df.schema)
    for_each_available_batch(
        warehouse,
        table.name,
        stream_df,
        lambda batch_df, _: append_missing_rows(batch_df, folder, partition_expr),
    )
    warehouse.spark.catalog.refreshTable(warehouse.qualified_name(table))
    return warehouse.read(table)


def append_missing_rows(df: DataFrame, folder: str, partition_expr: Column) -> None:
    """Append distinct rows not already in ``folder``. A retry after a partial write adds only the remainder."""
    spark = df.sparkSession

    def append_rows(missing_df: DataFrame) -> None:
        # Without the hint, every task would write a file to every partition. With it, only large partitions get multiple files.
        missing_df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(folder)

    existing_partitions = {
        name
        for name in HadoopFileSystem(spark, folder).names_in(folder)
        if name.startswith(f"{_PARTITION_COLUMN}=")
    }
    if not existing_partitions:
        append_rows(df.distinct())
        return
    with cached(df.distinct()) as incoming_df:
        affected_partitions = existing_partitions & {
            f"{_PARTITION_COLUMN}={value}"
            for value in get_partition_values(incoming_df, partition_expr)
        }
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
        existing_df = reader.parquet(
            *(f"{folder}/{name}" for name in affected_partitions)
        )
        if fits_broadcast(incoming_df):
            # A small batch can be broadcast in a semi join to find duplicates without shuffling the existing rows.
            existing_df = null_safe_join(
                existing_df, incoming_df, df.columns, "left_semi"
            )
        append_rows(null_safe_join(incoming_df, existing_df, df.columns, "left_anti"))
