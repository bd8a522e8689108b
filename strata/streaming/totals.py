"""Incremental aggregation of a stream whose rows may arrive arbitrarily late."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from strata.plans.reuse import cached
from strata.storage.catalog import Table
from strata.storage.warehouse import Warehouse, get_partition_values
from strata.streaming.sinks import for_each_available_batch, is_batch_applied


def update_totals(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    partition_expr: Column,
) -> DataFrame:
    """Merge the stream's new rows into the stored totals exactly once and return the table.

    ``aggregate`` groups rows into totals and must be able to re-aggregate its own output, as with sums and maxima.
    ``partition_expr`` partitions the totals by period; a micro-batch rewrites only the affected partitions.

    A streaming aggregation would need either a watermark, which drops late rows, or unbounded
    state. Here the table is the only state.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.exists(table):
            warehouse.publish(
                warehouse.draft(table, aggregate(batch_df), partition_expr),
                batch_id=batch_id,
            )
        elif not is_batch_applied(warehouse, table, batch_id):
            with cached(aggregate(batch_df)) as batch_totals:
                affected_partitions = get_partition_values(batch_totals, partition_expr)
                totals = aggregate(
                    warehouse.read(table, affected_partitions).unionByName(batch_totals)
                )
                warehouse.append(
                    warehouse.draft(table, totals, partition_expr),
                    replacing=affected_partitions,
                    batch_id=batch_id,
                )

    for_each_available_batch(warehouse, table.name, stream_df, merge_batch)
    return warehouse.ensure(table, aggregate(stream_df).schema)
