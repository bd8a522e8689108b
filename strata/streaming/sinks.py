"""Streaming sinks that write to a table through Spark's file sink or ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.sources.landing import FILE_STREAM_OPTIONS
from strata.storage.catalog import Table
from strata.storage.warehouse import Warehouse


def append_available(
    warehouse: Warehouse, table: Table, stream_df: DataFrame
) -> DataFrame:
    """Append the stream's unprocessed rows, stop the query, and return the table."""
    _run_to_completion(_build_file_sink(warehouse, table, stream_df))
    warehouse.spark.catalog.refreshTable(warehouse.qualified_name(table))
    return warehouse.read(table)


def append_continuously(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, interval: str
) -> StreamingQuery:
    """Start a query that appends new rows every ``interval`` until it is stopped.

    It shares its checkpoint with ``append_available``, so either resumes where the other stopped.
    """
    return (
        _build_file_sink(warehouse, table, stream_df)
        .trigger(processingTime=interval)
        .start()
    )


def stream_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table written by ``append_available`` or ``append_continuously`` as a stream."""
    schema = warehouse.read(table).schema
    reader = warehouse.spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(warehouse.growing_folder(table, schema))


def append_each_batch(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform each new micro-batch and append it exactly once, then stop and return the table.

    A micro-batch is a static DataFrame, so ``transform`` can measure its size and re-read other tables.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(warehouse, table, transform(batch_df), batch_id)

    for_each_available_batch(warehouse, table.name, stream_df, append_batch)
    return warehouse.ensure(
        table, warehouse.schema(table) or transform(stream_df).schema
    )


def append_once(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch idempotently, skipping it if it was committed before a restart."""
    if not is_batch_applied(warehouse, table, batch_id):
        warehouse.append(warehouse.draft_batch(table, batch_df), batch_id=batch_id)


def for_each_available_batch(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` until all available data has been processed.

    After a restart the last micro-batch may be replayed with the same id and rows, so
    ``process_batch`` must be idempotent.
    """
    _run_to_completion(
        stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", warehouse.checkpoint_folder(checkpoint_name)
        )
    )


def is_batch_applied(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    """Return whether this micro-batch is already committed, based on ``batch_id`` in the table metadata."""
    last_id = warehouse.notes(table).get("batch_id", -1)
    if batch_id < last_id:
        raise RuntimeError(
            f"{table.name} holds batch {last_id} but got batch {batch_id}: its checkpoint was lost"
        )
    return batch_id == last_id


def _build_file_sink(
    warehouse: Warehouse, table: Table, stream_df: DataFrame
) -> DataStreamWriter:
    return stream_df.writeStream.format("parquet").options(
        path=warehouse.growing_folder(table, stream_df.schema),
        checkpointLocation=warehouse.checkpoint_folder(table.name),
    )


def _run_to_completion(writer: DataStreamWriter) -> None:
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
