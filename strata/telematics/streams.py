"""Incremental table updates from a stream of messages.

``messages`` is ``KafkaTopic.stream`` or any other stream with the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    pmod,
    substring_index,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import iso_date, month_start, utc_date
from strata.sources.landing import INGESTED_AT
from strata.storage.warehouse import Warehouse
from strata.streaming.distinct import append_distinct
from strata.streaming.sinks import append_available, append_continuously
from strata.streaming.totals import update_totals
from strata.telematics import gold, tables
from strata.telematics.events import EVENT_FIELDS, find_invalid_messages, parse_events

# Events without a date in this range are hash-partitioned by id to limit the partition count and avoid skew.
_VALID_YEAR_RANGE = (2000, 2099)
_UNDATED_PARTITIONS = 64


def ingest_events(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Append the messages received since the last run to bronze, stop the query, and return the table."""
    return append_available(warehouse, tables.BRONZE_EVENTS, _to_bronze_rows(messages))


def start_live_feed(
    warehouse: Warehouse, messages: DataFrame, interval: str = "30 seconds"
) -> StreamingQuery:
    """Start a long-running stream into bronze. It shares a checkpoint with ``ingest_events``, so either can resume."""
    return append_continuously(
        warehouse, tables.BRONZE_EVENTS, _to_bronze_rows(messages), interval
    )


def quarantine_faulty(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Quarantine invalid messages with their raw bytes, so that they can be repaired and replayed."""
    return append_available(
        warehouse, tables.QUARANTINE, find_invalid_messages(messages)
    )


def update_distinct_events(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Deduplicate and append events with a non-null id, however often or late the broker redelivers them."""
    events = (
        parse_events(messages).filter(col("event_id").isNotNull()).select(*EVENT_FIELDS)
    )
    event_date = iso_date(substring_index("event_timestamp", "T", 1))
    fallback_partition = concat(
        lit("undated-"), pmod(F.hash("event_id"), _UNDATED_PARTITIONS)
    )
    partition_expr = when(
        year(event_date).between(*_VALID_YEAR_RANGE), event_date.cast("string")
    ).otherwise(fallback_partition)
    return append_distinct(warehouse, tables.DISTINCT_EVENTS, events, partition_expr)


def update_hourly_events(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Merge new events into the hourly totals by event time, however late they arrive, and return the totals."""
    increments = gold.to_hourly_increments(parse_events(messages))
    month = month_start(utc_date("hour_start"))
    hourly_totals = update_totals(
        warehouse, tables.HOURLY_EVENTS, increments, gold.add_up_hours, month
    )
    return hourly_totals.drop("speed_sum", "speed_count")


def _to_bronze_rows(messages: DataFrame) -> DataFrame:
    return parse_events(messages).withColumn(INGESTED_AT, current_timestamp())
