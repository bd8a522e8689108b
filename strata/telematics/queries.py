"""Ad hoc telematics queries over a Parquet copy of the Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.datasets import read_dataset, stream_dataset
from strata.sources.landing import INGESTED_AT
from strata.sources.messages import MESSAGE_POSITION, KafkaTopic
from strata.storage.warehouse import Warehouse, store_result
from strata.telematics import gold, repairs, streams, tables
from strata.telematics.events import EVENT_FIELDS, parse_events

_MESSAGES_DATASET = "telematics_messages"


def bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message into the bronze event table, with its Kafka metadata."""
    return streams.ingest_events(
        _create_warehouse(spark), _stream_messages(spark, data_dir)
    ).drop(INGESTED_AT)


def live_feed(
    spark: SparkSession, data_dir: str, topic: KafkaTopic | None = None
) -> DataFrame:
    """Return the bronze events once the live feed has caught up with ``topic``, or ``data_dir`` if none is given.

    The stream is then stopped so that this function can return. The ``telematics-feed`` command
    leaves it running.
    """
    warehouse = _create_warehouse(spark)
    messages = topic.stream(spark) if topic else _stream_messages(spark, data_dir)
    query = streams.start_live_feed(warehouse, messages, interval="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return warehouse.read(tables.BRONZE_EVENTS).drop(INGESTED_AT)


def bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that parse to nulls, each with its failure reason, to expose silent data loss."""
    quarantined_df = streams.quarantine_faulty(
        _create_warehouse(spark), _stream_messages(spark, data_dir)
    )
    return quarantined_df.select(
        "kafka_partition", "kafka_offset", "reason", "value_bytes"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the submitted repairs in order and return where each message is stored."""
    warehouse = _create_warehouse(spark)
    repairs_df = read_dataset(spark, data_dir, "telematics_repairs")
    repairs.route_messages(warehouse, _stream_messages(spark, data_dir))
    repairs.replay_in_order(warehouse, repairs_df)
    return repairs.locate_messages(warehouse)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a silver table, deduplicating redelivered events."""
    return streams.update_distinct_events(
        _create_warehouse(spark), _stream_messages(spark, data_dir)
    )


def hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and speeds per event type, by event time and including late data."""
    return streams.update_hourly_events(
        _create_warehouse(spark), _stream_messages(spark, data_dir)
    )


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, with speeds and harsh event counts, from deduplicated events."""
    return gold.sessionize_trips(
        _load_events(spark, data_dir)
        .select(*EVENT_FIELDS)
        .dropna(subset="event_id")
        .distinct()
    )


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, offset range and gaps per Kafka partition."""
    return gold.audit_partitions(read_dataset(spark, data_dir, _MESSAGES_DATASET))


def upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of delays between event time and broker arrival, in hours."""
    return gold.compute_upload_delays(_load_events(spark, data_dir))


def behavior_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and mean speed per vehicle and event type."""
    return store_result(
        tables.BEHAVIOR_BY_VEHICLE,
        gold.summarize_behavior_by_vehicle(_load_events(spark, data_dir)),
    )


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's share of all events and mean speed across the fleet."""
    return store_result(
        tables.EVENT_SUMMARY, gold.summarize_events(_load_events(spark, data_dir))
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(
        read_dataset(spark, data_dir, _MESSAGES_DATASET, spread_by=MESSAGE_POSITION)
    )


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(
        spark, data_dir, _MESSAGES_DATASET, spread_by=MESSAGE_POSITION
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "telematics")
