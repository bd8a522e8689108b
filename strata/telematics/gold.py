"""Gold-layer aggregations of driving events and their Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_seconds,
)

from strata.functions.aggregates import rounded_mean, row_count
from strata.functions.columns import computed_once
from strata.functions.dates import iso_timestamp, utc_hour
from strata.operators.ranking import add_share_of_total
from strata.operators.sequences import find_sequence_gaps

HARSH_EVENTS = ("hard_brake", "rapid_acceleration", "speeding", "harsh_cornering")


def summarize_behavior_by_vehicle(events: DataFrame) -> DataFrame:
    """Return the event count and mean speed per vehicle and event type."""
    return _aggregate_count_and_speed(events, "vehicle_id", "event_type")


def summarize_events(events: DataFrame) -> DataFrame:
    """Return each event type's count, share of all events and mean speed."""
    shares = add_share_of_total(
        _aggregate_count_and_speed(events, "event_type"), "event_count", "pct_of_total"
    )
    return shares.select("event_type", "event_count", "pct_of_total", "avg_speed_mph")


def to_hourly_increments(events: DataFrame) -> DataFrame:
    """Map each event with a valid timestamp to a partial aggregate for its UTC hour. Supports streaming."""
    speed = col("speed_mph")
    bucketed_df = events.withColumn(
        "hour_start", computed_once(utc_hour(iso_timestamp("event_timestamp")))
    )
    return bucketed_df.filter(col("hour_start").isNotNull()).select(
        "hour_start",
        "event_type",
        lit(1).alias("event_count"),
        speed.alias("max_speed_mph"),
        speed.alias("speed_sum"),
        speed.isNotNull().cast("int").alias("speed_count"),
    )


def add_up_hours(hours: DataFrame) -> DataFrame:
    """Aggregate counts and speeds per hour and event type, from ``to_hourly_increments`` or existing totals."""
    return hours.groupBy("hour_start", "event_type").agg(
        F.sum("event_count").alias("event_count"),
        try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed_mph"),
        F.max("max_speed_mph").alias("max_speed_mph"),
        *(F.sum(name).alias(name) for name in ("speed_sum", "speed_count")),
    )


def sessionize_trips(events: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize each vehicle's events into trips, with speed statistics and harsh event counts.

    A gap longer than ``max_gap_minutes`` starts a new trip. Events in a time bucket of that length
    always share a trip, so buckets are pre-aggregated before the shuffle. Only the buckets are
    sorted, however many events a vehicle has.
    """
    gap_micros = max_gap_minutes * 60 * 10**6
    speed = col("speed_mph")
    timestamped_df = events.withColumn(
        "time", computed_once(unix_micros(iso_timestamp("event_timestamp")))
    )
    buckets = timestamped_df.dropna(subset=["vehicle_id", "time"]).groupBy(
        "vehicle_id", col("time") - pmod("time", gap_micros)
    )
    buckets = buckets.agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        row_count().alias("events"),
        count_if(col("event_type").isin(*HARSH_EVENTS)).alias("harsh"),
        F.sum(speed).alias("speed_sum"),
        count(speed).alias("speeds"),
        F.max(speed).alias("fastest"),
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("first")
    flagged_df = buckets.withColumn(
        "follows_pause", col("first") - lag("last").over(vehicle_window) > gap_micros
    )
    sessionized_df = flagged_df.withColumn(
        "trip", count_if("follows_pause").over(vehicle_window)
    )
    trips = sessionized_df.groupBy("vehicle_id", "trip").agg(
        timestamp_micros(F.min("first")).alias("trip_start"),
        timestamp_micros(F.max("last")).alias("trip_end"),
        F.sum("events").alias("event_count"),
        F.sum("harsh").alias("harsh_event_count"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed_mph"),
        F.max("fastest").alias("max_speed_mph"),
    )
    return trips.drop("trip")


def compute_upload_delays(events: DataFrame) -> DataFrame:
    """Count events by the whole hours from event time to arrival; the delay is null without a valid timestamp.

    This shows how long an hour's totals keep changing. A negative delay means the device clock is ahead.
    """
    delay_seconds = unix_seconds("kafka_timestamp") - unix_seconds(
        iso_timestamp("event_timestamp")
    )
    delays = events.groupBy(floor(delay_seconds / 3600).alias("hours_late")).agg(
        row_count().alias("event_count")
    )
    return add_share_of_total(delays, "event_count", "pct_of_total")


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and gaps per Kafka partition, to detect skew and data loss."""
    return find_sequence_gaps(
        messages, "kafka_partition", "kafka_offset", "kafka_timestamp"
    ).withColumnsRenamed(
        {
            "first": "first_offset",
            "last": "last_offset",
            "missing": "missing_offsets",
            "earliest": "first_arrival",
            "latest": "last_arrival",
        }
    )


def _aggregate_count_and_speed(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        row_count().alias("event_count"),
        rounded_mean("speed_mph", 1).alias("avg_speed_mph"),
    )
