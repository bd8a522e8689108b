"""Telematics table definitions."""

from __future__ import annotations

from strata.storage.catalog import Table

BRONZE_EVENTS = Table(
    "bronze_telematics_events",
    "One row per broker message, resent and unreadable ones included",
    {
        "event_timestamp": "The device's time, as sent",
        "kafka_timestamp": "When the message reached the broker",
    },
)
QUARANTINE = Table(
    "quarantine_telematics_messages",
    "Messages that do not parse to a complete event, with their raw bytes",
    {"reason": "no_value, not_json_object, missing_field or bad_speed"},
)
VALID_EVENTS = Table(
    "bronze_telematics_sound_events",
    "One row per message that was sound or has been repaired",
    {
        "repair_id": "The repair that the event was read from; null if the message was sound"
    },
)
UNREPAIRED_MESSAGES = Table(
    "quarantine_telematics_unrepaired", "Faulty messages that wait for a repair"
)
SILVER_EVENTS = Table(
    "silver_telematics_events",
    "Driving events without broker columns, one row per message",
)
DISTINCT_EVENTS = Table(
    "silver_telematics_distinct_events", "Driving events with an id, each once"
)
BEHAVIOR_BY_VEHICLE = Table(
    "gold_driving_behavior_by_vehicle",
    "Event count and mean speed per vehicle and event type",
)
EVENT_SUMMARY = Table(
    "gold_driving_event_summary",
    "Share and mean speed of each event type across the fleet",
)
HOURLY_EVENTS = Table(
    "gold_driving_hourly",
    "Event count and speeds per hour and event type, updated as messages arrive",
    {
        "hour_start": "The UTC hour in which the event happened, not that in which it arrived",
        "speed_sum": "Kept with speed_count, so that later events can correct the mean",
    },
)
