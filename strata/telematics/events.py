"""Parse broker messages into driving events. Every function accepts batch or streaming DataFrames."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length, when, zeroifnull

from strata.functions.json_text import literal_text, value_text
from strata.sources.messages import MESSAGE_POSITION, parse_messages

EVENT_FIELDS = ["event_id", "vehicle_id", "event_type", "speed_mph", "event_timestamp"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields, null where unparseable, and a ``reason`` naming the first failed validation check."""
    body = col("body")
    # Any JSON value can be stored as a string, so only the speed can have the wrong type.
    speed = literal_text(body["speed_mph"]).try_cast("double")
    reason = (
        when(zeroifnull(octet_length("kafka_value")) == 0, "no_value")
        .when(body.isNull(), "not_json_object")
        .when(
            reduce(or_, (body[name].isNull() for name in EVENT_FIELDS)), "missing_field"
        )
        .when(speed.isNull(), "bad_speed")
    )
    fields = {name: value_text(body[name]) for name in EVENT_FIELDS} | {
        "speed_mph": speed,
        "reason": reason,
    }
    return parse_messages(messages, EVENT_FIELDS).withColumns(fields).drop("body")


def select_events(judged: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the event fields and Kafka metadata from the output of ``validate_messages``."""
    key = make_valid_utf8(col("kafka_key").cast("string")).alias("kafka_key")
    return judged.select(
        *EVENT_FIELDS, key, *MESSAGE_POSITION, "kafka_timestamp", *extra_columns
    )


def as_quarantined(judged: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their failure reason and payload size."""
    payload_size = octet_length("kafka_value").alias("value_bytes")
    invalid_df = judged.filter(col("reason").isNotNull())
    return invalid_df.select(
        *MESSAGE_POSITION,
        "reason",
        payload_size,
        "kafka_timestamp",
        "kafka_key",
        "kafka_value",
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each message into an event with its Kafka metadata. Unparseable fields are null."""
    return select_events(validate_messages(messages))


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that would parse to nulls, each with the first ``reason`` that applies."""
    return as_quarantined(validate_messages(messages))
