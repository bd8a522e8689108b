"""Tests for Kafka message parsing and the streaming telematics tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from strata.sources.datasets import read_dataset
from strata.sources.landing import INGESTED_AT
from strata.sources.messages import KafkaTopic
from strata.telematics import expected_sql as expected
from strata.telematics import queries, repairs, streams, tables
from strata.telematics.events import EVENT_FIELDS, find_invalid_messages, parse_events
from tests.odd_tables import event
from tests.support import (
    ParquetStreamSource,
    assert_matches_sql,
    assert_rows_equal,
    delete_last_checkpoint_commit,
    get_physical_plan,
    read_raw_rows,
    parametrize_with_sql,
)

EVENT_TIMESTAMP = "2025-11-03T10:15:00+00:00"


@pytest.fixture
def messages(table):
    def make_messages(*payloads):
        rows = [
            (b"v1", payload, 0, offset, datetime(2025, 11, 3))
            for offset, payload in enumerate(payloads)
        ]
        position_ddl = "kafka_partition int, kafka_offset bigint"
        return table(
            rows,
            f"kafka_key binary, kafka_value binary, {position_ddl}, kafka_timestamp timestamp",
        )

    return make_messages


@pytest.fixture
def topic(spark, landing, data_dir):
    return ParquetStreamSource(
        spark, landing, read_dataset(spark, data_dir, "telematics_messages").schema
    )


@parametrize_with_sql(
    (queries.bronze_stream, expected.BRONZE_EVENTS),
    (queries.live_feed, expected.BRONZE_EVENTS),
    (queries.bad_messages, expected.BAD_MESSAGES),
    (queries.dedup_stream, expected.DISTINCT_EVENTS),
    (queries.hourly_stream, expected.HOURLY_EVENTS),
    (queries.quarantine_replay, expected.MESSAGES_AFTER_REPAIRS),
    (queries.trips, expected.TRIPS),
    (queries.partition_audit, expected.PARTITION_AUDIT),
    (queries.upload_delays, expected.UPLOAD_DELAYS),
    (queries.behavior_by_vehicle, expected.BEHAVIOR_BY_VEHICLE),
    (queries.event_summary, expected.EVENT_SUMMARY),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_type_mismatch_does_not_affect_other_fields(messages):
    events_df = parse_events(
        messages(event(speed_mph="48.5"), event(event_id=7, speed_mph=50))
    ).select(*EVENT_FIELDS)
    assert_rows_equal(
        events_df,
        [
            ("e1", "v1", "speeding", None, EVENT_TIMESTAMP),
            ("7", "v1", "speeding", 50.0, EVENT_TIMESTAMP),
        ],
    )


def test_invalid_messages_report_first_failure_and_preserve_raw_payload(messages):
    # These payloads are intentionally invalid.
    expected_reasons = {
        b"": "no_value",
        event()[:-1]: "not_json_object",
        event() + b"x": "not_json_object",
        event(speed_mph=None): "missing_field",
        event(speed_mph="fast", event_id=None): "missing_field",
        event(speed_mph="fast"): "bad_speed",
    }
    invalid_rows = find_invalid_messages(
        messages(event(extra=1), *expected_reasons)
    ).collect()
    assert {
        bytes(row.kafka_value): row.reason for row in invalid_rows
    } == expected_reasons


def test_rejects_trailing_content_and_malformed_json(messages):
    # These payloads are intentionally malformed.
    suffixes = [
        ',"x":1',
        ',"complete":true} cut off {',
        ',"body":{"event_id":"other"}',
        ",{}",
        "]}",
        ',{}],"x":[1',
        ",",
    ]
    malformed_df = messages(
        *(event() + suffix.encode() for suffix in suffixes),
        b"{1:2}",
        b'{"a":01}',
        rb'{"event_id":"\q,"a":1}',
    )
    assert_rows_equal(
        parse_events(malformed_df).select(*EVENT_FIELDS), [[None] * 5] * 10
    )
    assert_rows_equal(
        find_invalid_messages(malformed_df).select("reason"), [["not_json_object"]] * 10
    )


def test_non_string_ids_preserve_raw_json_text(messages):
    non_string_ids = [
        "12345678901234567890.123456789",
        "1e3",
        "-0",
        "false",
        '[1.10,{"a":"1"}]',
    ]
    quoted_id = r'"a \" 1, true} \\"'
    events_df = parse_events(
        messages(
            *(
                f'{{"x": -1, "event_id": {raw_id} }}'.encode()
                for raw_id in [*non_string_ids, quoted_id]
            )
        )
    )
    assert_rows_equal(
        events_df.select("event_id"), zip([*non_string_ids, 'a " 1, true} \\'])
    )


def test_interrupted_replay_recovers_without_data_loss_or_duplicates(
    spark, warehouse, topic, data_dir, monkeypatch
):
    rows = read_raw_rows(data_dir, "telematics_messages")
    repairs_df = read_dataset(spark, data_dir, "telematics_repairs")
    repairs.route_messages(warehouse, topic.deliver(rows[::2]))
    initial_files = warehouse.read(tables.VALID_EVENTS).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "publish", lambda *_, **__: 1 / 0)
        repairs.replay_in_order(warehouse, repairs_df)
    delete_last_checkpoint_commit(warehouse, tables.VALID_EVENTS.name)
    repairs.route_messages(warehouse, topic.deliver(rows[1::2]))
    for _ in range(2):
        repairs.replay_in_order(warehouse, repairs_df)
        assert_matches_sql(
            repairs.locate_messages(warehouse),
            data_dir,
            expected.MESSAGES_AFTER_REPAIRS,
        )
    assert set(initial_files) < set(warehouse.read(tables.VALID_EVENTS).inputFiles())


def test_each_message_is_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(
            find_invalid_messages(read_dataset(spark, data_dir, "telematics_messages"))
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    ("update", "stored", "sql"),
    [
        (
            streams.update_distinct_events,
            tables.DISTINCT_EVENTS,
            expected.DISTINCT_EVENTS,
        ),
        (streams.update_hourly_events, tables.HOURLY_EVENTS, expected.HOURLY_EVENTS),
    ],
    ids=["distinct", "hourly"],
)
def test_late_messages_and_restart_do_not_change_result(
    warehouse, restarted, topic, data_dir, update, stored, sql
):
    rows = read_raw_rows(data_dir, "telematics_messages")
    update(warehouse, topic.deliver(rows[::2]))
    update(warehouse, topic.deliver(rows[1::2]))
    delete_last_checkpoint_commit(warehouse, stored.name)
    assert_matches_sql(update(restarted, topic.stream()), data_dir, sql)


def test_live_feed_resumes_from_daily_load_checkpoint(warehouse, topic, data_dir):
    rows = read_raw_rows(data_dir, "telematics_messages")
    streams.ingest_events(warehouse, topic.deliver(rows[:100]))
    streaming_query = streams.start_live_feed(
        warehouse, topic.stream(), "100 milliseconds"
    )
    try:
        for batch in (rows[100:200], rows[200:]):
            topic.deliver(batch)
            streaming_query.processAllAvailable()
        assert streaming_query.isActive
    finally:
        streaming_query.stop()
    events_df = streams.ingest_events(warehouse, topic.stream())
    assert_matches_sql(events_df.drop(INGESTED_AT), data_dir, expected.BRONZE_EVENTS)


def test_kafka_options_enable_sasl_and_tolerate_expired_messages():
    # The broker address and credentials are dummy values.
    topic = KafkaTopic(
        "broker.invalid:9092",
        "events",
        "someone",
        'pass"word',
        max_messages_per_batch=500,
    )
    options = topic.options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="someone" password="pass\"word";'
    )
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert options["maxOffsetsPerTrigger"] == "500"
    assert "word" not in repr(topic)


def test_kafka_options_omit_sasl_without_username():
    assert not [
        key
        for key in KafkaTopic("broker.invalid:9092", "events").options()
        if "sasl" in key
    ]
