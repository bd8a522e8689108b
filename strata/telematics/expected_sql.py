"""Reference SQL for the expected results of the telematics queries, over a table of broker messages."""

from __future__ import annotations

from strata.functions.expected_sql import rounded, utc_time

_MESSAGES = """
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS body
FROM (SELECT *, try(decode(kafka_value)) AS text FROM telematics_messages)"""
_SPEED_IS_NUMBER = "json_type(body, 'speed_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"

BRONZE_EVENTS = f"""
SELECT body ->> 'event_id' AS event_id, body ->> 'vehicle_id' AS vehicle_id, body ->> 'event_type' AS event_type,
    CASE WHEN {_SPEED_IS_NUMBER} THEN (body ->> 'speed_mph')::DOUBLE END AS speed_mph,
    body ->> 'event_timestamp' AS event_timestamp, decode(kafka_key) AS kafka_key, kafka_partition, kafka_offset,
    make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp
FROM ({_MESSAGES})"""

BAD_MESSAGES = f"""
SELECT kafka_partition, kafka_offset,
    CASE WHEN coalesce(octet_length(kafka_value), 0) = 0 THEN 'no_value'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN list_count(body ->> ['event_id', 'vehicle_id', 'event_type', 'speed_mph', 'event_timestamp']) < 5
            THEN 'missing_field'
        WHEN NOT {_SPEED_IS_NUMBER} THEN 'bad_speed' END AS reason,
    octet_length(kafka_value)::INT AS value_bytes
FROM ({_MESSAGES}) WHERE reason IS NOT NULL"""

DISTINCT_EVENTS = f"""
SELECT DISTINCT event_id, vehicle_id, event_type, speed_mph, event_timestamp
FROM ({BRONZE_EVENTS}) WHERE event_id IS NOT NULL"""

HOURLY_EVENTS = f"""
SELECT date_trunc('hour', {utc_time("event_timestamp")}) AS hour_start, event_type, count(*) AS event_count,
    avg(speed_mph) AS avg_speed_mph, max(speed_mph) AS max_speed_mph
FROM ({BRONZE_EVENTS}) WHERE hour_start IS NOT NULL GROUP BY hour_start, event_type"""

UPLOAD_DELAYS = f"""
SELECT floor(date_diff('second', {utc_time("event_timestamp")}, kafka_timestamp) / 3600)::BIGINT AS hours_late,
    count(*) AS event_count, {rounded("100.0 * count(*) / sum(count(*)) OVER ()", 1)} AS pct_of_total
FROM ({BRONZE_EVENTS}) GROUP BY hours_late"""

PARTITION_AUDIT = """
SELECT kafka_partition, count(*) AS row_count, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS largest_gap,
    make_timestamp(epoch_us(min(kafka_timestamp))) AS first_arrival,
    make_timestamp(epoch_us(max(kafka_timestamp))) AS last_arrival
FROM (
    SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1 AS gap
    FROM telematics_messages
) GROUP BY kafka_partition"""

BEHAVIOR_BY_VEHICLE = f"""
SELECT vehicle_id, event_type, count(*) AS event_count, {rounded("avg(speed_mph)", 1)} AS avg_speed_mph
FROM ({BRONZE_EVENTS}) GROUP BY vehicle_id, event_type"""

EVENT_SUMMARY = f"""
SELECT event_type, count(*) AS event_count, {rounded("100.0 * count(*) / sum(count(*)) OVER ()", 1)} AS pct_of_total,
    {rounded("avg(speed_mph)", 1)} AS avg_speed_mph
FROM ({BRONZE_EVENTS}) GROUP BY event_type"""

TRIPS = f"""
WITH timed AS (
    SELECT *, {utc_time("event_timestamp")} AS time FROM ({DISTINCT_EVENTS})
    WHERE vehicle_id IS NOT NULL AND time IS NOT NULL
), marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY vehicle_id ORDER BY time) + INTERVAL 30 MINUTE AS follows_pause
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY vehicle_id ORDER BY time) AS trip FROM marked
)
SELECT vehicle_id, min(time) AS trip_start, max(time) AS trip_end, count(*) AS event_count,
    count(*) FILTER (event_type IN ('hard_brake', 'rapid_acceleration', 'speeding', 'harsh_cornering'))
        AS harsh_event_count,
    avg(speed_mph) AS avg_speed_mph, max(speed_mph) AS max_speed_mph
FROM numbered GROUP BY vehicle_id, trip"""

# Validate the repairs as if they were messages, using the repair id as the offset.
_VALID_REPAIRS = f"""
WITH telematics_messages AS (
    SELECT NULL::BLOB AS kafka_key, repaired_value AS kafka_value, 0 AS kafka_partition, repair_id AS kafka_offset,
        NULL::TIMESTAMP AS kafka_timestamp
    FROM telematics_repairs
)
SELECT kafka_offset AS repair_id, event_id, vehicle_id, event_type, speed_mph, event_timestamp
FROM ({BRONZE_EVENTS}) ANTI JOIN ({BAD_MESSAGES}) USING (kafka_offset)"""

MESSAGES_AFTER_REPAIRS = f"""
WITH events AS ({BRONZE_EVENTS}), faulty AS ({BAD_MESSAGES}), applied AS (
    SELECT * EXCLUDE (replay_no, repaired_value) FROM telematics_repairs JOIN ({_VALID_REPAIRS}) USING (repair_id)
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY replay_no, repair_id) = 1
)
SELECT kafka_partition, kafka_offset, stored_in, repair_id, event_id, vehicle_id, event_type, speed_mph,
    event_timestamp, kafka_key, kafka_timestamp
FROM (
    SELECT *, 'bronze' AS stored_in FROM events ANTI JOIN faulty USING (kafka_partition, kafka_offset)
    UNION ALL BY NAME
    SELECT *, CASE WHEN repair_id IS NULL THEN 'quarantine' ELSE 'bronze' END AS stored_in
    FROM (SELECT COLUMNS('kafka_') FROM events) JOIN faulty USING (kafka_partition, kafka_offset)
    LEFT JOIN applied USING (kafka_partition, kafka_offset)
)"""
