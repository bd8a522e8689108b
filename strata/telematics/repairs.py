"""Quarantine and replay: valid events go to bronze, and invalid messages are quarantined until repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, make_valid_utf8

from strata.operators.ranking import get_top_n_per_group
from strata.plans.reuse import cached
from strata.sources.landing import INGESTED_AT
from strata.sources.messages import MESSAGE_POSITION
from strata.storage.warehouse import Warehouse
from strata.streaming.sinks import append_once, for_each_available_batch
from strata.telematics.events import (
    EVENT_FIELDS,
    select_events,
    as_quarantined,
    validate_messages,
)
from strata.telematics.tables import VALID_EVENTS, UNREPAIRED_MESSAGES

_POSITION_COLUMNS = list(MESSAGE_POSITION)


def route_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Append each new message of a stream to bronze if it is valid, or to the quarantine table otherwise."""
    routes = {VALID_EVENTS: _to_bronze_rows, UNREPAIRED_MESSAGES: as_quarantined}
    validated_df = validate_messages(messages).withColumn(
        "repair_id", lit(None).cast("bigint")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for table, transform in routes.items():
                append_once(warehouse, table, transform(batch_df), batch_id)

    for_each_available_batch(warehouse, VALID_EVENTS.name, validated_df, append_batch)
    for table, transform in routes.items():
        warehouse.ensure(table, transform(validated_df).schema)


def replay_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Move quarantined messages to bronze if ``repairs`` has a valid ``repaired_value`` for them.

    If a message has several valid repairs, the lowest ``repair_id`` is used. Bronze is written first, and
    messages in bronze no longer count as quarantined, so an interrupted replay is safe to retry.
    """
    candidates = validate_messages(
        repairs.select(
            *_POSITION_COLUMNS, "repair_id", col("repaired_value").alias("kafka_value")
        )
    )
    selected_repairs = get_top_n_per_group(
        candidates.filter(col("reason").isNull()),
        _POSITION_COLUMNS,
        [col("repair_id")],
        1,
        "rank",
    )
    quarantined_df = _get_unrepaired_messages(warehouse).select(
        *_POSITION_COLUMNS, "kafka_key", "kafka_timestamp"
    )
    with cached(
        selected_repairs.join(quarantined_df, _POSITION_COLUMNS)
    ) as repaired_df:
        repaired_count = repaired_df.count()
        if repaired_count:
            previous_count = warehouse.notes(VALID_EVENTS).get("repaired", 0)
            warehouse.append(
                warehouse.draft_batch(VALID_EVENTS, _to_bronze_rows(repaired_df)),
                repaired=previous_count + repaired_count,
            )
    total_repaired = warehouse.notes(VALID_EVENTS).get("repaired")
    if total_repaired != warehouse.notes(UNREPAIRED_MESSAGES).get("repaired"):
        warehouse.publish(
            warehouse.draft_batch(
                UNREPAIRED_MESSAGES, _get_unrepaired_messages(warehouse)
            ),
            repaired=total_repaired,
        )


def replay_in_order(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Run ``replay_repairs`` once per ``replay_no``, in ascending order."""
    for (replay_no,) in sorted(repairs.select("replay_no").distinct().collect()):
        replay_repairs(warehouse, repairs.filter(col("replay_no") == replay_no))


def locate_messages(warehouse: Warehouse) -> DataFrame:
    """Return every message with its location in ``stored_in``. Event fields are null for quarantined messages."""
    key = make_valid_utf8(col("kafka_key").cast("string"))
    quarantined_df = warehouse.read(UNREPAIRED_MESSAGES).withColumns(
        {"stored_in": lit("quarantine"), "kafka_key": key}
    )
    valid_df = warehouse.read(VALID_EVENTS).withColumn("stored_in", lit("bronze"))
    messages = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
    return messages.select(
        *_POSITION_COLUMNS,
        "stored_in",
        "repair_id",
        *EVENT_FIELDS,
        "kafka_key",
        "kafka_timestamp",
    )


def _to_bronze_rows(judged: DataFrame) -> DataFrame:
    valid_df = judged.filter(col("reason").isNull())
    return select_events(
        valid_df, col("repair_id"), current_timestamp().alias(INGESTED_AT)
    )


def _get_unrepaired_messages(warehouse: Warehouse) -> DataFrame:
    repaired_df = warehouse.read(VALID_EVENTS).filter(col("repair_id").isNotNull())
    quarantined_df = warehouse.read(UNREPAIRED_MESSAGES)
    return quarantined_df.join(repaired_df, _POSITION_COLUMNS, "left_anti").select(
        *quarantined_df.columns
    )
