"""Keyed JSON messages from a Kafka topic, or from any stream with the same schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from strata.functions.columns import computed_once
from strata.functions.json_text import parse_object

# Maps Kafka connector columns to the names used in the rest of the library.
BROKER_COLUMNS = {
    "key": "kafka_key",
    "value": "kafka_value",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_timestamp",
}
MESSAGE_POSITION = ("kafka_partition", "kafka_offset")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source that reads from the earliest offset. Requires Spark's Kafka connector package.

    Setting ``username`` enables SASL/PLAIN over TLS. ``max_messages_per_batch`` spreads a backlog
    across micro-batches, and ``max_messages_per_task`` splits a high-volume partition across
    multiple tasks.
    """

    bootstrap_servers: str
    topic: str
    username: str | None = None
    password: str = field(default="", repr=False)
    max_messages_per_batch: int | None = None
    max_messages_per_task: int = 1_000_000
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            # Skip messages that expired before they were read instead of failing the stream.
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(self.max_messages_per_task),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        if self.username:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
            )
        return {**options, **self.extra_options}

    def stream(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.format("kafka")
            .options(**self.options())
            .load()
            .withColumnsRenamed(BROKER_COLUMNS)
        )


def parse_messages(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each message value once with ``parse_object`` and add the result as ``body``.

    ``body`` is null unless the value is a single complete UTF-8 JSON object.
    """
    payload = try_validate_utf8(col("kafka_value").cast("string"))
    return messages.withColumn(
        "body", computed_once(parse_object(payload, field_names))
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
