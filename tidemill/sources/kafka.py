"""Kafka source. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, make_valid_utf8

# Event IDs encode the offset and the partition, with room for this many Kafka partitions.
_MAX_SHARDS = 1 << 16


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka subscription. Offsets are stored in the job's checkpoint, not on the brokers."""

    brokers: str
    topics: Sequence[str]
    group: str | None = None
    #: Minimum number of read tasks, which may exceed the number of Kafka partitions.
    parallelism: int | None = None
    #: Additional connector options, such as ``startingOffsets``.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    #: Rate limit that bounds how much a trigger caches. Any backlog is left for later triggers.
    messages_per_trigger: int = 10_000_000

    def __post_init__(self) -> None:
        if not self.brokers or not self.topics or not all(self.topics):
            raise ValueError("a subscription needs brokers and at least one topic")

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.topics),
            "kafka.group.id": self.group,
            "minPartitions": self.parallelism,
            "maxOffsetsPerTrigger": self.messages_per_trigger,
            **self.options,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def messages(self, spark: SparkSession) -> DataFrame:
        """Stream the topics as `MESSAGE_SCHEMA` rows."""
        return to_messages(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def events(self, spark: SparkSession) -> DataFrame:
        """Stream a single topic that collector agents publish to, as `EVENT_SCHEMA` rows."""
        if len(self.topics) != 1:
            raise ValueError(
                "events are numbered by their offset, so they must share one topic"
            )
        return to_events(self.messages(spark))


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGE_SCHEMA`, using the trigger timestamp as ``received_at``.

    Spark stores that timestamp in the checkpoint, so a replayed trigger gets the same value.
    """
    return records_df.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("shard_no"),
        current_timestamp().alias("received_at"),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        col("value").alias("payload"),
    )


def to_events(messages_df: DataFrame) -> DataFrame:
    """Convert messages from a single topic to events, using the message key as the agent name."""
    return messages_df.select(
        (col("msg_offset") * _MAX_SHARDS + col("shard_no")).alias("record_id"),
        "received_at",
        col("msg_key").alias("agent"),
        "payload",
    )
