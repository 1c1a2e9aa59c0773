"""Ingestion of sensor messages from broker topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    isnull,
    lag,
    max_by,
    shiftright,
    struct,
)

from tidemill.functions.times import format_utc
from tidemill.operators.messages import deduplicate_messages
from tidemill.operators.sensors import MEASURE_COLUMNS, MEASURES, parse_sensor_messages
from tidemill.sinks.tables import EpochTable, SnapshotTable
from tidemill.sources.layouts import MESSAGE_KEY, MESSAGE_KEY_COLUMNS
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.indexing import IndexJob
from tidemill.streaming.job import StreamJob
from tidemill.streaming.replay import replay
from tidemill.streaming.screening import keep_if_rejected

REJECTED_MESSAGE_SCHEMA = f"{MESSAGE_KEY_COLUMNS}, reason string, payload binary"


class SensorIndexer(IndexJob):
    """Indexes each reading as a JSON document with a UTC timestamp."""

    # Redelivered messages must be deduplicated, so rows cannot be processed independently.
    row_by_row = False
    identity = MESSAGE_KEY
    index_schema = f"{MESSAGE_KEY_COLUMNS}, doc struct<{MEASURE_COLUMNS}, time string>"
    quarantine_schema = REJECTED_MESSAGE_SCHEMA

    def transform(self, messages: DataFrame) -> DataFrame:
        parsed_df = parse_sensor_messages(messages.drop("msg_key"))
        return parsed_df.withColumn("payload", keep_if_rejected("payload"))

    def prepare(self, df: DataFrame) -> DataFrame:
        return deduplicate_messages(df)

    def document(self) -> Column:
        return struct(*MEASURES, format_utc("reading_time").alias("time"))


def sensor_status_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the readings from all sensor topics and return the indexed document fields."""
    job = SensorIndexer(scratch_folder(spark, "sensor_status_index"))
    return replay(job, recording(spark, data_dir, "sensor_messages")).select(
        *MESSAGE_KEY, "doc.*"
    )


class SensorQuarantine(StreamJob):
    """Quarantines each invalid message with its raw payload and first validation error.

    In strict mode, an invalid message fails the job instead.
    """

    needs_time_order = True
    condenses_input = True

    def __init__(self, folder: Location, strict: bool = False) -> None:
        super().__init__(folder)
        self.strict = strict
        self.quarantine = EpochTable(folder / "quarantine", REJECTED_MESSAGE_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        rejected_df = parse_sensor_messages(messages, self.strict).filter(
            col("reason").isNotNull()
        )
        return rejected_df.select(*MESSAGE_KEY, "reason", "payload")

    def process(self, df: DataFrame, epoch: int) -> None:
        self.quarantine.write(deduplicate_messages(df), epoch)

    def result(self) -> DataFrame:
        return self.quarantine.read()


def sensor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor messages that cannot be parsed."""
    job = SensorQuarantine(scratch_folder(spark, "sensor_quarantine"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


class OffsetAudit(BatchedJob):
    """Records the offset range consumed per batch and shard to detect gaps and duplicates."""

    condenses_input = True
    _SHARD = ("topic", "shard_no")

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.ledger = EpochTable(
            folder / "ledger",
            "topic string, shard_no int, batch_start timestamp, first_offset bigint, "
            "last_offset bigint, messages bigint, repeats bigint, previous_offset bigint, "
            "unbroken boolean",
        )
        self.positions = SnapshotTable(
            folder / "positions",
            "topic string, shard_no int, batch_start timestamp, last_offset bigint",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_KEY, "received_at")

    def prepare(self, df: DataFrame) -> DataFrame:
        # Offsets are dense, so count distinct values with bitmaps, 64 offsets per shuffled row.
        offset = col("msg_offset")
        offset_buckets = df.groupBy(
            *self._SHARD, "batch_start", shiftright(offset, 6)
        ).agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            bit_count(bit_or(expr("1L << int(msg_offset & 63)"))).alias("messages"),
            count("*").alias("fetched"),
        )
        return offset_buckets.groupBy(*self._SHARD, "batch_start").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            F.sum(col("fetched") - col("messages")).alias("repeats"),
        )

    def handle(self, batches: Batches) -> None:
        positions = self.positions.read(before=batches.epoch)
        self.ledger.write(self._entries(batches.rows, positions), batches.epoch)
        all_positions = (
            self.ledger.at(batches.epoch)
            .select(*positions.columns)
            .unionByName(positions)
        )
        latest_positions = all_positions.groupBy(*self._SHARD).agg(
            F.max("batch_start").alias("batch_start"),
            max_by("last_offset", "batch_start").alias("last_offset"),
        )
        self.positions.write(latest_positions, batches.epoch)

    def result(self) -> DataFrame:
        return self.ledger.read()

    def _entries(self, offset_ranges: DataFrame, positions: DataFrame) -> DataFrame:
        first = col("first_offset")
        last = col("last_offset")
        previous_offset = lag(last).over(
            Window.partitionBy(*self._SHARD).orderBy("batch_start")
        )
        is_contiguous = isnull("previous_offset") | (
            first - 1 == col("previous_offset")
        )
        return (
            offset_ranges.unionByName(positions, allowMissingColumns=True)
            .withColumn("previous_offset", previous_offset)
            .filter(first.isNotNull())
            .withColumn(
                "unbroken", is_contiguous & (last - first + 1 == col("messages"))
            )
        )


def sensor_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the offsets consumed from the sensor topics in each one-second batch."""
    job = OffsetAudit(scratch_folder(spark, "sensor_offset_ledger"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))
