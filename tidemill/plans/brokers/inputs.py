"""Source-agnostic jobs for archiving input streams and monitoring their throughput."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    octet_length,
    when,
)

from tidemill.functions.text import payload_text
from tidemill.functions.times import SECONDS_PER_MINUTE, floor_time
from tidemill.operators.frames import sums, union_all
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.job import AppendJob, UpsertJob
from tidemill.streaming.replay import replay

BINARY_STREAMS = (
    "topic_messages",
    "sensor_messages",
    "broker_deliveries",
    "elevator_events",
)
MONITORED_STREAMS = ("socket_lines", "app_log_lines", *BINARY_STREAMS)


class EnvelopeArchive(AppendJob):
    """Archives messages, deliveries and events in a common envelope schema, partitioned by origin.

    Payloads are stored as text. Those that are not valid UTF-8 are flagged and stored as raw bytes,
    so every payload is recoverable. ``origins`` names the streams in the order they are passed.
    """

    schema = (
        "origin string, channel string, received_at timestamp, n_bytes bigint, status string, "
        "value string, invalid_bytes binary"
    )
    partition_by = ("origin",)

    def __init__(
        self, folder: Location, origins: Sequence[str] = BINARY_STREAMS
    ) -> None:
        super().__init__(folder)
        self.origins = origins

    def transform(self, *streams: DataFrame) -> DataFrame:
        payload = col("payload")
        is_invalid = payload.isNotNull() & isnull("value")
        status = (
            when(payload.isNull(), "missing")
            .when(is_invalid, "invalid")
            .otherwise("ok")
        )
        envelopes = union_all(
            stream.select(
                lit(origin).alias("origin"), _channel(stream), "received_at", payload
            )
            for origin, stream in zip(self.origins, streams, strict=True)
        )
        return (
            envelopes.withColumn("value", payload_text(payload))
            .withColumns(
                {
                    "n_bytes": length(payload).cast("bigint"),
                    "status": status,
                    "invalid_bytes": when(is_invalid, payload),
                }
            )
            .drop("payload")
        )


def _channel(stream: DataFrame) -> Column:
    """Derive the ``channel`` column from the stream's topic, route or agent."""
    if "route" in stream.columns:
        return concat_ws(":", "transport", "route").alias("channel")
    return col("topic" if "topic" in stream.columns else "agent").alias("channel")


def envelope_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the four binary streams and return the archived envelopes."""
    job = EnvelopeArchive(scratch_folder(spark, "envelope_archive"))
    archive_df = replay(
        job, *(recording(spark, data_dir, name) for name in job.origins)
    )
    return archive_df.drop("invalid_bytes")


class ThroughputMonitor(UpsertJob):
    """Counts the rows and bytes of each stream per second and rolls them up per minute."""

    any_batch_length = False
    schema = "origin string, batch_start timestamp, n bigint, n_bytes bigint"
    keys = ("origin", "batch_start")

    def __init__(
        self, folder: Location, origins: Sequence[str] = MONITORED_STREAMS
    ) -> None:
        super().__init__(folder)
        self.origins = origins

    def transform(self, *streams: DataFrame) -> DataFrame:
        sized_df = union_all(
            stream.select(
                lit(origin).alias("origin"),
                "received_at",
                octet_length(
                    "payload" if "payload" in stream.columns else "line"
                ).alias("size"),
            )
            for origin, stream in zip(self.origins, streams, strict=True)
        )
        return sized_df.select(
            "origin",
            floor_time("received_at", self.batch_seconds).alias("batch_start"),
            lit(1).alias("n"),
            coalesce("size", lit(0)).alias("n_bytes"),
        )

    def reducers(self) -> list[Column]:
        return sums("n", "n_bytes")

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(
                "origin",
                floor_time("batch_start", SECONDS_PER_MINUTE).alias("minute_start"),
            )
            .agg(
                *sums("n", "n_bytes"),
                count("*").alias("busy_batches"),
                F.max("n").alias("peak_rows"),
            )
        )


def source_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute row counts, byte counts and peak rates for the six input streams."""
    job = ThroughputMonitor(scratch_folder(spark, "source_throughput"))
    return replay(job, *(recording(spark, data_dir, name) for name in job.origins))
