"""Deduplication and routing of deliveries from MQTT topics and AMQP queues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, length, lit

from tidemill.operators.frames import cached
from tidemill.operators.messages import (
    DELIVERY_KEY,
    decode,
    deduplicate_deliveries,
    route_to_subscriptions,
)
from tidemill.sinks.tables import EpochTable, MergeTable
from tidemill.sources.layouts import DELIVERY_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.job import AppendJob, StreamJob
from tidemill.streaming.replay import replay


class RedeliveryFilter(StreamJob):
    """Emits each message once, no matter how late it is redelivered.

    State is a table of the keys emitted so far. Unlike ``dropDuplicates``, this reduces bursts of
    redeliveries before the shuffle and always keeps the earliest delivery.
    """

    needs_time_order = True

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.messages = EpochTable(
            folder / "messages",
            "delivery_id bigint, received_at timestamp, transport string, route string, "
            "message_id bigint, value string",
        )
        self.known = MergeTable(
            folder / "known",
            "transport string, route string, message_id bigint, delivery_id bigint",
            DELIVERY_KEY,
            [F.min("delivery_id").alias("delivery_id")],
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.drop("redelivered")

    def process(self, df: DataFrame, epoch: int) -> None:
        with cached(df):
            seen_keys = self.known.read(before=epoch, matching=df).select(*DELIVERY_KEY)
            self.messages.write(
                decode(deduplicate_deliveries(df, seen_keys), "value"), epoch
            )
        self.known.write(self.messages.at(epoch).filter(isnotnull("message_id")), epoch)

    def result(self) -> DataFrame:
        return self.messages.read()


def broker_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first delivery of every topic and queue message."""
    job = RedeliveryFilter(scratch_folder(spark, "broker_redelivery_dedup"))
    return replay(job, recording(spark, data_dir, "broker_deliveries"))


class SubscriptionRouter(AppendJob):
    """Writes each MQTT delivery to the output partition of every matching subscription."""

    schema = f"subscription string, {DELIVERY_SCHEMA}, n_bytes int"
    partition_by = ("subscription",)

    def __init__(self, folder: Location, filters: Sequence[str]) -> None:
        super().__init__(folder)
        self.filters = filters

    def transform(self, deliveries: DataFrame) -> DataFrame:
        sized_df = deliveries.withColumn("n_bytes", coalesce(length("payload"), lit(0)))
        return route_to_subscriptions(
            sized_df.filter(col("transport") == "mqtt"), self.filters
        )

    def traffic(self) -> DataFrame:
        """Count deliveries and bytes per subscription and route without reading payloads."""
        per_route = self.result().groupBy("subscription", "route")
        return per_route.agg(count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"))


def mqtt_filter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route MQTT deliveries to three wildcard subscriptions and return their traffic counts."""
    filters = ["plant/+/status", "plant/hall1/#", "#"]
    job = SubscriptionRouter(scratch_folder(spark, "mqtt_filter_routing"), filters)
    replay(job, recording(spark, data_dir, "broker_deliveries"))
    return job.traffic()
