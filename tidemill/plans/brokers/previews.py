"""Preview the first messages of each batch to inspect the contents of a topic or queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemill.functions.routes import matches_filter
from tidemill.operators.messages import decode, subscribe
from tidemill.operators.ranking import (
    top_n_per_batch,
    top_n_distinct_per_group,
    top_n_per_group,
)
from tidemill.sinks.display import HEAD_ROWS, Display, FileDisplay, format_line
from tidemill.sinks.tables import EpochTable
from tidemill.sources.layouts import MESSAGE_KEY
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.replay import replay


class _PreviewJob(BatchedJob):
    """Displays and stores the first messages of each batch, flagging truncated previews."""

    condenses_input = True
    #: Names and types of the columns that precede the message text.
    labels: dict[str, str]
    #: Sort columns for the messages within a batch.
    order: Sequence[str]

    def __init__(self, folder: Location, display: Display | None) -> None:
        super().__init__(folder)
        label_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.labels.items()
        )
        self.heads = EpochTable(
            folder / "heads",
            f"batch_start timestamp, place int, {label_schema}, value string, more boolean",
        )
        self.display = display or FileDisplay(folder / "shown")

    def first_messages(self, df: DataFrame, limit: int) -> DataFrame:
        return top_n_per_group(df, ["batch_start"], self.order, limit)

    def prepare(self, df: DataFrame) -> DataFrame:
        # One extra message is enough to detect that the preview is truncated.
        return decode(self.first_messages(df, HEAD_ROWS + 1), "value")

    def handle(self, batches: Batches) -> None:
        df, epoch = batches.rows, batches.epoch
        self.together(
            lambda: self.heads.write(top_n_per_batch(df, ["place"], HEAD_ROWS), epoch),
            lambda: self.display.show(
                df, epoch, format_line(*self.labels, "value"), ["place"]
            ),
        )

    def result(self) -> DataFrame:
        return self.heads.read()


class TopicPreview(_PreviewJob):
    """Previews the keys and values of the subscribed broker topics."""

    batch_seconds = 2
    labels = {"topic": "string", "msg_key": "string"}
    order = ("received_at", *MESSAGE_KEY)

    def __init__(
        self,
        folder: Location,
        topics: Sequence[str] | None = None,
        display: Display | None = None,
    ) -> None:
        super().__init__(folder, display)
        self.topics = topics

    def transform(self, messages: DataFrame) -> DataFrame:
        return subscribe(messages, self.topics)

    def first_messages(self, df: DataFrame, limit: int) -> DataFrame:
        return top_n_distinct_per_group(df, ["batch_start"], self.order, limit)


def topic_message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten messages of ``chat`` and ``notes`` in every two-second batch."""
    job = TopicPreview(
        scratch_folder(spark, "topic_message_preview"), ["chat", "notes"]
    )
    return replay(job, recording(spark, data_dir, "topic_messages"))


class DeliveryPreview(_PreviewJob):
    """Previews one ``mqtt`` topic filter or one ``amqp`` queue, including redeliveries."""

    labels = {"delivery_id": "bigint"}
    order = ("received_at", "delivery_id")

    def __init__(
        self,
        folder: Location,
        transport: str,
        route: str,
        display: Display | None = None,
    ) -> None:
        super().__init__(folder, display)
        self.transport = transport
        self.route = route

    def transform(self, deliveries: DataFrame) -> DataFrame:
        route = col("route")
        wildcards = self.transport == "mqtt" and {"+", "#"} & set(self.route)
        matches_route = (
            matches_filter(route, self.route) if wildcards else route == self.route
        )
        subscribed_df = deliveries.filter(
            (col("transport") == self.transport) & matches_route
        )
        return subscribed_df.select(*self.order, "payload")


def mqtt_topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten deliveries of the topic ``plant/hall1/status`` in every second."""
    job = DeliveryPreview(
        scratch_folder(spark, "mqtt_topic_preview"), "mqtt", "plant/hall1/status"
    )
    return replay(job, recording(spark, data_dir, "broker_deliveries"))


def stat_queue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten deliveries of the work queue ``stat`` per one-second batch."""
    job = DeliveryPreview(scratch_folder(spark, "stat_queue_preview"), "amqp", "stat")
    return replay(job, recording(spark, data_dir, "broker_deliveries"))
