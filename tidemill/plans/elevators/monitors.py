"""Monitoring jobs for elevators and their collection agents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    format_string,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from tidemill.functions.evaluation import evaluate_once
from tidemill.functions.json_values import integer_field, number_field, string_field
from tidemill.functions.times import (
    DEVICE_ZONE,
    SECONDS_PER_MINUTE,
    floor_time,
    parse_time,
)
from tidemill.operators.frames import sums
from tidemill.operators.records import JSON_SETTINGS, parse_json_events
from tidemill.plans.elevators.indexing import BATCH_SECONDS, TIME_FIELD
from tidemill.sinks.display import Display
from tidemill.sinks.tables import EpochTable
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.job import UpsertJob
from tidemill.streaming.replay import replay
from tidemill.streaming.sliding import SlidingWindowJob


def parse_lift_records(events: DataFrame) -> DataFrame:
    """Parse JSON events and extract ``lift_id``, dropping events without one."""
    lift_id = evaluate_once(string_field(col("record"), "liftId"))
    return (
        parse_json_events(events)
        .withColumn("lift_id", lift_id)
        .filter(col("lift_id").isNotNull())
    )


class EventCounts(BatchedJob):
    """Reports the number of events in each batch.

    Empty batches are also reported, as soon as a later event confirms that they were empty.
    """

    batch_seconds = BATCH_SECONDS
    condenses_input = True

    def __init__(self, folder: Location, display: Display | None = None) -> None:
        super().__init__(folder)
        self.display = display
        self.reports = EpochTable(
            folder / "reports", "batch_start timestamp, n bigint, report string"
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select("received_at")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_start").agg(count("*").alias("n"))

    def handle(self, batches: Batches) -> None:
        zero_counts = batches.every_start().withColumn("n", lit(0))
        counts = (
            batches.rows.unionByName(zero_counts).groupBy("batch_start").agg(*sums("n"))
        )
        report = format_string("Received %d events.", "n")
        self.reports.write(counts.withColumn("report", report), batches.epoch)
        if self.display:
            self.display.report(
                self.reports.at(batches.epoch), batches.epoch, col("report")
            )

    def result(self) -> DataFrame:
        return self.reports.read()


def elevator_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count elevator events per ten-second batch."""
    job = EventCounts(scratch_folder(spark, "elevator_event_counts"))
    return replay(job, recording(spark, data_dir, "elevator_events"))


class LiftStates(UpsertJob):
    """Tracks each elevator's last received status. Null fields are not forward-filled."""

    batch_seconds = BATCH_SECONDS
    required_settings = JSON_SETTINGS
    schema = (
        "lift_id string, n bigint, latest struct<record_id bigint, received_at timestamp, "
        "floor bigint, direction string, door string, load_kg double, fault string>"
    )
    keys = ("lift_id",)

    def transform(self, events: DataFrame) -> DataFrame:
        return parse_lift_records(events).select(
            "lift_id", "record_id", "received_at", "record"
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        arrival_order = struct("received_at", "record_id")
        record = col("record")
        latest_records = df.groupBy("lift_id").agg(
            count("*").alias("n"),
            F.max(arrival_order).alias("arrival"),
            max_by(record, arrival_order).alias("record"),
        )
        status = struct(
            "arrival.record_id",
            "arrival.received_at",
            integer_field(record, "floor").alias("floor"),
            string_field(record, "direction").alias("direction"),
            string_field(record, "door").alias("door"),
            number_field(record, "loadKg").alias("load_kg"),
            string_field(record, "fault").alias("fault"),
        )
        return latest_records.select("lift_id", "n", status.alias("latest"))

    def reducers(self) -> list[Column]:
        arrival_order = struct("latest.received_at", "latest.record_id")
        return [*sums("n"), max_by("latest", arrival_order).alias("latest")]

    def result(self) -> DataFrame:
        return self.table.read().select("lift_id", "n", "latest.*")


def elevator_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last reported floor and status of each elevator."""
    job = LiftStates(scratch_folder(spark, "elevator_latest_state"))
    return replay(job, recording(spark, data_dir, "elevator_events"))


class FaultWindows(SlidingWindowJob):
    """Reports the elevators that had a fault in a sliding window, with the distinct fault codes."""

    required_settings = JSON_SETTINGS
    keys = ("lift_id",)
    pane_schema = "lift_id string, n bigint, faults bigint, codes array<string>"
    schema = (
        "window_start timestamp, lift_id string, n bigint, faults bigint, codes string"
    )

    def transform(self, events: DataFrame) -> DataFrame:
        fault = string_field(col("record"), "fault").alias("fault")
        return parse_lift_records(events).select("received_at", "lift_id", fault)

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_start", "lift_id").agg(
            count("*").alias("n"),
            count("fault").alias("faults"),
            collect_set("fault").alias("codes"),
        )

    def reducers(self) -> list[Column]:
        codes = flatten(collect_list(when(col("faults") > 0, col("codes"))))
        return [*sums("n", "faults"), codes.alias("codes")]

    def finish(self, windows: DataFrame) -> DataFrame:
        codes = array_join(sort_array(array_distinct("codes")), ",")
        return windows.filter(col("faults") > 0).withColumn("codes", codes)


def elevator_fault_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List faults per elevator over 30-second windows that slide every 5 seconds."""
    job = FaultWindows(scratch_folder(spark, "elevator_fault_windows"))
    return replay(job, recording(spark, data_dir, "elevator_events"))


class IngestDelays(UpsertJob):
    """Measures the delay in seconds from device time to ingestion time, per agent."""

    batch_seconds = BATCH_SECONDS
    required_settings = JSON_SETTINGS
    schema = (
        "agent string, n bigint, timed bigint, over_minute bigint, min_delay bigint, "
        "max_delay bigint, total_delay double"
    )
    keys = ("agent",)

    def transform(self, events: DataFrame) -> DataFrame:
        device_time = parse_time(string_field(col("record"), TIME_FIELD), DEVICE_ZONE)
        batch_start = floor_time("received_at", self.batch_seconds)
        delay = (
            unix_seconds(batch_start) + self.batch_seconds - unix_seconds(device_time)
        )
        return (
            parse_json_events(events)
            .select("agent", delay.alias("delay"))
            .fillna({"agent": ""})
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        delay = col("delay")
        return df.groupBy("agent").agg(
            count("*").alias("n"),
            count(delay).alias("timed"),
            count_if(delay > SECONDS_PER_MINUTE).alias("over_minute"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
            F.sum(delay.cast("double")).alias("total_delay"),
        )

    def reducers(self) -> list[Column]:
        return [
            *sums("n", "timed", "over_minute", "total_delay"),
            F.min("min_delay").alias("min_delay"),
            F.max("max_delay").alias("max_delay"),
        ]

    def result(self) -> DataFrame:
        mean_delay = try_divide("total_delay", "timed")
        return (
            self.table.read().withColumn("mean_delay", mean_delay).drop("total_delay")
        )


def elevator_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay per agent, showing how far overwriting shifts device timestamps."""
    job = IngestDelays(scratch_folder(spark, "elevator_ingest_delay"))
    return replay(job, recording(spark, data_dir, "elevator_events"))
