"""Aggregations of sensor readings over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tidemill.functions.times import SECONDS_PER_MINUTE, add_seconds, floor_time
from tidemill.operators.frames import cached, sums
from tidemill.operators.messages import deduplicate_messages
from tidemill.operators.running import compute_running_max
from tidemill.operators.sensors import (
    MEASURE_COLUMNS,
    MEASURES,
    parse_device_readings,
    parse_valid_readings,
)
from tidemill.operators.sketches import quantile_sketches
from tidemill.sinks.tables import TriggerMetadata, EpochTable, MergeTable
from tidemill.sources.layouts import MESSAGE_KEY_COLUMNS
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.job import UpsertJob
from tidemill.streaming.replay import replay
from tidemill.streaming.sliding import SlidingWindowJob

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


class SlidingAverages(SlidingWindowJob):
    """Averages each device's climate and load readings over sliding windows of arrival time."""

    _AVERAGED = ("temp", "humidity", "cpu", "memory")

    keys = ("device",)
    # A pane holds the sum of each averaged measure and the maximum disk load.
    pane_schema = f"device string, n bigint, {MEASURE_COLUMNS}"
    small_panes = True
    schema = (
        "window_start timestamp, device string, n bigint, mean_temp double, mean_humidity double, "
        "mean_cpu double, mean_memory double, max_disk double"
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_device_readings(messages).drop("reading_time")

    def prepare(self, df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_messages(df).withColumn("n", lit(1))
        return deduplicated_df.groupBy("batch_start", "device").agg(*self.reducers())

    def reducers(self) -> list[Column]:
        return [*sums("n", *self._AVERAGED), F.max("disk").alias("disk")]

    def finish(self, windows: DataFrame) -> DataFrame:
        mean_cols = {f"mean_{name}": col(name) / col("n") for name in self._AVERAGED}
        return windows.withColumns(mean_cols).withColumnRenamed("disk", "max_disk")


def sensor_sliding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each device's readings over 30-second windows that slide every 5 seconds."""
    job = SlidingAverages(scratch_folder(spark, "sensor_sliding_averages"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


class MinuteRollup(UpsertJob):
    """Aggregates readings per device and event-time minute, with no lateness limit."""

    needs_time_order = True
    schema = (
        "device string, minute_start timestamp, n bigint, min_temp double, max_temp double, "
        "sum_temp double, sum_cpu double, max_memory double, updated_at timestamp"
    )
    keys = ("device", "minute_start")

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_device_readings(messages).drop("humidity", "disk")

    def summarise(self, df: DataFrame) -> DataFrame:
        return (
            deduplicate_messages(df)
            .groupBy(
                "device",
                floor_time("reading_time", SECONDS_PER_MINUTE).alias("minute_start"),
            )
            .agg(
                count("*").alias("n"),
                F.min("temp").alias("min_temp"),
                F.max("temp").alias("max_temp"),
                F.sum("temp").alias("sum_temp"),
                F.sum("cpu").alias("sum_cpu"),
                F.max("memory").alias("max_memory"),
                F.max("received_at").alias("updated_at"),
            )
        )

    def reducers(self) -> list[Column]:
        return [
            *sums("n", "sum_temp", "sum_cpu"),
            F.min("min_temp").alias("min_temp"),
            *(
                F.max(name).alias(name)
                for name in ("max_temp", "max_memory", "updated_at")
            ),
        ]

    def result(self) -> DataFrame:
        return self.table.read().select(
            *self.keys,
            "n",
            "min_temp",
            "max_temp",
            (col("sum_temp") / col("n")).alias("mean_temp"),
            (col("sum_cpu") / col("n")).alias("mean_cpu"),
            "max_memory",
            "updated_at",
        )


def sensor_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the readings up to one row per device and minute."""
    job = MinuteRollup(scratch_folder(spark, "sensor_minute_rollup"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


class LateReadings(BatchedJob):
    """Aggregates readings per topic and minute, routing late data to a separate table.

    A batch's watermark is the maximum event time of all earlier batches minus ``limit_seconds``.
    Spark's built-in watermark advances only between triggers and drops late data; this one advances
    with every batch, persists across restarts, and retains late readings in ``late``.
    """

    def __init__(self, folder: Location, limit_seconds: int = 60) -> None:
        super().__init__(folder)
        self.limit_seconds = limit_seconds
        self.newest = TriggerMetadata(folder / "watermark")
        self.late = EpochTable(
            folder / "late",
            f"{MESSAGE_KEY_COLUMNS}, msg_key string, received_at timestamp, "
            f"reading_time timestamp, watermark timestamp, {MEASURE_COLUMNS}",
        )
        self.minutes = MergeTable(
            folder / "minutes",
            "topic string, minute_start timestamp, on_time bigint, late bigint, sum_temp double",
            keys=["topic", "minute_start"],
            reducers=sums("on_time", "late", "sum_temp"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_valid_readings(messages)

    def prepare(self, df: DataFrame) -> DataFrame:
        return deduplicate_messages(df)

    def handle(self, batches: Batches) -> None:
        previous_max = lit(self.newest.load(before=batches.epoch).get("second")).cast(
            "bigint"
        )
        max_event_time = unix_seconds(F.max("reading_time")).alias("value")
        # Each output recomputes the watermarks, so they must depend only on this cached aggregate.
        with cached(
            batches.rows.groupBy("batch_start").agg(max_event_time)
        ) as batch_max_df:
            (updated_max,) = batch_max_df.agg(
                greatest(F.max("value"), previous_max)
            ).first()
            # A batch's maximum event time only affects the watermarks of later batches.
            next_batch_start = add_seconds("batch_start", self.batch_seconds)
            shifted_max_df = batch_max_df.withColumn("batch_start", next_batch_start)
            watermark = timestamp_seconds(
                greatest("value", previous_max) - self.limit_seconds
            )
            watermarks = compute_running_max(
                batch_max_df, shifted_max_df, batches.starts
            ).select("batch_start", watermark.alias("watermark"))
            self._divide(batches.attach(batches.rows, watermarks), batches.epoch)
        self.newest.save({"second": updated_max}, batches.epoch)

    def result(self) -> DataFrame:
        mean_temp = try_divide("sum_temp", "on_time")
        return self.minutes.read().withColumn("mean_temp", mean_temp).drop("sum_temp")

    def _divide(self, df: DataFrame, epoch: int) -> None:
        is_late = (col("reading_time") < col("watermark")).eqNullSafe(True)
        minute_start = floor_time("reading_time", SECONDS_PER_MINUTE).alias(
            "minute_start"
        )
        minute_totals = df.groupBy("topic", minute_start).agg(
            count_if(~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            F.sum(when(~is_late, col("temp"))).alias("sum_temp"),
        )
        self.together(
            lambda: self.minutes.write(minute_totals, epoch),
            lambda: self.late.write(df.filter(is_late), epoch),
        )


def sensor_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late readings per topic and minute."""
    job = LateReadings(scratch_folder(spark, "sensor_late_readings"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


def measure_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate the `PERCENTILES` of each measure per topic; every estimate is an observed value."""
    topic_sketches = quantile_sketches(
        parse_valid_readings(messages), "topic", MEASURES
    )
    percentile_cols = (
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in PERCENTILES.items()
    )
    return topic_sketches.unpivot("topic", list(MEASURES), "measure", "sketch").select(
        "topic",
        "measure",
        kll_sketch_get_n_double("sketch").alias("n"),
        *percentile_cols,
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95, and p99 of each measure per topic."""
    return measure_percentiles(recording(spark, data_dir, "sensor_messages").table())
