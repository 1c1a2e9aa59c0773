"""Device monitoring jobs: latest status, inactivity detection, and active device counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    unix_micros,
)

from tidemill.functions.times import MICROS_PER_SECOND, SECONDS_PER_MINUTE, floor_time
from tidemill.operators.frames import cached, sums
from tidemill.operators.sensors import MEASURE_COLUMNS, MEASURES, parse_device_readings
from tidemill.operators.sketches import distinct_sketch
from tidemill.operators.spells import (
    exceeds_gap,
    build_partial_sessions,
    with_previous_seen_time,
)
from tidemill.sinks.tables import EpochTable, MergeTable
from tidemill.sources.layouts import MESSAGE_KEY, MESSAGE_KEY_COLUMNS
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.job import StreamJob, UpsertJob
from tidemill.streaming.replay import replay


class DeviceStatus(UpsertJob):
    """Upserts each device's latest reading by event time, so late data never overwrites it."""

    schema = (
        "device string, newest struct<reading_time timestamp, received_at timestamp, "
        f"{MESSAGE_KEY_COLUMNS}, {MEASURE_COLUMNS}>"
    )
    keys = ("device",)

    def transform(self, messages: DataFrame) -> DataFrame:
        # Structs compare field by field, so the leading fields determine the latest reading.
        reading = struct("reading_time", "received_at", *MESSAGE_KEY, *MEASURES)
        return parse_device_readings(messages).select("device", reading.alias("newest"))

    def reducers(self) -> list[Column]:
        return [F.max("newest").alias("newest")]

    def result(self) -> DataFrame:
        return self.table.read().select("device", "newest.*").drop(*MESSAGE_KEY)


def sensor_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device."""
    job = DeviceStatus(scratch_folder(spark, "sensor_latest_status"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


class InactivityDetector(StreamJob):
    """Detects periods in which a device sent no messages; malformed messages count as activity."""

    needs_time_order = True

    def __init__(self, folder: Location, silent_seconds: int = 120) -> None:
        super().__init__(folder)
        self.silent_seconds = silent_seconds
        self.last_seen = MergeTable(
            folder / "last_seen",
            "device string, last_seen timestamp",
            keys=["device"],
            reducers=[F.max("last_seen").alias("last_seen")],
        )
        self.ended = EpochTable(
            folder / "ended",
            "device string, silent_from timestamp, back_at timestamp, silent_seconds double",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        # Keep messages with a null key because they still advance stream time.
        return messages.select(col("msg_key").alias("device"), "received_at")

    def process(self, df: DataFrame, epoch: int) -> None:
        with cached(
            build_partial_sessions(df, "device", self.silent_seconds).drop("total")
        ) as sessions:
            self.last_seen.write(self.last_seen.reduce(sessions), epoch)
            previous_state = self.last_seen.read(before=epoch, matching=sessions)
            all_sessions = sessions.unionByName(
                previous_state.withColumn("first_seen", col("last_seen"))
            )
            gaps = with_previous_seen_time(all_sessions, "device").withColumnsRenamed(
                {"seen_before": "silent_from", "first_seen": "back_at"}
            )
            self.ended.write(self._silences(gaps, until=col("back_at")), epoch)

    def still_silent(self) -> DataFrame:
        """Return the devices that are still inactive as of the stream's latest arrival time."""
        devices = self.last_seen.read().withColumns(
            {"silent_from": col("last_seen"), "back_at": lit(None).cast("timestamp")}
        )
        return self._silences(devices, until=devices.agg(F.max("last_seen")).scalar())

    def result(self) -> DataFrame:
        return self.ended.read().unionByName(self.still_silent())

    def _silences(self, df: DataFrame, until: Column) -> DataFrame:
        gap_seconds = (
            unix_micros(until) - unix_micros("silent_from")
        ) / MICROS_PER_SECOND
        exceeds_threshold = exceeds_gap("silent_from", until, self.silent_seconds)
        return df.filter(col("device").isNotNull() & exceeds_threshold).select(
            "device", "silent_from", "back_at", gap_seconds.alias("silent_seconds")
        )


def sensor_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity gaps longer than two minutes and when each device resumed reporting."""
    job = InactivityDetector(scratch_folder(spark, "sensor_silence_gaps"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


class ActiveDevices(UpsertJob):
    """Stores a HyperLogLog sketch of devices per topic and minute, mergeable over any period."""

    schema = "topic string, minute_start timestamp, n bigint, sketch binary"
    keys = ("topic", "minute_start")

    def transform(self, messages: DataFrame) -> DataFrame:
        minute_start = floor_time("received_at", SECONDS_PER_MINUTE).alias(
            "minute_start"
        )
        return messages.filter(col("msg_key").isNotNull()).select(
            "topic", minute_start, "msg_key"
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        sketch = distinct_sketch("msg_key").alias("sketch")
        return df.groupBy(*self.keys).agg(count("*").alias("n"), sketch)

    def reducers(self) -> list[Column]:
        return [*sums("n"), hll_union_agg("sketch").alias("sketch")]

    def result(self) -> DataFrame:
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy("topic").orderBy("minute_start")
        )
        return self.table.read().select(
            *self.keys,
            "n",
            hll_sketch_estimate("sketch").alias("devices"),
            hll_sketch_estimate(cumulative_sketch).alias("devices_so_far"),
        )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute and cumulative distinct device counts for each topic."""
    job = ActiveDevices(scratch_folder(spark, "approx_active_devices"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))
