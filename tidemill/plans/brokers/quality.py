"""Parser rejection rates by stream and reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tidemill.functions.times import SECONDS_PER_MINUTE, floor_time
from tidemill.operators.frames import sums, union_all
from tidemill.operators.logs import parse_log_lines
from tidemill.operators.messages import decode
from tidemill.operators.points import OK, parse_points
from tidemill.operators.records import JSON_SETTINGS, parse_json_records
from tidemill.operators.sensors import parse_sensor_messages
from tidemill.plans.regression.points import DIMENSIONS
from tidemill.sources.recordings import recording
from tidemill.storage import scratch_folder
from tidemill.streaming.job import UpsertJob
from tidemill.streaming.replay import replay

PARSED_STREAMS = (
    "app_log_lines",
    "sensor_messages",
    "elevator_events",
    "regression_lines",
)


class RejectRates(UpsertJob):
    """Counts rows per stream, minute and outcome (``ok`` or the rejection reason).

    Jobs quarantine invalid input and keep running, so this is the only signal of a broken producer.
    """

    required_settings = JSON_SETTINGS
    schema = "origin string, minute_start timestamp, outcome string, n bigint"
    keys = ("origin", "minute_start", "outcome")

    def transform(
        self, logs: DataFrame, sensors: DataFrame, events: DataFrame, points: DataFrame
    ) -> DataFrame:
        event_error = when(isnull("text"), "no_text").when(isnull("record"), "not_json")
        parsed_dfs = (
            parse_log_lines(logs),
            parse_sensor_messages(sensors),
            parse_json_records(decode(events, "text"), "text").withColumn(
                "reason", event_error
            ),
            parse_points(points, DIMENSIONS).withColumnRenamed("status", "reason"),
        )
        return union_all(
            df.select(
                lit(origin).alias("origin"),
                floor_time("received_at", SECONDS_PER_MINUTE).alias("minute_start"),
                coalesce("reason", lit(OK)).alias("outcome"),
                lit(1).alias("n"),
            )
            for origin, df in zip(PARSED_STREAMS, parsed_dfs, strict=True)
        )

    def reducers(self) -> list[Column]:
        return sums("n")

    def result(self) -> DataFrame:
        minute_window = Window.partitionBy("origin", "minute_start")
        return self.table.read().withColumn(
            "share", col("n") / F.sum("n").over(minute_window)
        )


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute acceptance and rejection rates for logs, readings, events and points."""
    job = RejectRates(scratch_folder(spark, "stream_reject_rates"))
    return replay(job, *(recording(spark, data_dir, name) for name in PARSED_STREAMS))
