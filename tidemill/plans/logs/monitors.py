"""Monitoring jobs for the levels and errors in a log stream."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidemill.functions.evaluation import evaluate_once
from tidemill.operators.frames import sums
from tidemill.operators.logs import parse_entry_time, parse_valid_log_entries
from tidemill.operators.windows import SlidingWindows
from tidemill.plans.logs.ingest import BATCH_SECONDS
from tidemill.sinks.tables import EpochTable
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import Batches
from tidemill.streaming.job import UpsertJob
from tidemill.streaming.replay import replay
from tidemill.streaming.totals import RunningCountJob

ERROR_LEVELS = ("ERROR", "FATAL")


class LevelWindows(UpsertJob):
    """Counts entries per log level over sliding event-time windows.

    Log files can arrive days late, so there is no watermark: late data updates the stored windows.
    """

    batch_seconds = BATCH_SECONDS
    schema = "window_start timestamp, logtype string, n bigint"
    keys = ("window_start", "logtype")
    windows = SlidingWindows()

    def transform(self, lines: DataFrame) -> DataFrame:
        entries = parse_valid_log_entries(lines).select(
            "logtype", evaluate_once(parse_entry_time()).alias("logged_at")
        )
        return entries.filter(col("logged_at").isNotNull()).withColumn("n", lit(1))

    def summarise(self, df: DataFrame) -> DataFrame:
        return self.windows.reduce(df, "logged_at", ["logtype"], self.reducers())

    def reducers(self) -> list[Column]:
        return sums("n")

    def result(self) -> DataFrame:
        share = col("n") / F.sum("n").over(Window.partitionBy("window_start"))
        return self.table.read().withColumn("share", share)


def log_level_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each level's count and share over 30-second windows that slide every 5 seconds."""
    job = LevelWindows(scratch_folder(spark, "log_level_windows"))
    return replay(job, recording(spark, data_dir, "app_log_lines"))


class RunningErrorCounts(RunningCountJob):
    """Reports the per-batch error count and running total for each log source."""

    batch_seconds = BATCH_SECONDS
    key = "source"

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.report = EpochTable(
            folder / "report",
            "batch_start timestamp, source string, errors bigint, running_errors bigint",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        # Prefilter on the level substring to avoid parsing all other lines.
        level_filters = (col("line").contains(f" {level} ") for level in ERROR_LEVELS)
        entries = parse_valid_log_entries(lines.filter(reduce(or_, level_filters)))
        return entries.filter(col("logtype").isin(*ERROR_LEVELS)).select(
            "received_at", "source"
        )

    def occurrences(self, df: DataFrame) -> DataFrame:
        return df

    def use(self, totals: Batches) -> None:
        report = totals.rows.withColumnsRenamed(
            {"n": "errors", "total": "running_errors"}
        )
        self.report.write(report, totals.epoch)

    def result(self) -> DataFrame:
        return self.report.read()


def log_source_running_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running error count per log source over three-second batches."""
    job = RunningErrorCounts(scratch_folder(spark, "log_source_running_errors"))
    return replay(job, recording(spark, data_dir, "app_log_lines"))
