"""Incremental compaction of per-batch word counts into per-minute totals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidemill.functions.times import SECONDS_PER_MINUTE, floor_time
from tidemill.operators.frames import sums
from tidemill.operators.words import count_words
from tidemill.sinks.tables import EpochTable, MergeTable
from tidemill.sources.layouts import WORD_TOTAL_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.replay import replay


class MinuteWordTotals(BatchedJob):
    """Stores each batch's word counts and compacts them into a table of per-minute totals.

    Compaction runs at each minute boundary and at the end of the input. The table tracks its last
    merged epoch, so each batch is merged exactly once even if a merge is retried or interrupted.
    """

    any_batch_length = False

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.counts = EpochTable(
            folder / "counts", f"batch_start timestamp, {WORD_TOTAL_SCHEMA}"
        )
        self.minutes = MergeTable(
            folder / "minutes",
            f"minute_start timestamp, {WORD_TOTAL_SCHEMA}, batches bigint, peak bigint",
            keys=["minute_start", "word"],
            reducers=[*sums("total", "batches"), F.max("peak").alias("peak")],
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "line")

    def prepare(self, df: DataFrame) -> DataFrame:
        return count_words(df, "batch_start")

    def handle(self, batches: Batches) -> None:
        if batches.epoch > self.minutes.last_epoch():
            self.counts.write(batches.rows, batches.epoch)
        if (
            batches.starts.start // SECONDS_PER_MINUTE
            < batches.starts.stop // SECONDS_PER_MINUTE
        ):
            self.merge()

    def caught_up(self, until: float = math.inf) -> None:
        super().caught_up(until)
        if until == math.inf:
            self.merge()

    def merge(self) -> None:
        """Merge pending batches into the minute totals before deleting those from this run."""
        last_merged = self.minutes.last_epoch()
        if pending_epochs := [
            epoch for epoch in self.counts.list_epochs() if epoch > last_merged
        ]:
            updates = self.counts.at(*pending_epochs).withColumns(
                {
                    "minute_start": floor_time("batch_start", SECONDS_PER_MINUTE),
                    "batches": lit(1),
                    "peak": col("total"),
                }
            )
            self.minutes.write(self.minutes.reduce(updates), pending_epochs[-1])
            self.counts.release(before=pending_epochs[-1] + 1)

    def result(self) -> DataFrame:
        return self.minutes.read()


def word_count_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact per-second socket word counts into minute totals, halfway through and at the end."""
    job = MinuteWordTotals(scratch_folder(spark, "word_count_compaction"))
    return replay(job, recording(spark, data_dir, "socket_lines"), restarts=1)
