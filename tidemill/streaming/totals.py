"""Running counts maintained across batches."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tidemill.operators.frames import cached, sums
from tidemill.operators.running import add_running_totals
from tidemill.sinks.tables import MergeTable
from tidemill.storage import Location
from tidemill.streaming.batched import BatchedJob, Batches


class RunningCountJob(BatchedJob):
    """Calls `use` with each key's batch count ``n`` and its running ``total`` after that batch.

    The input is read once and counted per key and batch, and only those counts are combined with
    the stored totals. ``initial`` rows (key and ``total``) seed the totals on the first run only.
    """

    key: str

    def __init__(self, folder: Location, initial: DataFrame | None = None) -> None:
        super().__init__(folder)
        schema = f"{self.key} string, total bigint"
        self.totals = MergeTable(folder / "totals", schema, [self.key], sums("total"))
        if initial is not None and not self.checkpoint.exists():
            self.totals.create(initial)

    @abstractmethod
    def occurrences(self, df: DataFrame) -> DataFrame:
        """Return the key and ``batch_start`` of each occurrence to count."""

    @abstractmethod
    def use(self, totals: Batches) -> None:
        """Write the outputs for one trigger; may be retried with the same epoch."""

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            self.occurrences(df)
            .groupBy(self.key, "batch_start")
            .agg(count("*").alias("n"))
        )

    def handle(self, batches: Batches) -> None:
        previous_totals_df = self.totals.read(
            before=batches.epoch, matching=batches.rows
        )
        with cached(
            add_running_totals(batches.rows, previous_totals_df, self.key)
        ) as totals_df:
            increments_df = self.totals.reduce(totals_df.withColumn("total", col("n")))
            self.together(
                lambda: self.use(replace(batches, rows=totals_df)),
                lambda: self.totals.write(increments_df, batches.epoch),
            )
