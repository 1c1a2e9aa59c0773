"""Streaming jobs that quarantine invalid rows instead of failing."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull, when

from tidemill.sinks.tables import EpochTable
from tidemill.storage import Location
from tidemill.streaming.batched import BatchedJob, Batches


def keep_if_rejected(column_name: str) -> Column:
    """Keep a large raw column only for rejected rows, to reduce the cache size of accepted rows."""
    return when(isnotnull("reason"), col(column_name))


class QuarantineJob(BatchedJob):
    """Processes rows whose ``reason`` is null and quarantines the rest with their rejection reason.

    The write for accepted or rejected rows is skipped when a trigger has no such rows.
    """

    quarantine_schema: str

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.quarantine = EpochTable(folder / "quarantine", self.quarantine_schema)

    @abstractmethod
    def use(self, accepted: Batches) -> None:
        """Write the outputs for the accepted rows; may be retried with the same epoch."""

    def counted(self) -> dict[str, Column]:
        return {"accepted": isnull("reason"), "rejected": isnotnull("reason")}

    def handle(self, batches: Batches) -> None:
        accepted_count = batches.counts["accepted"]
        rejected_count = batches.counts["rejected"]
        df, is_accepted = batches.rows, isnull("reason")
        writers = []
        if accepted_count:
            writers.append(
                lambda: self.use(replace(batches, rows=df.filter(is_accepted)))
            )
        if rejected_count:
            writers.append(
                lambda: self.quarantine.write(df.filter(~is_accepted), batches.epoch)
            )
        self.together(*writers)
