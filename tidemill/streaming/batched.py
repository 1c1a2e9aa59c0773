"""Streaming jobs that compute results per batch interval.

A *batch* is a fixed interval of arrival time; a *trigger* is one run of Spark's micro-batch loop.
A live trigger contains about one batch, while a trigger processing a backlog contains thousands.
Jobs therefore treat ``batch_start`` as a column and process all batches of a trigger in one plan.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, timestamp_seconds, unix_seconds, when

from tidemill.functions.times import floor_time
from tidemill.operators.frames import cached
from tidemill.operators.joins import join_lookup_table
from tidemill.session import settings
from tidemill.sinks.display import Display
from tidemill.sinks.tables import TriggerMetadata, EpochTable, RowBuffer
from tidemill.storage import Location
from tidemill.streaming.job import StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batches:
    """The batches closed by one trigger, all later than those of previous triggers."""

    #: The prepared rows, each with its ``batch_start``. Never empty, and cheap to re-read.
    rows: DataFrame
    epoch: int
    #: Start time in Unix seconds of every batch since the previous trigger, including empty ones.
    starts: range
    #: Number of rows in the trigger that match each condition from the job's `counted` method.
    counts: Mapping[str, int]

    def attach(
        self, rows: DataFrame, per_batch_df: DataFrame, values: int = 1
    ) -> DataFrame:
        """Join on ``batch_start`` to a lookup table with one row of ``values`` numbers per batch."""
        return join_lookup_table(
            rows, per_batch_df, "batch_start", len(self.starts), values
        )

    def every_start(self) -> DataFrame:
        """Return the ``batch_start`` of each batch, including empty batches."""
        return create_batch_starts_df(self.rows.sparkSession, self.starts)


def create_batch_starts_df(spark: SparkSession, starts: range) -> DataFrame:
    """Return one ``batch_start`` row for each Unix timestamp in ``starts``."""
    seconds_df = spark.range(starts.start, starts.stop, starts.step)
    return seconds_df.select(timestamp_seconds("id").alias("batch_start"))


class BatchedJob(StreamJob):
    """Processes each complete batch once, in time order, skipping empty triggers.

    Rows are always assigned to batches by arrival time. The next trigger may add to the latest
    batch, so that batch is buffered until a later one arrives or `caught_up` closes it. Closing it
    in `caught_up` uses an extra epoch, which offsets later epochs from Spark's batch IDs.
    Late rows for a closed batch are written to the ``after_closing`` directory.
    """

    needs_time_order = True
    #: Whether all outputs are row-level, so each row can be processed on arrival, however late.
    row_by_row = False

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._clock = TriggerMetadata(folder / "clock")
        self._closings = TriggerMetadata(folder / "closings")
        self._held = RowBuffer(folder / "open_batch")
        self._turn = threading.RLock()
        self._idle_until: int | None = None

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Reduce each batch to the data shared by the outputs, preserving ``batch_start``.

        Aggregate or deduplicate here to reduce the amount of cached data.
        """
        return rows

    def counted(self) -> dict[str, Column]:
        """Return named conditions to count over the prepared rows without an extra pass."""
        return {}

    @abstractmethod
    def handle(self, batches: Batches) -> None:
        """Write the outputs of one trigger; may be retried with the same epoch."""

    def idle(self, starts: range) -> None:
        """Handle batches that elapsed empty in a live run. Each is reported once and stays open."""

    def process(self, rows: DataFrame, epoch: int) -> None:
        with self._turn:
            if last_close := self._closings.load():
                if self._clock.load()["epoch"] < last_close["epoch"]:
                    self.caught_up()
                epoch += last_close["count"]
                if epoch <= last_close["epoch"]:
                    return
            clock = self._clock.load(before=epoch)
            rows = rows.withColumn(
                "batch_start", floor_time("received_at", self.batch_seconds)
            )
            if self.row_by_row:
                clock = self._close(rows, epoch, open_from=None)
            elif self.gets_whole_batches and not clock.get("held"):
                clock = self._close(rows, epoch, clock.get("open_from"))
                # Wait for the batch to end, so sources that use trigger timestamps cannot add to it.
                time.sleep(
                    min(
                        max(0, (clock["open_from"] or 0) - time.time()),
                        self.batch_seconds,
                    )
                )
            else:
                clock = self._close_all_but_newest(rows, epoch, clock)
            self._clock.save({**clock, "epoch": epoch}, epoch)

    def caught_up(self, until: float = math.inf) -> None:
        with self._turn:
            clock = self._clock.load()
            if not clock.get("held"):
                if until < math.inf:
                    self._report_idle(int(until), clock.get("open_from") or 0)
                return
            if clock["newest"] + self.batch_seconds > until:
                return
            epoch = clock["epoch"] + 1
            # Record the close first, so after a crash the next trigger completes it before its own work.
            close_count = self._closings.load(before=epoch).get("count", 0) + 1
            self._closings.save({"epoch": epoch, "count": close_count}, epoch)
            with settings(self.spark, self.required_settings):
                clock = self._close(
                    self._held.read(clock["held"]), epoch, clock.get("open_from")
                )
            self._clock.save({**clock, "epoch": epoch}, epoch)

    def _report_idle(self, until: int, open_from: int) -> None:
        stop = until - until % self.batch_seconds
        start = max(self._idle_until or stop - self.batch_seconds, open_from)
        if starts := range(start, stop, self.batch_seconds):
            self.idle(starts)
            self._idle_until = stop

    def _close_all_but_newest(
        self, rows: DataFrame, epoch: int, clock: dict[str, Any]
    ) -> dict[str, Any]:
        batch_start = unix_seconds("batch_start")
        buffered_epochs = clock.get("held", [])
        self._held.release(before=min(buffered_epochs, default=epoch))
        with cached(rows):
            bounds = rows.agg(F.min(batch_start), F.max(batch_start)).first()
            known_starts = {*bounds, clock.get("newest")} - {None}
            if not known_starts:
                return clock
            latest_start = max(known_starts)
            self._held.write(rows.filter(batch_start == latest_start), epoch)
            if len(known_starts) > 1:
                combined_df = (
                    rows.unionByName(self._held.read(buffered_epochs))
                    if buffered_epochs
                    else rows
                )
                buffered_epochs = (
                    buffered_epochs if clock.get("newest") == latest_start else []
                )
                clock = self._close(
                    combined_df.filter(batch_start < latest_start),
                    epoch,
                    clock.get("open_from"),
                )
        return {**clock, "newest": latest_start, "held": [*buffered_epochs, epoch]}

    def _close(
        self, rows: DataFrame, epoch: int, open_from: int | None
    ) -> dict[str, Any]:
        """Process complete batches, and return the Unix time from which batches remain open."""
        batch_start = unix_seconds("batch_start")
        count_conditions = self.counted()
        is_on_time = (
            batch_start.isNotNull() if open_from is None else batch_start >= open_from
        )
        with cached(self.prepare(rows)) as prepared_df:
            bounds = (
                agg_func(when(is_on_time, batch_start)) for agg_func in (F.min, F.max)
            )
            conditions = ~is_on_time, *(
                is_on_time & condition for condition in count_conditions.values()
            )
            min_start, max_start, late_count, *counts = prepared_df.agg(
                *bounds, *map(count_if, conditions)
            ).first()
            if late_count:
                late_table = EpochTable(self.folder / "after_closing", rows.schema)
                late_table.write(rows.filter(~is_on_time), epoch)
                log.warning(
                    "rows came after their batch had closed; see %s",
                    late_table.folder.path,
                )
            if min_start is None:
                return {"open_from": open_from}
            end = max_start + self.batch_seconds
            starts = range(
                min_start if open_from is None else open_from, end, self.batch_seconds
            )
            self.handle(
                Batches(
                    prepared_df.filter(is_on_time),
                    epoch,
                    starts,
                    dict(zip(count_conditions, counts)),
                )
            )
        return {"open_from": end}


class PerBatchJob(BatchedJob):
    """Appends the output of `prepare` for each batch to a table."""

    schema: str

    def __init__(self, folder: Location, display: Display | None = None) -> None:
        super().__init__(folder)
        self.output = EpochTable(folder / "output", self.schema)
        self.display = display

    def handle(self, batches: Batches) -> None:
        self.output.write(batches.rows, batches.epoch)
        if self.display:
            self.display.show_table(batches.rows, batches.epoch)

    def result(self) -> DataFrame:
        return self.output.read()
