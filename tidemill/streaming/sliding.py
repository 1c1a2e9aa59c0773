"""Pane-based sliding window aggregation on arrival time."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from tidemill.operators.windows import SlidingWindows
from tidemill.sinks.display import Display
from tidemill.sinks.tables import EpochTable, SnapshotTable
from tidemill.storage import Location
from tidemill.streaming.batched import BatchedJob, Batches


class SlidingWindowJob(BatchedJob):
    """Aggregates each slide interval (a *pane*) once and merges the results into windows.

    Spark's built-in sliding aggregation first copies every row into all of its windows; for
    high-cardinality keys such as words, merging panes is several times cheaper. A window is written
    once, after its last pane ends. The only state is the panes of windows that are still open.
    """

    any_batch_length = False
    #: Grouping keys, in addition to the window start.
    keys: Sequence[str] = ()
    #: Schema of a pane's keys and partial aggregates.
    pane_schema: str
    #: Whether a pane holds only a few numbers, regardless of its input row count.
    small_panes = False
    #: Output schema of the finalised windows.
    schema: str

    def __init__(
        self,
        folder: Location,
        windows: SlidingWindows | None = None,
        display: Display | None = None,
    ) -> None:
        super().__init__(folder)
        self.display = display
        self.windows = windows or SlidingWindows()
        self.batch_seconds = self.windows.slide
        self.closed = EpochTable(folder / "windows", self.schema)
        self.open_panes = SnapshotTable(
            folder / "open_panes",
            f"open_from timestamp, batch_start timestamp, {self.pane_schema}",
        )

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Aggregate rows into one pane per ``batch_start`` and key."""

    @abstractmethod
    def reducers(self) -> list[Column]:
        """Return the aggregate expressions that merge the panes of a window."""

    def finish(self, windows: DataFrame) -> DataFrame:
        """Transform aggregated windows into output rows."""
        return windows

    def fixed_parameters(self) -> dict[str, object]:
        return {**super().fixed_parameters(), "window_seconds": self.windows.length}

    def counted(self) -> dict[str, Column]:
        return {"panes": lit(True)}

    def handle(self, batches: Batches) -> None:
        overlap_seconds = self.windows.length - self.windows.slide
        previous_open_from = timestamp_seconds(
            lit(batches.starts.start - overlap_seconds)
        )
        open_from = timestamp_seconds(lit(batches.starts.stop - overlap_seconds))
        previous_panes_df = self.open_panes.read(before=batches.epoch).drop("open_from")
        panes_df = batches.rows.unionByName(previous_panes_df)

        window_start = col("window_start")
        is_closing = (window_start >= previous_open_from) & (window_start < open_from)
        closing_df = self._combine(panes_df, is_closing, batches.counts["panes"])
        open_panes_df = panes_df.filter(col("batch_start") >= open_from).withColumn(
            "open_from", open_from
        )
        self.together(
            lambda: self.closed.write(closing_df, batches.epoch),
            lambda: self.open_panes.write(open_panes_df, batches.epoch),
        )
        if self.display:
            closed_df = self.closed.at(batches.epoch).withColumnRenamed(
                "window_start", "batch_start"
            )
            self.display.show_table(closed_df, batches.epoch)

    def result(self) -> DataFrame:
        """Return the closed windows and the partial results of the open windows."""
        is_open = col("window_start") >= col("open_from")
        return self.closed.read().unionByName(
            self._combine(self.open_panes.read(), is_open)
        )

    def _combine(
        self, panes_df: DataFrame, window_filter: Column, pane_count: int = 0
    ) -> DataFrame:
        windows_df = self.windows.combine(
            panes_df,
            "batch_start",
            self.keys,
            self.reducers(),
            window_filter,
            self.small_panes,
            pane_count,
        )
        return self.finish(windows_df).to(self.closed.schema)
