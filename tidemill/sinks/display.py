"""Sinks that display the first rows of each batch in human-readable form."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import TextIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from tidemill.functions.times import format_utc
from tidemill.operators.frames import in_order
from tidemill.operators.ranking import top_n_per_group
from tidemill.sinks.tables import EpochTable
from tidemill.storage import Location

HEAD_ROWS = 10


def format_line(*columns: str) -> Column:
    """Format columns as single-line JSON, escaping quotes and line breaks in their values."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


class Display(ABC):
    """Renders the first rows of each batch under a timestamp heading; ``...`` marks truncation."""

    def show(
        self,
        df: DataFrame,
        epoch: int,
        line: Column,
        order_by: Sequence[Column | str],
        limit: int = HEAD_ROWS,
        headings: DataFrame | None = None,
    ) -> None:
        """Show the first rows of each batch by ``order_by``, formatting only those as ``line``.

        Each ``batch_start`` in ``headings`` is shown even if it has no rows.
        """
        rank, is_blank = col("place"), lit(False)
        if headings is not None:
            placeholder_df = headings.withColumn("is_blank", lit(True))
            df = df.unionByName(placeholder_df, allowMissingColumns=True)
            order_by = [is_blank := col("is_blank").isNotNull(), *order_by]
        top_df = top_n_per_group(df, ["batch_start"], order_by, limit + 1).filter(
            ~is_blank | (rank == 1)
        )
        body = when(~is_blank, when(rank <= limit, line).otherwise("..."))
        text = concat_ws("\n", when(rank == 1, _format_heading()), body)
        self.emit(top_df.select("batch_start", rank, text.alias("text")), epoch)

    def show_table(
        self,
        df: DataFrame,
        epoch: int,
        limit: int = HEAD_ROWS,
        headings: DataFrame | None = None,
    ) -> None:
        """Show full rows, ordered by the first column other than ``batch_start``."""
        columns = [name for name in df.columns if name != "batch_start"]
        quoted_columns = ["`{}`".format(name.replace("`", "``")) for name in columns]
        self.show(
            df, epoch, format_line(*quoted_columns), quoted_columns[:1], limit, headings
        )

    def report(self, summary_df: DataFrame, epoch: int, line: Column) -> None:
        """Show a DataFrame that has one row per batch."""
        text = concat_ws("\n", _format_heading(), line).alias("text")
        self.emit(summary_df.select("batch_start", lit(1).alias("place"), text), epoch)

    def show_idle(self, batches_df: DataFrame) -> None:
        """Show a heartbeat for each ``batch_start`` that had no input."""

    def beside(self, name: str) -> Display:
        """Return a display of the same type for a trigger's secondary output."""
        return self

    @abstractmethod
    def emit(self, rendered_df: DataFrame, epoch: int) -> None:
        """Output each rendered ``text``, ordered by ``batch_start`` and ``place``."""


def _format_heading() -> Column:
    return concat(lit("--- "), format_utc("batch_start"), lit(" ---"))


class ConsoleDisplay(Display):
    """Prints to standard output, for monitoring a live job.

    A heading printed while the job was idle is repeated only if rows later arrive for that batch.
    """

    def __init__(self, out: TextIO | None = None) -> None:
        self._out = out
        self._idle_seconds = range(0)

    def show_idle(self, batches_df: DataFrame) -> None:
        headings_df = batches_df.select(
            unix_seconds("batch_start").alias("second"), _format_heading()
        )
        for second, heading in in_order(headings_df, "second"):
            print(heading, file=self._out, flush=True)
            self._idle_seconds = range(self._idle_seconds.start or second, second + 1)

    def emit(self, rendered_df: DataFrame, epoch: int) -> None:
        rendered_df = rendered_df.withColumns(
            {
                "second": unix_seconds("batch_start"),
                "is_blank": col("text") == _format_heading(),
            }
        )
        for row in in_order(rendered_df, "batch_start", "place"):
            if not (row.is_blank and row.second in self._idle_seconds):
                print(row.text, file=self._out, flush=True)


class FileDisplay(Display):
    """Writes what a `ConsoleDisplay` would print to text files, from the executors.

    This is the default, since a replay processes thousands of batches in quick succession.
    """

    def __init__(self, folder: Location) -> None:
        self.files = EpochTable(folder, "text string", format="text")

    def beside(self, name: str) -> Display:
        folder = self.files.folder
        return FileDisplay(Location(folder.spark, f"{folder.path}_{name}"))

    def emit(self, rendered_df: DataFrame, epoch: int) -> None:
        self.files.write(
            rendered_df.sortWithinPartitions("batch_start", "place"), epoch
        )


class ExecutorLogDisplay(Display):
    """Prints every row, ignoring the limit, to the log of the executor that processes it."""

    def __init__(
        self, write: Callable[[str], None] = partial(print, flush=True)
    ) -> None:
        self._write = write

    def show(
        self,
        df: DataFrame,
        epoch: int,
        line: Column,
        order_by: Sequence[Column | str],
        limit: int = HEAD_ROWS,
        headings: DataFrame | None = None,
    ) -> None:
        self.emit(
            df.select(concat_ws(" ", format_utc("batch_start"), line).alias("text")),
            epoch,
        )

    def emit(self, rendered_df: DataFrame, epoch: int) -> None:
        write = self._write
        rendered_df.select("text").foreach(lambda row: write(row.text))
