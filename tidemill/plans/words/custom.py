"""Jobs that run user-defined logic. For user-defined SQL, see `SqlPerBatch`."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, octet_length
from pyspark.sql.types import StructType

from tidemill.operators.folding import Reducer, reduce_by_key, reduce_small_group
from tidemill.operators.frames import create_small_df, sums, union_all
from tidemill.operators.windows import SlidingWindows
from tidemill.plans.words.per_batch import SqlPerBatch
from tidemill.sinks.tables import EpochTable
from tidemill.sources.layouts import LINE_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.job import AggregateJob, StreamJob, write_with_state
from tidemill.streaming.keyed_state import KeyedState
from tidemill.streaming.replay import replay
from tidemill.streaming.sliding import SlidingWindowJob


class BatchAction(BatchedJob):
    """Calls a function with the batches of every non-empty trigger.

    Returned rows are written exactly once, using ``schema``. Side effects are at-least-once: a
    retried trigger calls the function again with the same epoch.
    """

    def __init__(
        self,
        folder: Location,
        action: Callable[[Batches], DataFrame | None],
        schema: str = "batch_start timestamp",
    ) -> None:
        super().__init__(folder)
        self.action = action
        self.output = EpochTable(folder / "output", schema)

    def handle(self, batches: Batches) -> None:
        output = self.action(batches)
        if output is not None:
            self.output.write(output, batches.epoch)

    def result(self) -> DataFrame:
        return self.output.read()


class RowAction(StreamJob):
    """Calls a function for each row on the executors and counts the processed rows.

    If a task or trigger is retried, the function is called again for the same rows.
    """

    def __init__(self, folder: Location, action: Callable[[Row], None]) -> None:
        super().__init__(folder)
        self.action = action
        self.handled = EpochTable(folder / "handled", "n bigint")

    def process(self, df: DataFrame, epoch: int) -> None:
        action = self.action

        def apply_action(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                for record in record_batch.to_pylist():
                    action(Row(**record))
                yield pa.record_batch({"n": [len(record_batch)]})

        self.handled.write(
            df.mapInArrow(apply_action, self.handled.schema).agg(*sums("n")), epoch
        )

    def result(self) -> DataFrame:
        return self.handled.read().agg(*sums("n")).where("n > 0")


class WindowAggregates(AggregateJob):
    """Applies arbitrary Spark aggregates per sliding window and group.

    Late rows are always included, so every window stays in Spark's state store. For bounded state,
    subclass `SlidingWindowJob`, which closes its windows and routes late rows to a side output.
    """

    def __init__(
        self,
        folder: Location,
        groups: Sequence[str],
        aggregates: Sequence[Column],
        windows: SlidingWindows | None = None,
        input_schema: str = LINE_SCHEMA,
    ) -> None:
        self.groups = groups
        self.aggregates = aggregates
        self.windows = windows or SlidingWindows()
        self.batch_seconds = self.windows.slide
        self.keys = ["window_start", *groups]
        empty_df = create_small_df(folder.spark, [], input_schema)
        self.schema = self.transform(empty_df).schema.toNullable().toDDL()
        super().__init__(folder)

    def fixed_parameters(self) -> dict[str, object]:
        return {**super().fixed_parameters(), "window_seconds": self.windows.length}

    def transform(self, df: DataFrame) -> DataFrame:
        return self.windows.aggregate(df, self.groups, self.aggregates)


class WindowReduce(SlidingWindowJob):
    """Reduces a column per sliding window and group with an arbitrary Python `Reducer`.

    If ``ties_by`` is set, values are combined in arrival order, with those columns as tiebreakers.
    `WindowAggregates` is much faster when Spark has an equivalent built-in aggregate.
    """

    def __init__(
        self,
        folder: Location,
        reducer: Reducer,
        value_col: str = "line",
        groups: Sequence[str] = (),
        windows: SlidingWindows | None = None,
        input_schema: str = LINE_SCHEMA,
        ties_by: Sequence[str] | None = None,
    ) -> None:
        self.reducer = reducer
        self.order = () if ties_by is None else ("received_at", *ties_by)
        self.value = value_col
        self.keys = groups
        fields = StructType.fromDDL(input_schema)
        self.value_type = fields[value_col].dataType
        self.pane_schema = StructType(
            [fields[name] for name in (*groups, value_col)]
        ).toDDL()
        self.schema = f"window_start timestamp, {self.pane_schema}"
        super().__init__(folder, windows)

    def prepare(self, df: DataFrame) -> DataFrame:
        return reduce_by_key(
            df, ["batch_start", *self.keys], self.value, self.reducer, self.order
        )

    def reducers(self) -> list[Column]:
        return [
            reduce_small_group(
                self.value, self.value_type, self.reducer, order="batch_start"
            )
        ]


class StatefulMapping(StreamJob):
    """Applies a `KeyedState` function to a stream and stores its output."""

    stateful = True

    def __init__(
        self, folder: Location, mapping: KeyedState, initial: DataFrame | None = None
    ) -> None:
        super().__init__(folder)
        self.mapping = mapping
        self.initial = initial
        self.output = EpochTable(folder / "output", mapping.output_schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.mapping.apply(df, self.initial)

    def process(self, df: DataFrame, epoch: int) -> None:
        write_with_state(self.output, df, epoch)

    def result(self) -> DataFrame:
        return self.output.read()


def user_function_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender metrics for the socket stream, demonstrating each kind of user-defined logic.

    Returns one row per ``hook``, period and sender. ``value`` is the batch's line count for
    ``sql``, its byte count for ``batch_action``, the window's maximum line length for
    ``window_reducer``, the length of its last line for ``ordered_reducer``, and the batch's line
    count whenever it exceeds the sender's previous maximum for ``keyed_state``. ``row_action`` has
    a single row with the number of lines passed to the executors' debug loggers.
    """
    folder = scratch_folder(spark, "user_function_stream")
    lines = recording(spark, data_dir, "socket_lines")
    schema = "batch_start timestamp, sender string, value bigint"
    line_count_sql = "SELECT sender, count(*) AS value FROM lines GROUP BY sender"
    max_len = coalesce(F.max(length("line")), lit(0)).cast("bigint").alias("value")

    def count_bytes(batches: Batches) -> DataFrame:
        total_bytes = coalesce(F.sum(octet_length("line")), lit(0))
        return batches.rows.groupBy("batch_start", "sender").agg(
            total_bytes.alias("value")
        )

    def emit_new_peaks(
        pdf: pd.DataFrame, state: tuple | None
    ) -> tuple[pd.DataFrame, tuple]:
        (previous_max,) = state or (0,)
        running_max = pdf["value"].cummax().clip(lower=previous_max)
        is_new_max = running_max > running_max.shift(fill_value=previous_max)
        return pdf.loc[is_new_max, ["batch_start", "sender", "value"]], (
            int(running_max.iloc[-1]),
        )

    def log_line(row: Row) -> None:
        logging.getLogger("tidemill.lines").debug("%s sent %r", row.sender, row.line)

    sql_job = SqlPerBatch(folder / "sql", line_count_sql)
    reduce_job = WindowReduce(
        folder / "fold", lambda _, x: x, groups=["sender"], ties_by=["line_id"]
    )
    logged_count = replay(RowAction(folder / "rows", log_line), lines)
    results = {
        "sql": replay(sql_job, lines),
        "batch_action": replay(
            BatchAction(folder / "action", count_bytes, schema), lines
        ),
        "row_action": logged_count.select(lit(None), lit(None), "n"),
        "window_reducer": replay(
            WindowAggregates(folder / "window", ["sender"], [max_len]), lines
        ),
        "ordered_reducer": replay(reduce_job, lines).withColumn("line", length("line")),
    }

    # The state function reads the SQL job's output, where even a hot key has one row per second.
    mapping = KeyedState(
        "sender", emit_new_peaks, "best bigint", schema, order_by="batch_start"
    )
    state_job = StatefulMapping(folder / "state", mapping)
    state_job.drain(sql_job.answers.stream())
    results["keyed_state"] = state_job.result()

    return union_all(
        df.toDF("period_start", "sender", "value").select(lit(hook).alias("hook"), "*")
        for hook, df in results.items()
    )
