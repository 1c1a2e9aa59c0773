"""The common streaming job lifecycle, and job types that do not depend on batch intervals."""

from __future__ import annotations

import json
import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemill.session import settings, get_stream_defaults
from tidemill.sinks.tables import EpochTable, MergeTable
from tidemill.sources.lines import assign_line_numbers
from tidemill.storage import Location, AtomicPublisher

# Serialize job startup, because each job changes the session config while it starts.
_START_LOCK = threading.Lock()


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a DataFrame with the noop sink so that Spark updates its streaming state."""
    df.write.format("noop").mode("append").save()


def write_with_state(table: EpochTable | MergeTable, df: DataFrame, epoch: int) -> None:
    """Write a stateful plan's output idempotently; retries still evaluate it to update state."""
    if table.has(epoch):
        force_evaluation(df)
    else:
        table.write(df, epoch)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and outputs in one directory.

    A job resumes from the checkpoint in that directory if there is one, and starts fresh otherwise.
    """

    #: Trigger interval of a live run, in seconds.
    batch_seconds = 1
    #: Whether `batch_seconds` is configurable before the first start.
    any_batch_length = True
    #: Whether a recording must be replayed in time order, with no batch split across triggers.
    needs_time_order = False
    #: Whether the sources always deliver a batch in a single trigger, so no buffering is needed.
    gets_whole_batches = False
    #: Whether task output is small enough for one trigger to process a recording of any size.
    condenses_input = False
    #: Whether the plan uses Spark's state store.
    stateful = False
    output_mode = "append"
    #: Session settings that the job's expressions depend on.
    required_settings: Mapping[str, str] = {}

    def __init__(self, folder: Location) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.checkpoint = folder / "checkpoint"

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan from the job's sources."""
        (stream,) = streams
        return stream

    def process(self, rows: DataFrame, epoch: int) -> None:
        """Process the transformed rows of one trigger; may be retried with the same epoch."""
        force_evaluation(rows)

    def caught_up(self, until: float = math.inf) -> None:
        """Hook called by `run` once all input up to ``until`` (Unix seconds) has been processed."""

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(
            lambda df, epoch: self.process(assign_line_numbers(df), epoch)
        )

    def together(self, *write_funcs: Callable[[], object]) -> None:
        """Run independent writes concurrently, so a trigger waits only for the slowest."""
        with_query_context = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(write_funcs)) as pool:
            for future in [
                pool.submit(with_query_context(write_func))
                for write_func in write_funcs
            ]:
                future.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def fixed_parameters(self) -> dict[str, object]:
        """Return the parameters that stored state depends on, which must not change on restart."""
        return {"batch_seconds": self.batch_seconds}

    def start(self, *streams: DataFrame, until_drained: bool = False) -> StreamingQuery:
        """Start the query; with ``until_drained``, it stops after the currently available input."""
        self._pin_parameters()
        with _START_LOCK, settings(self.spark, self._settings()):
            writer = (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint.path)
            )
            if until_drained:
                writer = writer.trigger(availableNow=True)
            else:
                writer = writer.trigger(processingTime=f"{self.batch_seconds} seconds")
            return self.attach_sink(writer).start()

    def run(
        self,
        *streams: DataFrame,
        until_drained: bool = False,
        stopping: threading.Event | None = None,
    ) -> None:
        """Start the query and block until it terminates or ``stopping`` is set."""
        query = self.start(*streams, until_drained=until_drained)
        try:
            while not query.awaitTermination(1):
                if stopping and stopping.is_set():
                    return
                if not query.status["isDataAvailable"] and query.lastProgress:
                    self.caught_up(until=time.time() - 2 * self.batch_seconds)
            self.caught_up()
        finally:
            query.stop()

    def drain(self, *streams: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self.run(*streams, until_drained=True)

    def _settings(self) -> dict[str, str]:
        defaults = get_stream_defaults(self.spark, self.checkpoint.uri, self.stateful)
        return {**defaults, **self.required_settings}

    def _pin_parameters(self) -> None:
        filename = "parameters.json"
        params = self.fixed_parameters()
        params_file = self.folder / filename
        if not params_file.exists():
            with AtomicPublisher(self.folder).publish(filename) as staging_path:
                staging_path.write_text(json.dumps(params))
        elif (stored_params := json.loads(params_file.read_text())) != params:
            raise ValueError(
                f"{self.folder.path} was started with {stored_params}, not with {params}"
            )


class AppendJob(StreamJob):
    """Applies row-level transformations and appends to Spark's exactly-once Parquet sink."""

    schema: str
    partition_by: Sequence[str] = ()

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.output = folder / "output"

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.format("parquet").option("path", self.output.path)
        return writer.partitionBy(*self.partition_by)

    def result(self) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.output.path)
            .select(*schema.names)
        )


class UpsertJob(StreamJob):
    """Upserts each trigger's rows into a table with one row per key.

    The reducers are associative and commutative, so the result does not depend on how the input is
    split or ordered, late rows are never dropped, and hot keys are pre-aggregated before the shuffle.
    """

    schema: str
    keys: Sequence[str]

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.table = MergeTable(
            folder / "table", self.schema, self.keys, self.reducers()
        )

    @abstractmethod
    def reducers(self) -> list[Column]:
        """Return the aggregate expressions that merge rows with the same key."""

    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate a trigger to one row per key; by default, input must match the table schema."""
        return self.table.reduce(df)

    def process(self, rows: DataFrame, epoch: int) -> None:
        self.table.write(self.summarise(rows), epoch)

    def result(self) -> DataFrame:
        return self.table.read()


class AggregateJob(StreamJob):
    """Runs a streaming aggregation in Spark's state store and upserts its updates into a table.

    Any Spark aggregate is supported, and the result includes windows that are still open.
    """

    stateful = True
    output_mode = "update"
    schema: str
    keys: Sequence[str]

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        schema = StructType.fromDDL(f"{self.schema}, updated_in bigint")
        value_columns = (name for name in schema.names if name not in self.keys)
        latest_values = [
            max_by(name, "updated_in").alias(name) for name in value_columns
        ]
        self.table = MergeTable(folder / "table", schema, self.keys, latest_values)

    def process(self, rows: DataFrame, epoch: int) -> None:
        write_with_state(self.table, rows.withColumn("updated_in", lit(epoch)), epoch)

    def result(self) -> DataFrame:
        return self.table.read().drop("updated_in")
