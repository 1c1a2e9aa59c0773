"""Applies a user-defined function to the records of each key, with Spark-managed state."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

# Pickle this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Takes a chunk of one key's records and its state (``None`` for a new key). Returns output rows
#: with columns in schema order, and the new state, or ``None`` to clear the key's state.
StateFunction = Callable[
    [pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple | None]
]
#: Per-record form of `StateFunction`: takes a named tuple and emits one output row or ``None``.
RecordFunction = Callable[[Any, tuple | None], tuple[tuple | None, tuple | None]]


def wrap_record_function(record_func: RecordFunction) -> StateFunction:
    """Wrap logic that cannot be vectorized as a `StateFunction`, at the cost of a Python loop."""

    def process_records(
        records: pd.DataFrame, state: tuple | None
    ) -> tuple[pd.DataFrame, tuple | None]:
        outputs = []
        for record in records.itertuples(index=False):
            output, state = record_func(record, state)
            if output is not None:
                outputs.append(output)
        return pd.DataFrame(outputs), state

    return process_records


@dataclass(frozen=True)
class KeyedState:
    """A `StateFunction` and the configuration Spark needs to run it.

    An arbitrary function cannot be parallelized within a key, so one task processes all of a key's
    records in bounded chunks. If a key may be hot, pass per-batch aggregates instead of raw records.
    """

    key: str
    function: StateFunction
    state_schema: str
    output_schema: str
    #: Sort each key's records within a trigger by this column; they must then fit in memory.
    order_by: str | None = None
    #: State TTL: expire a key after this many seconds of processing time without a record.
    idle_seconds: float | None = None

    def apply(
        self, stream: DataFrame, initial_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply the function to a stream. Only the first trigger loads state from ``initial_df``."""
        fields = StructType.fromDDL(self.state_schema).names
        initial_state = (
            None
            if initial_df is None
            else initial_df.select(self.key, *fields).groupBy(self.key)
        )
        processor = _KeyedStateProcessor(
            self, fields, StructType.fromDDL(self.output_schema).names
        )
        time_mode = "ProcessingTime" if self.idle_seconds else "None"
        return stream.groupBy(self.key).transformWithStateInPandas(
            processor, self.output_schema, "Append", time_mode, initial_state
        )


class _KeyedStateProcessor(StatefulProcessor):
    def __init__(
        self, keyed_state: KeyedState, fields: list[str], columns: list[str]
    ) -> None:
        self._mapping = keyed_state
        self._fields = fields
        self._columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        ttl_seconds = self._mapping.idle_seconds
        ttl_ms = math.ceil(ttl_seconds * 1000) if ttl_seconds else None
        self._stored = handle.getValueState("state", self._mapping.state_schema, ttl_ms)

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues
    ) -> None:
        self._stored.update(
            next(initialState[self._fields].itertuples(index=False, name=None))
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        if self._mapping.order_by:
            rows = iter(
                [pd.concat(rows).sort_values(self._mapping.order_by, ignore_index=True)]
            )
        state = self._stored.get()
        for chunk in rows:
            output_pdf, state = self._mapping.function(chunk, state)
            if len(output_pdf):
                yield output_pdf.set_axis(self._columns, axis="columns")
        if state is None:
            self._stored.clear()
        else:
            self._stored.update(tuple(state))
