"""Sliding window aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from tidemill.functions.times import add_seconds, floor_time
from tidemill.session import get_shuffle_partitions

_WINDOW_LENGTHS_PER_BLOCK = 4
_WINDOW_LENGTHS_PER_LONG_BLOCK = 32
# A task holds all its windows in memory, at a few hundred bytes each if their panes are small.
_WINDOWS_PER_TASK = 1 << 19


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of ``length`` seconds, starting every ``slide`` seconds from the epoch."""

    length: int = 30
    slide: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    def combine(
        self,
        panes: DataFrame,
        time_col: str,
        keys: Sequence[str],
        reducers: Sequence[Column],
        window_filter: Column | None = None,
        small_panes: bool = False,
        num_panes: int = 0,
    ) -> DataFrame:
        """Combine panes (per-slide aggregates) into per-key windows that match ``window_filter``.

        Panes are partitioned by key and time block, and exploded into windows after the shuffle.
        Most are therefore shuffled once rather than once per window, and hot keys are still split.

        A pane whose windows start in two blocks is replicated to both. ``small_panes`` uses longer
        blocks to make this rare, and scales the partition count with ``num_panes``. Panes that grow
        with their input need short blocks to keep tasks small.
        """
        last_start = floor_time(time_col, self.slide)
        window_start = col("window_start")
        first_start = add_seconds(last_start, self.slide - self.length)
        block_seconds = _WINDOW_LENGTHS_PER_BLOCK * self.length
        num_partitions = get_shuffle_partitions(panes.sparkSession)
        if small_panes:
            block_seconds = _WINDOW_LENGTHS_PER_LONG_BLOCK * self.length
            num_partitions = max(
                num_partitions,
                math.ceil(num_panes * self.length / self.slide / _WINDOWS_PER_TASK),
            )
        blocks = array_distinct(
            array(*(floor_time(t, block_seconds) for t in (first_start, last_start)))
        )
        start_offset = explode(lit(list(range(0, -self.length, -self.slide))))
        windowed_df = (
            panes.withColumn(time_col, last_start)
            .withColumn("block", explode(blocks))
            .repartition(num_partitions, "block", *keys)
            .withColumn("back", start_offset)
            .withColumn("window_start", add_seconds(time_col, col("back")))
            .filter(floor_time(window_start, block_seconds) == col("block"))
        )
        windowed_df = (
            windowed_df if window_filter is None else windowed_df.filter(window_filter)
        )
        return (
            windowed_df.groupBy("window_start", *keys, "block")
            .agg(*reducers)
            .drop("block")
        )

    def reduce(
        self,
        df: DataFrame,
        time_col: str,
        keys: Sequence[str],
        reducers: Sequence[Column],
    ) -> DataFrame:
        """Apply associative aggregates per window and key, pre-aggregating each slide first."""
        panes = df.groupBy(floor_time(time_col, self.slide).alias(time_col), *keys).agg(
            *reducers
        )
        return self.combine(panes, time_col, keys, reducers)

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
    ) -> DataFrame:
        """Apply arbitrary aggregates per arrival-time window and key. Supports streaming input."""
        window = F.window(
            "received_at", f"{self.length} seconds", f"{self.slide} seconds"
        )
        agg_df = df.groupBy(window, *keys).agg(*aggregates)
        return agg_df.select(
            col("window.start").alias("window_start"), *agg_df.columns[1:]
        )
