"""Sketches for approximate aggregation, whose size is independent of input cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

# 2^14 registers give a relative standard error of 0.8% in at most 16 KiB.
_DISTINCT_PRECISION = 14
# Quantile sketches of this size have a rank error below 0.1% and take about 100 KiB.
_QUANTILE_PRECISION = 4096
_MERGE_TASKS = 1024

COUNTER_SCHEMA = "hash_no int, cell int, total bigint"


def distinct_sketch(value_col: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch that can be merged with ``hll_union_agg``."""
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(value_col), _DISTINCT_PRECISION)


def quantile_sketches(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Aggregate each of the given double columns into one KLL sketch per group.

    Partial sketches are merged in two stages, so that with only a few groups no reducer has to
    merge a sketch from every input task.
    """

    def build_aggregates(agg_func) -> list[Column]:
        return [agg_func(name, _QUANTILE_PRECISION).alias(name) for name in columns]

    bucket = spark_partition_id() % _MERGE_TASKS
    partial_sketches = df.groupBy(group_col, bucket).agg(
        *build_aggregates(kll_sketch_agg_double)
    )
    return partial_sketches.groupBy(group_col).agg(
        *build_aggregates(kll_merge_agg_double)
    )


@dataclass(frozen=True)
class FrequentItemsSketch:
    """Spark's mergeable Misra-Gries sketch, stored as rows of ``summary`` and item count ``n``.

    It never underestimates a count, and overestimates by at most ``error`` times ``n``.
    """

    error: float

    @property
    def counters(self) -> int:
        return math.ceil(3.5 / self.error)

    def summaries(self, df: DataFrame, item_col: str) -> DataFrame:
        """Build a fixed-size sketch per task and merge them into a bounded number of sketches."""
        summary = expr(f"approx_top_k_accumulate({item_col}, {self.counters})").alias(
            "summary"
        )
        buckets = df.groupBy(spark_partition_id() % _MERGE_TASKS)
        return buckets.agg(summary, count("*").alias("n")).select("summary", "n")

    def merged(self, summaries: DataFrame) -> DataFrame:
        summary = expr(f"approx_top_k_combine(summary, {self.counters})").alias(
            "summary"
        )
        # Without a grouping key, empty partitions would emit an empty sketch, which fails to encode.
        single_group = summaries.groupBy(lit(True))
        return single_group.agg(summary, F.sum("n").alias("n")).select("summary", "n")

    def estimates(self, merged_df: DataFrame) -> DataFrame:
        """Return ``(item, count, n)`` for the items whose frequency exceeds the sketch's error."""
        items = expr(f"approx_top_k_estimate(summary, {self.counters})")
        return merged_df.select(inline(items), "n")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch stored as a `COUNTER_SCHEMA` table and merged by summing its counters.

    It never underestimates a count. The probability of overestimating by more than ``error`` times
    the total count is at most ``risk``. Unlike Spark's built-in sketch, the table can be merged
    and queried with ordinary distributed joins.
    """

    error: float = 0.0001
    risk: float = 0.001

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        return math.ceil(math.log(1 / self.risk))

    def increments(self, occurrences: DataFrame, key: str) -> DataFrame:
        """Emit `COUNTER_SCHEMA` increments, which each task can sum to at most one row per cell."""
        return occurrences.select(self._cells(key), lit(1).alias("total"))

    def estimate(
        self, counters: DataFrame, query_keys: DataFrame, key: str
    ) -> DataFrame:
        """Return ``(key, estimate)`` for every key in ``query_keys``."""
        cells = query_keys.select(key, self._cells(key)).join(
            counters, ["hash_no", "cell"], "left"
        )
        return cells.groupBy(key).agg(
            F.min(coalesce("total", lit(0))).alias("estimate")
        )

    def occurrences(self, counters: DataFrame) -> Column:
        """Return the exact total count, which is the sum of any one hash function's counters."""
        first_hash_counters = counters.filter(col("hash_no") == 0)
        return first_hash_counters.agg(coalesce(F.sum("total"), lit(0))).scalar()

    def _cells(self, key: str) -> Column:
        hashes = (xxhash64(lit(seed), key) for seed in range(self.depth))
        cells = (pmod(hashed, lit(self.width)).cast("int") for hashed in hashes)
        return posexplode(array(*cells)).alias("hash_no", "cell")
