"""Running aggregates across batches.

All inputs are pre-aggregated to at most one row per key and batch. The size of a window partition
therefore depends on the time range that a trigger covers, and is unaffected by key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from tidemill.functions.times import floor_time
from tidemill.session import get_shuffle_partitions

_STEPS_PER_CHUNK = 8192
_BATCHES_PER_BUCKET = 1 << 16


def add_running_totals(
    counts: DataFrame, prior_totals: DataFrame, key: str
) -> DataFrame:
    """Add a running ``total`` to ``(batch_start, key, n)`` rows, starting from ``prior_totals``."""
    deltas = counts.unionByName(
        prior_totals.withColumnRenamed("total", "n"), allowMissingColumns=True
    )
    total = F.sum("n").over(
        Window.partitionBy(key).orderBy(asc_nulls_first("batch_start"))
    )
    return deltas.withColumn("total", total).filter(col("batch_start").isNotNull())


def explode_running_counts(totals: DataFrame, key: str) -> DataFrame:
    """Explode each row into ``n`` rows, one per count from ``total - n + 1`` to ``total``.

    Long ranges are split into chunks and repartitioned first, so no single task has to generate
    all rows of a hot key.
    """
    total, start = col("total"), col("first")
    chunk_starts = sequence(
        total - col("n") + 1, total, lit(_STEPS_PER_CHUNK).cast("bigint")
    )
    chunk = sequence(start, start + least(total - start, lit(_STEPS_PER_CHUNK - 1)))
    return (
        totals.withColumn("first", explode(chunk_starts))
        .repartition(get_shuffle_partitions(totals.sparkSession), key, "first")
        .select("batch_start", key, explode(chunk).alias("total"))
    )


def compute_running_max(
    df: DataFrame, values_df: DataFrame, batch_starts: range
) -> DataFrame:
    """For each batch in ``df``, compute the maximum ``value`` up to and including that batch.

    ``values_df`` holds ``(batch_start, value)``, and ``batch_starts`` is the range of epoch seconds
    covering the batches. Each task sorts a bounded bucket of batches. Multiple buckets are scanned
    in parallel, and each is joined with the maximum of the preceding buckets.
    """
    requested_df = df.select("batch_start").distinct().withColumn("asked", lit(True))
    timeline = requested_df.unionByName(
        values_df.select("batch_start", "value"), allowMissingColumns=True
    )
    running_max = F.max("value").over(
        Window.partitionBy("stretch").orderBy("batch_start")
    )
    if len(batch_starts) <= _BATCHES_PER_BUCKET:
        # Values after the last batch go into a separate bucket that contains no requested batches.
        timeline = timeline.withColumn(
            "stretch", unix_seconds("batch_start") >= batch_starts.stop
        )
    else:
        bucket = floor_time("batch_start", _BATCHES_PER_BUCKET * batch_starts.step)
        timeline = timeline.withColumn("stretch", bucket)
        preceding = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        bucket_max_df = timeline.groupBy("stretch").agg(F.max("value").alias("value"))
        prior_max_df = bucket_max_df.select(
            "stretch", F.max("value").over(preceding).alias("carried")
        )
        timeline = timeline.join(prior_max_df, "stretch")
        running_max = greatest("carried", running_max)
    return (
        timeline.withColumn("value", running_max)
        .filter("asked")
        .select("batch_start", "value")
    )


def join_versions_as_of(
    df: DataFrame, versions: DataFrame, batch_starts: range
) -> DataFrame:
    """Match the batches in ``df`` to model versions with an as-of join on ``batch_start``.

    Returns one row per batch. Its ``version`` is a struct of the latest row of ``versions`` at or
    before that batch, or null if there is none yet.
    """
    version_struct = struct("batch_start", *versions.drop("batch_start").columns)
    latest_df = compute_running_max(
        df, versions.withColumn("value", version_struct), batch_starts
    )
    return latest_df.withColumnRenamed("value", "version")
