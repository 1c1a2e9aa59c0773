"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, row_number, spark_partition_id


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every input task before the shuffle, so a skewed group is already
    reduced when it reaches its final task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def top_n_distinct_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Like `top_n_per_group`, but deduplicated. Rows that tie on ``order_by`` must be identical.

    Each input task first selects its local top N, so only those candidates need deduplicating.
    """
    rank = dense_rank().over(Window.partitionBy(*group_cols, "task").orderBy(*order_by))
    ranked_df = df.withColumn("task", spark_partition_id()).withColumn("place", rank)
    candidates = ranked_df.filter(col("place") <= limit).drop("task", "place")
    return top_n_per_group(candidates.distinct(), group_cols, order_by, limit)


def top_n_per_batch(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each batch's top rows, with a rank (``place``) and a truncation flag (``more``)."""
    ranked_df = top_n_per_group(df, ["batch_start"], order_by, limit + 1)
    has_more = F.max("place").over(Window.partitionBy("batch_start")) > limit
    return ranked_df.withColumn("more", has_more).filter(col("place") <= limit)
