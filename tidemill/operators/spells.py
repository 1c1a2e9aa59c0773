"""Sessionisation: groups each key's activity into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tidemill.functions.times import add_seconds, floor_time


def exceeds_gap(start: Column | str, end: Column, gap_seconds: int) -> Column:
    """Return whether ``end`` is strictly more than ``gap_seconds`` after ``start``."""
    return end > add_seconds(start, gap_seconds)


def build_partial_sessions(df: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Pre-aggregate rows to ``(key, first_seen, last_seen, total)`` per ``gap_seconds`` bucket.

    Rows of a key in the same time bucket always belong to the same session, so no boundary is
    lost, and even a hot key is reduced to one row per bucket.
    """
    return (
        df.groupBy(key, floor_time("received_at", gap_seconds).alias("interval"))
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            count("*").alias("total"),
        )
        .drop("interval")
    )


def with_previous_seen_time(partial_sessions: DataFrame, key: str) -> DataFrame:
    """Add ``seen_before``, the time the key was last seen before each partial session."""
    preceding = _ordered_key_window(key).rowsBetween(Window.unboundedPreceding, -1)
    return partial_sessions.withColumn(
        "seen_before", F.max("last_seen").over(preceding)
    )


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Merge partial and previously computed sessions that are at most ``gap_seconds`` apart."""
    gap_count = count_if(exceeds_gap("seen_before", col("first_seen"), gap_seconds))
    return (
        with_previous_seen_time(partial_sessions, key)
        .withColumn("spell", gap_count.over(_ordered_key_window(key)))
        .groupBy(key, "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("total").alias("total"),
        )
        .drop("spell")
    )


def _ordered_key_window(key: str):
    return Window.partitionBy(key).orderBy("first_seen")
