"""Tokenisation and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode

from tidemill.functions.text import words


def explode_words(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``line`` into one row per ``word`` occurrence, retaining ``keep_cols``."""
    return lines.select(*keep_cols, explode(words(col("line"))).alias("word"))


def count_words(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each ``word`` per group as ``total``."""
    return (
        explode_words(lines, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("total"))
    )
