"""Run a single-batch SQL query across multiple batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, timestamp_seconds, unix_seconds

from tidemill.operators.frames import in_order, union_all
from tidemill.operators.joins import fits_broadcast
from tidemill.operators.words import explode_words

_SINGLE_BATCH_SQL = """
WITH words AS (SELECT word FROM {words}), lines AS (SELECT sender, line FROM {lines})
SELECT timestamp_seconds({second}) AS batch_start, * FROM (
%s
)
"""
_LATERAL_BATCH_SQL = """
SELECT current_batch.batch_start, answer.*
FROM {batches} AS current_batch
JOIN LATERAL (
  WITH words AS (
    SELECT word FROM {words} AS w WHERE w.batch_start = current_batch.batch_start
  ), lines AS (
    SELECT sender, line FROM {lines} AS l WHERE l.batch_start = current_batch.batch_start
  )
  SELECT * FROM (
%s
  )
) AS answer
"""
_BATCHES_PER_PART = 32


class BatchSqlQuery:
    """A query over the ``words(word)`` and ``lines(sender, line)`` tables of one batch.

    When possible, the query runs as a lateral subquery (``grouped`` is true). Spark decorrelates it
    into one plan grouped by batch, so a whole backlog is processed in a single query. Spark cannot
    do that for outer joins, rollups or subquery expressions, so those queries run once per batch.
    The execution strategy depends only on the SQL text.
    """

    def __init__(self, spark: SparkSession, text: str) -> None:
        self._text = text.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        dummy_df = spark.range(2).selectExpr(
            "timestamp_seconds(id) AS batch_start",
            "string(id) AS sender",
            "string(id) AS line",
        )
        single_batch_df = self._for_one_batch(dummy_df, 0)
        self.schema = single_batch_df.schema
        self.grouped = (
            single_batch_df._jdf.queryExecution().analyzed().subqueriesAll().isEmpty()
        )
        if self.grouped:
            try:
                self._for_each_batch(
                    dummy_df, dummy_df
                )._jdf.queryExecution().executedPlan()
            except (PySparkException, Py4JJavaError):
                self.grouped = False

    def answers(
        self, lines_df: DataFrame, batches_df: DataFrame, at_most: int
    ) -> Iterator[DataFrame]:
        """Yield DataFrames that together hold the query results for every ``batch_start``.

        ``at_most`` is an upper bound on the batch count, used to decide whether to broadcast.
        """
        if self.grouped:
            batches_df = (
                broadcast(batches_df) if fits_broadcast(at_most) else batches_df
            )
            yield self._for_each_batch(lines_df, batches_df).toDF(*self.schema.names)
            return
        batch_starts_df = batches_df.select(unix_seconds("batch_start").alias("second"))
        for chunk in batched(in_order(batch_starts_df, "second"), _BATCHES_PER_PART):
            yield union_all(self._for_one_batch(lines_df, row.second) for row in chunk)

    def _for_one_batch(self, lines_df: DataFrame, start_seconds: int) -> DataFrame:
        batch_df = lines_df.filter(
            col("batch_start") == timestamp_seconds(lit(start_seconds))
        )
        return lines_df.sparkSession.sql(
            _SINGLE_BATCH_SQL % self._text,
            second=start_seconds,
            words=explode_words(batch_df),
            lines=batch_df,
        )

    def _for_each_batch(self, lines_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        return lines_df.sparkSession.sql(
            _LATERAL_BATCH_SQL % self._text,
            batches=batches_df.select("batch_start"),
            words=explode_words(lines_df, "batch_start"),
            lines=lines_df.select("batch_start", "sender", "line"),
        )
