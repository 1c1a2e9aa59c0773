"""Sliding-window aggregations of words and lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, struct

from tidemill.functions.text import concat_ordered
from tidemill.operators.frames import sums
from tidemill.operators.messages import decode, deduplicate_messages
from tidemill.operators.ranking import top_n_per_group
from tidemill.operators.words import count_words
from tidemill.sources.recordings import recording
from tidemill.storage import scratch_folder
from tidemill.streaming.replay import replay
from tidemill.streaming.sliding import SlidingWindowJob


class SlidingWordCounts(SlidingWindowJob):
    """Counts occurrences of each word per sliding window."""

    keys = ("word",)
    pane_schema = "word string, total bigint"
    schema = f"window_start timestamp, {pane_schema}"

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "line")

    def prepare(self, df: DataFrame) -> DataFrame:
        return count_words(df, "batch_start")

    def reducers(self) -> list[Column]:
        return sums("total")


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count socket words over a 30-second window sliding every 5 seconds."""
    job = SlidingWordCounts(scratch_folder(spark, "sliding_word_counts"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class TrendingWords(SlidingWindowJob):
    """Ranks the most frequent non-empty words per topic and window."""

    places = 10
    keys = ("topic", "word")
    pane_schema = "topic string, word string, total bigint"
    schema = (
        "window_start timestamp, topic string, place int, word string, total bigint"
    )

    def prepare(self, df: DataFrame) -> DataFrame:
        counts = count_words(decode(deduplicate_messages(df)), "batch_start", "topic")
        return counts.filter(col("word") != "")

    def reducers(self) -> list[Column]:
        return sums("total")

    def finish(self, windows: DataFrame) -> DataFrame:
        return top_n_per_group(
            windows, ["window_start", "topic"], [desc("total"), "word"], self.places
        )


def sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per topic over a 30-second window sliding every 5 seconds."""
    job = TrendingWords(scratch_folder(spark, "sliding_top_words"))
    return replay(job, recording(spark, data_dir, "topic_messages"))


class SenderTranscripts(SlidingWindowJob):
    """Concatenates each sender's lines per window in arrival order, separated by commas.

    Lines are sorted once within their pane, so a window only needs to concatenate its panes. Each
    result is a single value, so a sender's text per window must stay under Spark's 2 GiB limit.
    """

    keys = ("sender",)
    pane_schema = "sender string, n bigint, joined string"
    schema = f"window_start timestamp, {pane_schema}"

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.filter(col("line").isNotNull()).fillna({"sender": ""})

    def prepare(self, df: DataFrame) -> DataFrame:
        pane_text = concat_ordered(col("line"), struct("received_at", "line_id"), ",")
        per_sender = df.groupBy("batch_start", "sender")
        return per_sender.agg(count("*").alias("n"), pane_text.alias("joined"))

    def reducers(self) -> list[Column]:
        window_text = concat_ordered(col("joined"), col("batch_start"), ",")
        return [*sums("n"), window_text.alias("joined")]


def window_line_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sender's socket lines over a 30-second window sliding every 5 seconds."""
    job = SenderTranscripts(scratch_folder(spark, "window_line_concat"))
    return replay(job, recording(spark, data_dir, "socket_lines"))
