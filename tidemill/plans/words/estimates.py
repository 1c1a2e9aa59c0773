"""Approximate word statistics whose state does not grow with the vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, hll_sketch_estimate, hll_union_agg, try_divide

from tidemill.operators.frames import create_small_df, sums
from tidemill.operators.messages import decode
from tidemill.operators.sketches import (
    COUNTER_SCHEMA,
    CountMinSketch,
    FrequentItemsSketch,
    distinct_sketch,
)
from tidemill.operators.words import explode_words
from tidemill.sinks.tables import SnapshotTable
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.job import StreamJob
from tidemill.streaming.replay import replay
from tidemill.streaming.sliding import SlidingWindowJob


class VocabularySize(SlidingWindowJob):
    """Estimates distinct words per window, which is the state size that exact counts would need."""

    pane_schema = "n_words bigint, sketch binary"
    schema = "window_start timestamp, n_words bigint, distinct_words bigint"

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "line")

    def prepare(self, df: DataFrame) -> DataFrame:
        per_pane = explode_words(df, "batch_start").groupBy("batch_start")
        return per_pane.agg(
            count("*").alias("n_words"), distinct_sketch("word").alias("sketch")
        )

    def reducers(self) -> list[Column]:
        return [*sums("n_words"), hll_union_agg("sketch").alias("sketch")]

    def finish(self, windows: DataFrame) -> DataFrame:
        return windows.withColumn("distinct_words", hll_sketch_estimate("sketch"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct socket word count over a 30-second window sliding every 5 seconds."""
    job = VocabularySize(scratch_folder(spark, "approx_distinct_words"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class FrequentWords(StreamJob):
    """Finds heavy hitters: words that make up at least ``share`` of an unbounded stream.

    The state is a Misra-Gries summary, into which each trigger merges its per-task summaries.
    Counts are overestimated by less than ``share / 4`` of all occurrences, so every word with a
    relative frequency of at least ``share`` is reported, and none below ``0.75 * share``.
    """

    def __init__(self, folder: Location, share: float = 0.001) -> None:
        super().__init__(folder)
        if not 2e-5 <= share <= 1:
            raise ValueError("share must lie between 0.00002 and 1")
        self.share = share
        self.sketch = FrequentItemsSketch(error=share / 4)
        empty_df = create_small_df(self.spark, [], "word string")
        schema = self.sketch.summaries(empty_df, "word").schema
        self.summary = SnapshotTable(folder / "summary", schema)

    def fixed_parameters(self) -> dict[str, object]:
        return {"share": self.share}

    def transform(self, lines: DataFrame) -> DataFrame:
        return explode_words(lines)

    def process(self, df: DataFrame, epoch: int) -> None:
        summaries = self.sketch.summaries(df, "word").unionByName(
            self.summary.read(before=epoch)
        )
        self.summary.write(self.sketch.merged(summaries), epoch)

    def result(self) -> DataFrame:
        """Return the frequent words, with ``estimate`` as an upper bound on each true count."""
        estimates = self.sketch.estimates(self.summary.read()).toDF(
            "word", "estimate", "n_words"
        )
        return estimates.filter(try_divide("estimate", "n_words") >= self.share)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the socket stream."""
    job = FrequentWords(scratch_folder(spark, "approx_frequent_words"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class WordCountSketch(StreamJob):
    """Maintains a fixed-size Count-Min sketch of message words that can be queried for any word.

    The result is the estimated count of each ``word`` in ``asked``, or the raw sketch counters if
    ``asked`` is None. The queried words do not affect how the sketch is built.
    """

    batch_seconds = 2

    def __init__(
        self,
        folder: Location,
        sketch: CountMinSketch | None = None,
        asked: DataFrame | None = None,
    ) -> None:
        super().__init__(folder)
        self.sketch = sketch or CountMinSketch()
        self.asked = asked
        self.counters = SnapshotTable(folder / "counters", COUNTER_SCHEMA)

    def fixed_parameters(self) -> dict[str, object]:
        return {"width": self.sketch.width, "depth": self.sketch.depth}

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(messages).select("line")

    def process(self, df: DataFrame, epoch: int) -> None:
        increments = self.sketch.increments(explode_words(df), "word")
        combined = increments.unionByName(self.counters.read(before=epoch))
        self.counters.write(
            combined.groupBy("hash_no", "cell").agg(*sums("total")), epoch
        )

    def result(self) -> DataFrame:
        counters = self.counters.read()
        if self.asked is None:
            return counters
        estimates = self.sketch.estimate(counters, self.asked, "word")
        return estimates.withColumn("n_words", self.sketch.occurrences(counters))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sketch of all topic words, then query it for each word in the initial counts."""
    folder = scratch_folder(spark, "approx_word_lookup")
    replay(WordCountSketch(folder), recording(spark, data_dir, "topic_messages"))
    query_words = recording(spark, data_dir, "initial_counts").table()
    return WordCountSketch(folder, asked=query_words).result()
