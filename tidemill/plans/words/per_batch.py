"""Stateless per-batch processing of words and lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit

from tidemill.functions.times import floor_time
from tidemill.operators.batch_sql import BatchSqlQuery
from tidemill.operators.frames import union_all
from tidemill.operators.messages import decode, subscribe
from tidemill.operators.words import count_words, explode_words
from tidemill.sinks.display import Display, FileDisplay
from tidemill.sinks.tables import EpochTable, RowSink
from tidemill.sinks.text_files import BatchTextFiles
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import (
    BatchedJob,
    Batches,
    PerBatchJob,
    create_batch_starts_df,
)
from tidemill.streaming.job import AppendJob, StreamJob
from tidemill.streaming.replay import replay

WORD_COUNT_SQL = "SELECT word, count(*) AS total FROM words GROUP BY word"
WORD_REPORT_SQL = """
WITH counts AS (
  SELECT word, count_if(is_word) AS total, count_if(NOT is_word) AS alone
  FROM (SELECT word, true AS is_word FROM words UNION ALL SELECT line, false FROM lines)
  GROUP BY word HAVING total > 0
)
SELECT 'word' AS level, word, total, total / sum(total) OVER () AS share, alone FROM counts
UNION ALL
SELECT 'batch', '', ifnull(sum(total), 0), sign(sum(total)), ifnull(sum(alone), 0) FROM counts
"""
WORD_ROW_SCHEMA = "name string, value string"


class SqlPerBatch(BatchedJob):
    """Runs a SQL query on each batch of lines, then stores and displays the results.

    The query can read the tables ``words(word)`` and ``lines(sender, line)``; the default query
    counts words. An empty batch produces no results, and only its header is displayed.
    """

    shown_rows = 20

    def __init__(
        self,
        folder: Location,
        statement: str = WORD_COUNT_SQL,
        display: Display | None = None,
    ) -> None:
        super().__init__(folder)
        self.statement = BatchSqlQuery(self.spark, statement)
        self.answers = EpochTable(folder / "answers", self.statement.schema)
        self.display = display or FileDisplay(folder / "shown")

    def fixed_parameters(self) -> dict[str, object]:
        return {
            **super().fixed_parameters(),
            "columns": self.answers.schema.simpleString(),
        }

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "sender", "line")

    def offered(self, batches: Batches) -> tuple[DataFrame, DataFrame]:
        """Return the query's input lines and the start times of the batches to evaluate."""
        return batches.rows, batches.rows.select("batch_start").distinct()

    def handle(self, batches: Batches) -> None:
        epoch = batches.epoch
        result_parts = self.statement.answers(
            *self.offered(batches), at_most=len(batches.starts)
        )
        self.answers.write_parts(result_parts, epoch)
        results = self.answers.at(epoch)
        self.display.show_table(
            results, epoch, self.shown_rows, headings=batches.every_start()
        )

    def idle(self, batch_starts: range) -> None:
        self.display.show_idle(create_batch_starts_df(self.spark, batch_starts))

    def result(self) -> DataFrame:
        return self.answers.read()


def sql_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each one-second batch of socket lines using SQL."""
    job = SqlPerBatch(scratch_folder(spark, "sql_word_count"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class SqlReport(SqlPerBatch):
    """Runs a SQL query on the non-null lines of every batch, including empty batches."""

    def offered(self, batches: Batches) -> tuple[DataFrame, DataFrame]:
        return batches.rows.filter(isnotnull("line")), batches.every_start()


def batch_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each word's count, share and single-word line count per second, plus batch totals."""
    job = SqlReport(scratch_folder(spark, "batch_sql_report"), WORD_REPORT_SQL)
    return replay(job, recording(spark, data_dir, "socket_lines"))


class LineCounts(PerBatchJob):
    """Counts occurrences of each distinct line per batch, which reveals resent duplicates."""

    schema = "batch_start timestamp, line string, total bigint"

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.filter(col("line").isNotNull()).select("received_at", "line")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_start", "line").agg(count("*").alias("total"))


def line_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each distinct socket line per one-second batch."""
    job = LineCounts(scratch_folder(spark, "line_value_counts"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class TopicWordCounts(PerBatchJob):
    """Counts words per batch across the messages of all subscribed topics."""

    batch_seconds = 2
    schema = "batch_start timestamp, word string, total bigint"

    def __init__(
        self,
        folder: Location,
        topics: Sequence[str] | None = None,
        display: Display | None = None,
    ) -> None:
        super().__init__(folder, display)
        self.topics = topics

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(subscribe(messages, self.topics)).select("received_at", "line")

    def prepare(self, df: DataFrame) -> DataFrame:
        return count_words(df, "batch_start")


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the ``chat`` and ``notes`` topics per two-second batch."""
    job = TopicWordCounts(scratch_folder(spark, "topic_word_count"), ["chat", "notes"])
    return replay(job, recording(spark, data_dir, "topic_messages"))


class WordCountFiles(BatchedJob):
    """Writes word counts as ``word<TAB>count`` lines, with one directory per batch.

    The output is not quoted or escaped, so words containing a line break are dropped.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.files = BatchTextFiles(folder / "counts")

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "line")

    def prepare(self, df: DataFrame) -> DataFrame:
        word = col("word")
        counts = count_words(df, "batch_start").filter(
            ~word.contains("\r") & ~word.contains("\n")
        )
        return counts.select(
            "batch_start", concat_ws("\t", word, "total").alias("line")
        )

    def handle(self, batches: Batches) -> None:
        self.files.write(batches.rows, len(batches.starts))

    def result(self) -> DataFrame:
        return self.files.read()


def word_count_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-second word counts to text files and read the lines back."""
    job = WordCountFiles(scratch_folder(spark, "word_count_text_files"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class WordRows(StreamJob):
    """Appends a ``(word, '1')`` row to a table for each word, for aggregation in the database.

    The target is usually a `JdbcTable`; it defaults to a table in the job's directory.
    """

    def __init__(self, folder: Location, target: RowSink | None = None) -> None:
        super().__init__(folder)
        self.target = target or EpochTable(folder / "rows", WORD_ROW_SCHEMA)

    def transform(self, lines: DataFrame) -> DataFrame:
        return explode_words(lines).select(
            col("word").alias("name"), lit("1").alias("value")
        )

    def process(self, df: DataFrame, epoch: int) -> None:
        if not df.isEmpty():
            self.target.write(df, epoch)

    def result(self) -> DataFrame:
        return self.target.read()


def word_rows_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per word occurrence in the socket stream and read the table back."""
    job = WordRows(scratch_folder(spark, "word_rows_to_database"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class LineUnion(AppendJob):
    """Unions socket lines and topic messages into one stream of lines, keeping duplicates."""

    schema = "batch_start timestamp, origin string, line string"

    def transform(self, lines: DataFrame, messages: DataFrame) -> DataFrame:
        batch_start = floor_time("received_at", self.batch_seconds).alias("batch_start")
        combined = union_all(
            stream.select(batch_start, lit(origin).alias("origin"), "line")
            for origin, stream in (("socket", lines), ("topic", decode(messages)))
        )
        return combined.filter(col("line").isNotNull())


def line_stream_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the socket lines with the decoded text of all topic messages."""
    return replay(
        LineUnion(scratch_folder(spark, "line_stream_union")),
        recording(spark, data_dir, "socket_lines"),
        recording(spark, data_dir, "topic_messages"),
    )
