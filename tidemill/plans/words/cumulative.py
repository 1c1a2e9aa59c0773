"""Cumulative word counts maintained across batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemill.functions.text import text_lines, words
from tidemill.operators.frames import cached, create_small_df, sums, union_all
from tidemill.operators.messages import decode, deduplicate_messages
from tidemill.operators.running import explode_running_counts
from tidemill.operators.spells import (
    exceeds_gap,
    merge_sessions,
    build_partial_sessions,
)
from tidemill.operators.words import count_words, explode_words
from tidemill.sinks.display import Display, FileDisplay, format_line
from tidemill.sinks.tables import EpochTable, MergeTable, SnapshotTable, write_snapshot
from tidemill.sources.layouts import WORD_TOTAL_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.job import AggregateJob, StreamJob
from tidemill.streaming.replay import replay
from tidemill.streaming.totals import RunningCountJob

# Default initial state for a running word count.
DEFAULT_INITIAL_COUNTS = (("hello", 1), ("world", 1))


class RunningWordCount(RunningCountJob):
    """Emits the updated running count for each occurrence of a word.

    Occurrences are pre-aggregated per batch and then exploded into running totals, so frequent
    words do not skew the shuffle. The initial ``(word, total)`` rows are loaded only on the first
    run and produce no output themselves.
    """

    key = "word"

    def __init__(
        self,
        folder: Location,
        initial: DataFrame | None = None,
        display: Display | None = None,
    ) -> None:
        if initial is None:
            initial = create_small_df(
                folder.spark, DEFAULT_INITIAL_COUNTS, WORD_TOTAL_SCHEMA
            )
        super().__init__(folder, initial)
        self.updates = EpochTable(
            folder / "updates", f"batch_start timestamp, {WORD_TOTAL_SCHEMA}"
        )
        self.display = display or FileDisplay(folder / "shown")

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select("received_at", "line")

    def occurrences(self, df: DataFrame) -> DataFrame:
        return explode_words(df, "batch_start")

    def use(self, totals: Batches) -> None:
        df, epoch = totals.rows, totals.epoch
        self.together(
            lambda: self.updates.write(explode_running_counts(df, "word"), epoch),
            lambda: self.display.show(
                df, epoch, format_line("word", "total"), ["word"]
            ),
        )

    def result(self) -> DataFrame:
        return self.updates.read()


def stateful_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count for each word occurrence in the socket stream."""
    job = RunningWordCount(scratch_folder(spark, "stateful_word_count"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class CheckpointedWordTotals(StreamJob):
    """Keeps cumulative word counts in Spark's state store, where they can be queried at any time.

    The initial counts are read as a second stream. The checkpoint tracks the processed files of
    both streams, so a restart does not reload the initial counts.
    """

    stateful = True
    output_mode = "update"

    def __init__(self, folder: Location, initial: DataFrame | None = None) -> None:
        super().__init__(folder)
        self.initial = EpochTable(folder / "initial", WORD_TOTAL_SCHEMA)
        self.initial.create(self.initial.read() if initial is None else initial)

    def transform(self, lines: DataFrame) -> DataFrame:
        occurrences = explode_words(lines).withColumn("occurs", lit(True))
        combined = occurrences.unionByName(
            self.initial.stream(), allowMissingColumns=True
        )
        return combined.groupBy("word").agg(count("occurs"), F.sum("total"))

    def result(self) -> DataFrame:
        if not any(name.isdigit() for name in (self.checkpoint / "commits").names()):
            return self.initial.read().selectExpr("word", "0L AS seen", "total")
        state = self.spark.read.format("statestore").load(self.checkpoint.path)
        stream_count = col("value.count")
        total = stream_count + coalesce("value.sum", lit(0))
        return state.select(
            "key.word", stream_count.alias("seen"), total.alias("total")
        )


def word_totals_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add socket word counts to the initial counts, restarting the job halfway through."""
    initial = recording(spark, data_dir, "initial_counts").table()
    job = CheckpointedWordTotals(scratch_folder(spark, "word_totals_restart"), initial)
    return replay(job, recording(spark, data_dir, "socket_lines"), restarts=1)


class WordTotalsTable(BatchedJob):
    """Upserts the word counts of each message batch into a totals table."""

    batch_seconds = 2

    def __init__(self, folder: Location, initial: DataFrame | None = None) -> None:
        super().__init__(folder)
        self.table = MergeTable(
            folder / "table",
            f"{WORD_TOTAL_SCHEMA}, batches bigint, last_batch timestamp, was_initial boolean",
            keys=["word"],
            reducers=[
                *sums("total", "batches"),
                F.max("last_batch").alias("last_batch"),
                bool_or("was_initial").alias("was_initial"),
            ],
        )
        if initial is not None:
            self.table.create(
                self._entries(initial, batch_start=lit(None).cast("timestamp"))
            )

    def prepare(self, df: DataFrame) -> DataFrame:
        return count_words(decode(deduplicate_messages(df)), "batch_start")

    def handle(self, batches: Batches) -> None:
        updates = self._entries(batches.rows, col("batch_start"))
        self.table.write(self.table.reduce(updates), batches.epoch)

    def result(self) -> DataFrame:
        upsert_status = (
            when(~col("was_initial"), "inserted")
            .when(col("batches") > 0, "updated")
            .otherwise("untouched")
        )
        return self.table.read().withColumn("origin", upsert_status).drop("was_initial")

    @staticmethod
    def _entries(counts: DataFrame, batch_start: Column) -> DataFrame:
        """Add the table's metadata columns; a null ``batch_start`` marks an initial count."""
        return counts.withColumns(
            {
                "batches": batch_start.isNotNull().cast("bigint"),
                "last_batch": batch_start,
                "was_initial": batch_start.isNull(),
            }
        )


def word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert word counts from all topics into the initial counts and report each row's status."""
    initial = recording(spark, data_dir, "initial_counts").table()
    job = WordTotalsTable(scratch_folder(spark, "word_totals_upsert"), initial)
    return replay(job, recording(spark, data_dir, "topic_messages"))


class ExpiringWordCounts(StreamJob):
    """Counts words with bounded state, evicting each word after an idle timeout.

    When a word expires, its final count is appended to ``expired`` and it is removed from ``live``,
    which therefore holds only recent words. The timeout uses event time, not processing time.
    """

    needs_time_order = True
    _SPELL = "word string, first_seen timestamp, last_seen timestamp, total bigint, expired boolean"

    def __init__(self, folder: Location, idle_seconds: int = 60) -> None:
        super().__init__(folder)
        self.idle_seconds = idle_seconds
        self.live = SnapshotTable(folder / "live", self._SPELL)
        self.expired = EpochTable(folder / "expired", self._SPELL)

    def transform(self, lines: DataFrame) -> DataFrame:
        # Emit a null word for lines without words so that they still advance event time.
        return lines.select(
            "received_at", explode_outer(words(col("line"))).alias("word")
        )

    def process(self, df: DataFrame, epoch: int) -> None:
        previous = self.live.read(before=epoch).drop("expired")
        partials = build_partial_sessions(df, "word", self.idle_seconds).unionByName(
            previous
        )
        with cached(merge_sessions(partials, "word", self.idle_seconds)) as sessions:
            (max_micros,) = sessions.agg(unix_micros(F.max("last_seen"))).first()
            max_event_time = timestamp_micros(lit(max_micros).cast("bigint"))
            is_expired = exceeds_gap("last_seen", max_event_time, self.idle_seconds)
            flagged = sessions.filter(col("word").isNotNull()).withColumn(
                "expired", is_expired
            )
            self.together(
                lambda: self.expired.write(flagged.filter("expired"), epoch),
                lambda: self.live.write(flagged.filter("NOT expired"), epoch),
            )

    def result(self) -> DataFrame:
        return self.expired.read().unionByName(self.live.read())


def word_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each socket word per session, using a one-minute inactivity gap."""
    job = ExpiringWordCounts(scratch_folder(spark, "word_state_expiry"))
    return replay(job, recording(spark, data_dir, "socket_lines"))


class WordTotalsBySource(AggregateJob):
    """Keeps cumulative word counts across sockets, topics and queues, broken down by source."""

    schema = "word string, from_socket bigint, from_topics bigint, from_deliveries bigint, total bigint"
    keys = ("word",)

    def transform(
        self, lines: DataFrame, messages: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        sources = {
            "from_socket": lines,
            "from_topics": decode(messages),
            "from_deliveries": decode(deliveries),
        }
        combined = union_all(
            stream.select("line", lit(name).alias("source"))
            for name, stream in sources.items()
        )
        source_counts = (
            count_if(col("source") == name).alias(name) for name in sources
        )
        occurrences = explode_words(combined, "source")
        return occurrences.groupBy("word").agg(
            *source_counts, count("*").alias("total")
        )


def multi_source_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across socket lines, topic messages and broker deliveries."""
    return replay(
        WordTotalsBySource(scratch_folder(spark, "multi_source_word_count")),
        recording(spark, data_dir, "socket_lines"),
        recording(spark, data_dir, "topic_messages"),
        recording(spark, data_dir, "broker_deliveries"),
    )


def backfill_word_totals(documents: DataFrame, folder: Location) -> DataFrame:
    """Count words in stored documents and save the totals as initial counts for the jobs above."""
    lines = documents.select(explode(text_lines(col("text"))).alias("line"))
    return write_snapshot(count_words(lines), folder / "totals")


def document_word_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts from the document archive as if its lines had been streamed."""
    documents = recording(spark, data_dir, "documents").table()
    return backfill_word_totals(
        documents, scratch_folder(spark, "document_word_backfill")
    )
