"""Incremental ingestion of log files from a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tidemill.operators.frames import sums
from tidemill.operators.logs import (
    DOCUMENT_SCHEMA,
    DOCUMENT_FIELDS,
    NO_MATCH,
    NO_SOURCE,
    parse_log_lines,
)
from tidemill.sinks.tables import EpochTable
from tidemill.sources.lines import stream_directory_lines
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.indexing import IndexJob
from tidemill.streaming.job import StreamJob, UpsertJob
from tidemill.streaming.replay import replay, get_max_bytes_per_trigger
from tidemill.streaming.screening import keep_if_rejected

BATCH_SECONDS = 3
REJECTED_LINE_SCHEMA = "file_id bigint, line_no bigint, reason string, line string"


class LogIndexer(IndexJob):
    """Indexes each log entry as a JSON document, and quarantines all other lines unchanged."""

    batch_seconds = BATCH_SECONDS
    identity = ("file_id", "line_no")
    index_schema = f"file_id bigint, line_no bigint, batch_start timestamp, doc struct<{DOCUMENT_SCHEMA}>"
    quarantine_schema = REJECTED_LINE_SCHEMA

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            parse_log_lines(lines)
            .withColumn("line", keep_if_rejected("line"))
            .drop("body")
        )

    def document(self) -> Column:
        return struct(*DOCUMENT_FIELDS)


def log_directory_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the log entries and return the documents flattened into columns."""
    job = LogIndexer(scratch_folder(spark, "log_directory_index"))
    index = replay(job, recording(spark, data_dir, "app_log_lines"))
    return index.select(*job.identity, "batch_start", "doc.*")


def index_log_directory(input_dir: str, folder: Location) -> DataFrame:
    """Index the text files in a directory not processed by earlier runs, and return the index."""
    job = LogIndexer(folder)
    job.drain(
        stream_directory_lines(
            folder.spark, input_dir, get_max_bytes_per_trigger(folder.spark)
        )
    )
    return job.result()


class LogQuarantine(StreamJob):
    """Quarantines lines that cannot be parsed into documents, with the rejection reason.

    In strict mode the job fails on a line that matches the log pattern but has no source.
    """

    batch_seconds = BATCH_SECONDS

    def __init__(self, folder: Location, strict: bool = False) -> None:
        super().__init__(folder)
        self.strict = strict
        self.quarantine = EpochTable(folder / "quarantine", REJECTED_LINE_SCHEMA)

    def process(self, df: DataFrame, epoch: int) -> None:
        rejected = parse_log_lines(df, self.strict).filter(col("reason").isNotNull())
        self.quarantine.write(rejected, epoch)

    def result(self) -> DataFrame:
        return self.quarantine.read()


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that are not valid log entries."""
    job = LogQuarantine(scratch_folder(spark, "log_quarantine"))
    return replay(job, recording(spark, data_dir, "app_log_lines"))


class FileIngestAudit(UpsertJob):
    """Counts valid and rejected lines per ingested file. Designed to be rerun as files arrive."""

    batch_seconds = BATCH_SECONDS
    schema = (
        "file_id bigint, landed_at timestamp, n_lines bigint, n_entries bigint, "
        "n_unmatched bigint, n_sourceless bigint"
    )
    keys = ("file_id",)

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_log_lines(lines).select("file_id", "received_at", "reason")

    def summarise(self, df: DataFrame) -> DataFrame:
        reason = col("reason")
        return df.groupBy("file_id").agg(
            F.min("received_at").alias("landed_at"),
            count("*").alias("n_lines"),
            count_if(reason.isNull()).alias("n_entries"),
            count_if(reason == NO_MATCH).alias("n_unmatched"),
            count_if(reason == NO_SOURCE).alias("n_sourceless"),
        )

    def reducers(self) -> list[Column]:
        return [
            F.min("landed_at").alias("landed_at"),
            *sums("n_lines", "n_entries", "n_unmatched", "n_sourceless"),
        ]


def log_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit log ingestion over two runs, with the second half of the files arriving in between."""
    job = FileIngestAudit(scratch_folder(spark, "log_file_ledger"))
    return replay(job, recording(spark, data_dir, "app_log_lines"), restarts=1)
