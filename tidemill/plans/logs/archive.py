"""Batch jobs over the full log archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    count_if,
    posexplode,
    size,
    split,
)

from tidemill.functions.evaluation import evaluate_once
from tidemill.operators.logs import (
    DOCUMENT_SCHEMA,
    parse_valid_log_entries,
    multiline_blocks,
)
from tidemill.sinks.tables import write_snapshot
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder


def rebuild_documents(lines: DataFrame, folder: Location) -> DataFrame:
    """Rebuild the stored JSON documents from ``lines`` and summarise by date, source and level."""
    documents = write_snapshot(
        parse_valid_log_entries(lines),
        folder / "documents",
        DOCUMENT_SCHEMA,
        format="json",
    )
    return documents.groupBy("date", "source", "logtype").agg(
        count("*").alias("n"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def log_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all log documents and count them per day, source and level."""
    lines = recording(spark, data_dir, "app_log_lines").table()
    return rebuild_documents(lines, scratch_folder(spark, "log_index_report"))


def count_terms(lines: DataFrame) -> DataFrame:
    """Compute the term and document frequency of each word in log entry bodies, per level."""
    terms = array_remove(split("body", " "), "")
    entries = parse_valid_log_entries(lines).select(
        "logtype", evaluate_once(terms).alias("terms")
    )
    # Append each entry's distinct terms to its full term list to get both counts in one shuffle.
    combined_terms = concat("terms", array_distinct("terms"))
    term_arrays = entries.select(
        "logtype", size("terms").alias("size"), combined_terms.alias("both")
    )
    exploded = term_arrays.select(
        "logtype", "size", posexplode("both").alias("position", "word")
    )
    is_occurrence = col("position") < col("size")
    return exploded.groupBy("logtype", "word").agg(
        count_if(is_occurrence).alias("total"),
        count_if(~is_occurrence).alias("entries"),
    )


def log_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in the log archive per log level."""
    return count_terms(recording(spark, data_dir, "app_log_lines").table())


def log_multiline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge log lines and their trailing stack traces into multiline entries."""
    return multiline_blocks(recording(spark, data_dir, "app_log_lines").table())
