"""Application log lines, such as ``2024-02-29 15:41:07,215 WARN app.Router: lane slow``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    split,
    substr,
    substring_index,
    when,
)

from tidemill.functions.evaluation import evaluate_once
from tidemill.functions.text import concat_ordered
from tidemill.functions.times import parse_time

# Matches date, time with milliseconds, level and remainder anywhere in a line; each may be empty.
# The look-behind and the possessive quantifiers keep the search linear on very long lines.
LOG_PATTERN = r"(?<![\d-])[\d-]*+ [\d:]*+,\d*+ [A-Z]*+ .*"

DOCUMENT_FIELDS = ("message", "date", "time", "logtype", "source")
DOCUMENT_SCHEMA = ", ".join(f"{name} string" for name in DOCUMENT_FIELDS)
NO_MATCH = "no_match"
NO_SOURCE = "no_source"


def parse_log_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add the `DOCUMENT_FIELDS`, the ``body`` after the source, and a rejection ``reason``.

    The reason is null for a valid entry: a line that matches `LOG_PATTERN` and has a colon after
    its source. In strict mode, a matching line without a source fails the query instead.
    """
    message = col("message")
    parts = col("parts")
    remainder = get("parts", 3)
    no_source_reason = lit(NO_SOURCE)
    if strict:
        no_source_reason = raise_error(
            concat(lit("log line without source: "), message)
        )
    colon_pos = instr(remainder, ":")
    return (
        lines.withColumn(
            "message", evaluate_once(regexp_extract("line", LOG_PATTERN, 0))
        )
        .withColumn("parts", evaluate_once(when(message != "", split(message, " ", 4))))
        .withColumns(
            {
                "date": get(parts, 0),
                "time": substring_index(get(parts, 1), ",", 1),
                "logtype": get(parts, 2),
                "source": substring_index(remainder, ":", 1),
                "body": substr(remainder, colon_pos + 1),
                "reason": when(parts.isNull(), NO_MATCH).when(
                    colon_pos == 0, no_source_reason
                ),
            }
        )
        .drop("parts")
    )


def parse_valid_log_entries(lines: DataFrame) -> DataFrame:
    """Parse log lines and keep only the valid entries."""
    return parse_log_lines(lines).filter(col("reason").isNull())


def parse_entry_time() -> Column:
    """Return a parsed entry's event time in UTC with second precision, or null if invalid."""
    return parse_time(concat_ws(" ", "date", "time"))


def multiline_blocks(lines: DataFrame, chunk_lines: int = 8192) -> DataFrame:
    """Append unmatched lines, such as stack traces, to the preceding log line in the same file.

    A single file may dominate the archive, so files are split into chunks whose blocks are
    assembled in parallel. Only the two partial blocks at a chunk's boundaries are shuffled again.
    """
    chunked_df = parse_log_lines(lines).select(
        "file_id",
        "line_no",
        "logtype",
        lit(1).alias("n_lines"),
        col("line").alias("block"),
        expr(f"line_no div {chunk_lines:d}").alias("chunk"),
    )
    is_last = col("line_no") == F.max("line_no").over(
        Window.partitionBy("file_id", "chunk")
    )
    is_boundary = isnull("logtype") | is_last
    blocks_df = _merged(chunked_df, "file_id", "chunk").withColumn(
        "at_edge", is_boundary
    )
    complete_df = blocks_df.filter("NOT at_edge").drop("chunk", "at_edge")
    return complete_df.unionByName(_merged(blocks_df.filter("at_edge"), "file_id"))


def _merged(fragments: DataFrame, *partition_cols: str) -> DataFrame:
    """Append each fragment without a ``logtype`` to the preceding one in its window partition."""
    header_line_no = when(isnotnull("logtype"), col("line_no"))
    block_start = F.max(header_line_no).over(
        Window.partitionBy(*partition_cols).orderBy("line_no")
    )
    blocks = fragments.withColumn("head", block_start).groupBy(*partition_cols, "head")
    return blocks.agg(
        F.min("line_no").alias("line_no"),
        F.max("logtype").alias("logtype"),
        F.sum("n_lines").alias("n_lines"),
        concat_ordered(col("block"), col("line_no"), "\n").alias("block"),
    ).drop("head")
