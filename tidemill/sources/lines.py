"""Sources that stream text lines from a watched directory or a socket."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    unix_micros,
    xxhash64,
)

from tidemill.operators.frames import union_all

# By default Spark ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Metadata key marking a line number column that still holds the byte offset of the file split.
_UNNUMBERED = "tidemill.unnumbered"


def stream_directory_lines(
    spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream each text file that lands in a directory once, as `FILE_LINE_SCHEMA` rows.

    Files must appear atomically, e.g. by rename; ``received_at`` is their modification time.
    A streaming plan cannot number lines, so ``line_no`` is only a placeholder here. Every job calls
    `assign_line_numbers` on each trigger, and must not filter or shuffle lines before doing so.
    """
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.text(path).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias(
            "line_no", metadata={_UNNUMBERED: True}
        ),
        col("_metadata.file_modification_time").alias("received_at"),
        make_valid_utf8("value").alias("line"),
    )


def assign_line_numbers(trigger_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file to rows from `stream_directory_lines`.

    The splits of a large file are read in parallel, so each is offset by the line count of the
    preceding splits. Rows from other sources are unchanged.
    """
    line_no_col = next(
        (field.name for field in trigger_df.schema if _UNNUMBERED in field.metadata),
        None,
    )
    if line_no_col is None:
        return trigger_df
    indexed_df = trigger_df.withColumn("serial", monotonically_increasing_id())
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_id").orderBy(line_no_col)
    )
    offsets_df = (
        indexed_df.filter(col("file_id").isNotNull())
        .groupBy("file_id", line_no_col)
        .agg((cumulative_count - F.max("serial")).alias("shift"))
    )
    line_number = coalesce(col("serial") + col("shift"), col(line_no_col))
    numbered_df = indexed_df.join(
        offsets_df, ["file_id", line_no_col], "left"
    ).withColumn(line_no_col, line_number)
    return numbered_df.select(*trigger_df.columns)


def socket_lines(
    spark: SparkSession, addresses: Sequence[tuple[str, int]]
) -> DataFrame:
    """Stream from each address with Spark's socket source and union them as `LINE_SCHEMA` rows.

    Sockets are not replayable, so a job that reads one cannot resume from its checkpoint. If
    recovery is required, buffer the input in a directory or Kafka.
    """

    def generate_row_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            yield pa.array(range(offset, offset := offset + len(batch)), pa.int64())

    def read_socket(socket_index: int, host: str, port: int) -> DataFrame:
        reader = spark.readStream.format("socket").options(
            includeTimestamp=True, numPartitions=1
        )
        # Streaming plans support neither window functions nor monotonically_increasing_id.
        row_index = arrow_udf(generate_row_indices, "bigint").asNondeterministic()(
            "timestamp"
        )
        trigger_time_ns = unix_micros(current_timestamp()) * 1000
        return reader.load(host=host, port=port).select(
            (trigger_time_ns + row_index * len(addresses) + socket_index).alias(
                "line_id"
            ),
            col("timestamp").alias("received_at"),
            lit(f"{host}:{port}").alias("sender"),
            col("value").alias("line"),
        )

    return union_all(
        read_socket(socket_index, *address)
        for socket_index, address in enumerate(addresses)
    )
