"""A text file sink partitioned by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    regexp_extract,
    to_timestamp,
    translate,
    when,
)

from tidemill.functions.times import format_utc
from tidemill.operators.joins import join_lookup_table
from tidemill.session import cores, settings, get_shuffle_partitions
from tidemill.storage import Location

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class BatchTextFiles:
    """Writes ``(batch_start, line)`` to partitions named like ``batch=20240229T153000Z``.

    Lines are written verbatim, so they must not contain line breaks. Rewriting a batch overwrites
    only its own partition. Readers strip a byte order mark (BOM) from the start of a file, so an
    extra one is prepended when a file's first line begins with that character.
    """

    def __init__(self, folder: Location, lines_per_file: int = 1_000_000) -> None:
        self.folder = folder
        self.lines_per_file = lines_per_file

    def write(self, df: DataFrame, batch_count: int) -> None:
        """Write up to ``batch_count`` batches, each to one file if small or in parallel if large."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        line = col("line")
        num_files = ceil(count("*") / self.lines_per_file).alias("files")
        with_file_counts_df = join_lookup_table(
            df, df.groupBy("batch_start").agg(num_files), "batch_start", batch_count
        )
        partition_id = pmod(
            F.hash("batch_start") + pmod(F.hash(line), col("files")),
            lit(num_partitions),
        )
        batch_name = translate(format_utc("batch_start"), "-:", "")
        row_number = F.row_number().over(
            Window.partitionBy("batch", "task").orderBy(line)
        )
        extra_bom = when(
            (col("place") == 1) & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
        )
        (
            with_file_counts_df.select(
                batch_name.alias("batch"), partition_id.cast("int").alias("task"), line
            )
            .repartitionById(num_partitions, "task")
            .withColumn("place", row_number)
            .sortWithinPartitions("batch", "task", line)
            .select("batch", concat_ws("", extra_bom, line).alias("text"))
            .write.partitionBy("batch")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .text(self.folder.path)
        )

    def read(self) -> DataFrame:
        spark = self.folder.spark
        paths = [self.folder.path] if self.folder.exists() else []
        # By default Spark would launch a listing task for each of the many small directories.
        with settings(spark, {_LISTING_TASKS: str(cores(spark))}):
            lines_df = spark.read.load(paths, "text", "line string")
        batch_name = regexp_extract("_metadata.file_path", r"/batch=(\w+)/[^/]*\z", 1)
        return lines_df.select(
            to_timestamp(batch_name, "yyyyMMdd'T'HHmmssX").alias("batch_start"), "line"
        )
