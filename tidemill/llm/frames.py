"""Skew-tolerant DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tidemill.session import get_shuffle_partitions
from tidemill.storage import create_scratch_folder

BROADCAST_BYTES = 8 << 20
_SALT_BUCKETS = 1024


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to shared storage and read them back, so the result survives executor loss."""
    path = (create_scratch_folder(rows.sparkSession, name) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def packed(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the struct from `packed` and add ``new_cols``, replacing columns of the same name."""
    row = col("row")
    for name, column in new_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def document_digest(document: Column) -> Column:
    """Return a 16-byte hash identifying a document struct, even if its ID is null or duplicated."""
    with_text_hash = document.withField("text", sha2(document["text"], 256))
    return substring(unhex(sha2(to_json(with_text_hash), 256)), 1, 16)


def deduplicate_by_key(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Keep one row per key. Each task deduplicates its own partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order or [key]))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def estimate_size_bytes(table: DataFrame) -> int:
    """Scan a table to estimate its in-memory size, erring on the high side."""
    row_bytes = octet_length(to_json(struct("*"))) + 8 * len(table.columns)
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def should_broadcast(table_bytes: int) -> bool:
    return table_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column,
    table_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per key.

    The table's size is estimated unless ``table_bytes`` is given, and a small table is broadcast.
    Otherwise the join key is salted by ``spread_by``, and each lookup row is replicated only for
    the salts that occur, which avoids replicating rare keys.
    """
    if should_broadcast(
        estimate_size_bytes(lookup) if table_bytes is None else table_bytes
    ):
        return rows.join(broadcast(lookup), key, "left")
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(_SALT_BUCKETS)))
    salted_lookup = (
        salted.select(key, "salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(salted_lookup.hint("merge"), [key, "salt"], "left").drop("salt")


def running_total(
    rows: DataFrame, weight: Column, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each group, including tied rows.

    Also adds ``tied``, the total weight of the current row and its ties. Rows are
    range-partitioned, each partition is summed by its own task, and a group that starts in an
    earlier partition is offset by its preceding total. At most one group per partition needs an
    offset, which bounds the broadcast size.
    """
    group_key = struct(lit(0).alias("all"), *within)
    partitioned = rows.repartitionByRange(*within, *order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned.withColumn("group", group_key), "ranges")

    by_range = Window.partitionBy("group").orderBy("range")
    preceding_ranges = by_range.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("range", "group")
        .agg(F.sum(weight).alias("carried"))
        .withColumn("carried", F.sum("carried").over(preceding_ranges))
        .filter(col("carried").isNotNull())
    )
    in_range = Window.partitionBy("range", "group").orderBy(*order)
    ties = in_range.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        partitioned.join(broadcast(offsets), ["range", "group"], "left")
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "range")
        .select(
            *rows.columns,
            (F.sum(weight).over(in_range) + coalesce("carried", lit(0))).alias(
                "running"
            ),
            F.sum(weight).over(ties).alias("tied"),
        )
    )
