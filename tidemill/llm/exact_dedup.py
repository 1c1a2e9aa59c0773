"""Exact deduplication that handles heavy hitters separately, using only built-in functions.

A Misra-Gries sketch finds candidate frequent digests. Their groups are counted exactly and their
canonical IDs are broadcast, so duplicates of a frequent text are resolved map-side. Only the
remaining digests are shuffled, and the sketch's error bound guarantees that their groups are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tidemill.llm.frames import (
    document_digest,
    deduplicate_by_key,
    packed,
    materialize,
    unpack_rows,
)
from tidemill.llm.texts import utf8

COUNTERS = 4096
_SUMMARY_MERGE_GROUPS = 256


def mark_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts of any length are duplicates if they are byte-identical, with null treated as empty.
    Exactly one row per group is marked as kept: the one with the largest ``doc_id``, with ties
    broken arbitrarily and null IDs ranked last. Other columns are ignored. Empty input returns no
    rows.
    """
    digests = _hash_documents(docs)
    joined = digests.join(broadcast(heavy_hitters(digests, counters)), "digest", "left")
    by_digest = Window.partitionBy("digest")
    frequent = joined.filter(col("group_size").isNotNull())
    infrequent = joined.filter(col("group_size").isNull()).withColumns(
        {
            "winner": F.max("claim").over(by_digest),
            "group_size": count("*").over(by_digest),
        }
    )
    return frequent.unionByName(infrequent).select(
        col("claim.doc_id").alias("doc_id"),
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_exact(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all their columns unchanged."""
    frequent_digests = heavy_hitters(_hash_documents(docs), counters)
    doc_id = col("row.doc_id")
    candidates = (
        packed(docs, digest=_text_digest())
        .join(broadcast(frequent_digests), "digest", "left")
        .filter(col("group_size").isNull() | doc_id.eqNullSafe(col("winner.doc_id")))
    )
    order = doc_id.desc_nulls_last(), document_digest(col("row"))
    return unpack_rows(deduplicate_by_key(candidates, "digest", *order))


def heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``winner`` and ``group_size`` of at most ``counters`` duplicated digests.

    Includes every duplicated digest that accounts for more than 3.5 / ``counters`` of all rows.
    Spark's ``approx_top_k`` state is the mergeable Misra-Gries sketch of Anderson et al. (2017):
    each task keeps a fixed number of counters, decrements them all when none is free, and emits
    only those counters. Sketches are merged in two stages so that no single task receives them all.
    """
    sketches = digests.groupBy(spark_partition_id() % _SUMMARY_MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(xxhash64(digest), {counters})").alias("summary")
    )
    # Without a grouping key, tasks with no input emit an empty sketch that Spark cannot serialize.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {counters})").alias("summary")
    )
    candidates = merged.select(
        inline(expr(f"approx_top_k_estimate(summary, {counters})"))
    )
    exact_counts = (
        digests.join(
            broadcast(candidates), xxhash64("digest") == col("item"), "left_semi"
        )
        .groupBy("digest")
        .agg(F.max("claim").alias("winner"), count("*").alias("group_size"))
    )
    # Sketches depend on merge order, so materialize to give every consumer the same heavy hitters.
    return materialize(exact_counts.filter("group_size > 1"), "heavy-hitters")


def _hash_documents(docs: DataFrame) -> DataFrame:
    """Materialize text digests with a unique sort key, ``claim``. Each group keeps its maximum."""
    sort_key = struct("doc_id", monotonically_increasing_id().alias("serial"))
    return materialize(
        docs.select(_text_digest().alias("digest"), sort_key.alias("claim")), "digests"
    )


def _text_digest() -> Column:
    return unhex(sha2(utf8("text"), 256))
