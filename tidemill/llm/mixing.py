"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for a few epochs. A document's virtual finish
time is its source's cumulative word count through that document, divided by the source's target.
Sorting by finish time interleaves the sources so that every prefix of the mix is proportional, and
the mix is cut off at the word budget. The text column is not carried through these steps.

A long document at the head of a queue could leave its source well below target at the cutoff. To
avoid this head-of-line blocking, documents that still fit are moved ahead of it in the epoch where
the source reaches its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tidemill.llm.frames import (
    document_digest,
    deduplicate_by_key,
    join_lookup,
    packed,
    running_total,
    materialize,
    unpack_rows,
)
from tidemill.llm.texts import word_count
from tidemill.session import get_shuffle_partitions


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row per document copy, with its starting word offset."""

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame
    budget: float

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, copies`` for every row."""
        copy_counts = self.schedule.groupBy("serial").agg(count("*").alias("copies"))
        copies = coalesce("copies", lit(0))
        return self.sized.join(copy_counts, "serial", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            col("queue.source").alias("source"),
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return one unchanged row per scheduled copy, partitioned and sorted in mix order."""
        num_partitions = get_shuffle_partitions(self.docs.sparkSession)
        partition_id = floor(col("start") * (num_partitions / (self.budget + 1))).cast(
            "int"
        )
        packed_df = packed(self.docs).withColumn("digest", document_digest(col("row")))
        scheduled_df = self.schedule.join(
            deduplicate_by_key(packed_df, "digest").hint("merge"), "digest"
        )
        return unpack_rows(
            scheduled_df.repartitionById(
                num_partitions, partition_id
            ).sortWithinPartitions("start")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the corpus word count.

    ``weights`` has columns ``(source, weight)``. Each source's target is capped at ``max_epochs``
    times its size, and the excess is redistributed to the other sources by weight. Documents are
    never truncated, so a source can fall short of its target by less than one document, usually
    less than a short one. A copy is scheduled only if its midpoint falls within the budget.

    Null is a valid source. Sources without a positive weight and documents without words are
    excluded; multiple weights for a source are summed. Duplicate rows and rows with null ids count
    as separate documents. Ties in finish time are broken by source. The plan depends on ``seed``
    but not on row order or partitioning. Other columns pass through, and empty input gives empty
    output.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("the share must not be negative, and there must be an epoch")
    doc_sizes = docs.select(
        "doc_id",
        struct("source").alias("queue"),
        word_count("text").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        document_digest(struct("*")).alias("digest"),
        monotonically_increasing_id().alias("serial"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    targets, budget = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    doc_sizes = join_lookup(doc_sizes, targets, "queue", spread_by=col("serial"))

    size = col("size")
    eligible_df = doc_sizes.filter((size > 0) & (col("target") > 0))
    epoch = col("epoch")
    source_size = col("source_size")
    is_last_epoch = epoch == floor(col("target") / source_size)
    cumulative_words = epoch * source_size + when(
        is_last_epoch, col("last_place")
    ).otherwise(col("place"))
    finish_time = cumulative_words / col("target")
    copies_df = (
        _with_epoch_offsets(eligible_df)
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .select(
            "serial",
            "digest",
            "queue",
            "size",
            cumulative_words.alias("sent"),
            finish_time.alias("finish"),
        )
    )
    schedule = (
        running_total(copies_df, size, ["finish", "queue", "sent"])
        .filter(col("running") - size / 2 <= budget)
        .select("serial", "digest", (col("running") - size).alias("start"))
    )
    return MixPlan(docs, doc_sizes, schedule, budget)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("last", col("source").isNull())
    )
    weight_index = ((col("running") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    ranked_df = running_total(sources, lit(1), ["last", "source"])
    return ranked_df.select("source", weight.alias("weight"))


def _with_epoch_offsets(eligible_df: DataFrame) -> DataFrame:
    """Add each document's end offset, in words, within one epoch of its source.

    ``place`` is the offset in shuffled order, and ``last_place`` is the offset in the epoch that
    reaches the target. In that epoch, the first document to overshoot the target is moved to the
    back of the queue, along with any later one too long for the capacity remaining at that point.
    """
    size, end_offset = col("size"), col("place")
    shuffled_df = running_total(
        eligible_df, size, ["draw", "digest", "serial"], within=["queue"]
    )
    shuffled_df = shuffled_df.withColumnRenamed("running", "place").drop(
        "doc_id", "draw"
    )
    shuffled_df = materialize(shuffled_df, "queues")

    remaining = col("target") % col("source_size") - (end_offset - size)
    capacity_df = shuffled_df.filter((remaining >= 0) & (remaining < size)).select(
        "queue", remaining.alias("room")
    )
    queues = join_lookup(
        shuffled_df,
        materialize(capacity_df, "queue-heads"),
        "queue",
        spread_by=col("serial"),
    )
    queues = queues.withColumn("waits", size > greatest(remaining, "room")).drop("room")
    reordered_df = running_total(queues, size, ["waits", "place"], within=["queue"])
    return reordered_df.withColumnRenamed("running", "last_place")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each queue's ``source_size`` and ``target``, and the total word budget.

    Uses water-filling: the words per unit of weight increase until the sources below capacity
    absorb the remaining budget.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    positive_weights = weights.filter(weight > 0).groupBy(
        struct("source").alias("queue")
    )
    sources = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.sum(weight.cast("double")).alias("weight")),
            "queue",
            "left",
        )
    )
    sources = materialize(sources.fillna(0.0, ["weight"]), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * level)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(capacity, weight * level).alias("target")
            return sources.select("queue", "source_size", target), budget
        level = next_level
