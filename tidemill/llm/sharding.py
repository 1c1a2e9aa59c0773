"""Size-balanced sharding, where each shard is a leaf of a k-d tree over row metadata.

Similar rows are colocated, so a range query on a dimension can skip most shards. All nodes of a
level are split at once, at exact weighted medians: a histogram locates the bin containing each
median, and only the rows in those bins are sorted. The remaining rows stay in place and are
assigned to child nodes through a lookup join on the split points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tidemill.llm.frames import (
    should_broadcast,
    join_lookup,
    packed,
    running_total,
    materialize,
    unpack_rows,
)

_BINS = 1024
_NODE_BYTES = 128


def assign_shards(
    df: DataFrame,
    size_col: str,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    tolerance: float = 0.1,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a consecutive index within the shard) to each metadata row.

    Nodes are split along their widest dimension, relative to the whole table, until ``size_col``
    sums to about ``target_bytes`` per leaf. Alternatively, ``shards`` divides the total evenly over
    that many shards. Numbers and timestamps are used directly as coordinates; other values are
    hashed.

    Rows that are equal in all dimensions stay together unless their total size exceeds the
    ``tolerance`` fraction of a shard. A shard's size deviates from the mean by at most that
    fraction or the largest row, so shards can be empty when rows are few or very large.

    Null and infinite coordinates sort first, null and negative sizes count as 0, duplicate rows
    each get a slot, and empty input returns no rows. Existing ``shard`` and ``slot`` columns are
    replaced. The rows are materialized and shuffled, so drop the document text beforehand.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "give either a positive target_bytes or a positive number of shards"
        )
    points = packed(
        df,
        shard=lit(0),
        offset=lit(0),
        weight=greatest(_quoted_column(size_col).cast("bigint"), lit(0)),
        point=array(*(_coordinate(df, name) for name in dimensions)),
        identity=array(xxhash64(to_json(struct("*"))), monotonically_increasing_id()),
    )
    # Parquet rejects column names that differ only in case, so store them under positional names.
    row_schema = df.schema.toNullable()
    positional_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(row_schema)]
    )
    points = materialize(
        points.withColumn("row", col("row").cast(positional_schema)), "points"
    )
    total_bytes, *spans = points.agg(
        F.sum("weight"), *_dimension_ranges(len(dimensions))
    ).first()
    total_bytes = total_bytes or 0
    num_leaves = shards or max(1, math.ceil(total_bytes / target_bytes))

    tree = _KdTree(num_leaves, total_bytes / num_leaves, spans)
    nodes = _with_tie_breaks(points, heavier_than=tolerance * tree.leaf_bytes)
    for level in reversed(range((num_leaves - 1).bit_length())):
        nodes = tree.split(nodes, left_leaves=1 << level)
    ranked = running_total(nodes, lit(1), ["point", "identity"], within=["shard"])
    ranked = ranked.withColumn("row", col("row").cast(row_schema))
    return unpack_rows(ranked, shard=col("shard"), slot=col("running") - 1)


def write_shards(
    docs: DataFrame, assignments: DataFrame, join_keys: Sequence[str], path: str
) -> None:
    """Write full documents to new ``shard=<n>`` Parquet partitions, ordered by slot.

    Documents are joined to ``assignments`` on ``join_keys``. Documents with the same keys,
    including null keys, all get the lowest ``(shard, slot)`` assigned to those keys.
    """
    join_key = struct(*map(_quoted_column, join_keys))
    first_slots = assignments.groupBy(join_key.alias("key")).agg(
        F.min(struct("shard", "slot")).alias("at")
    )
    assigned_docs = packed(docs, key=join_key).join(first_slots, "key")
    (
        unpack_rows(assigned_docs, shard=col("at.shard"), slot=col("at.slot"))
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


@dataclass(frozen=True)
class _KdTree:
    """A k-d tree built one level at a time.

    Each row identifies its node by ``shard``, the node's first shard, and ``offset``, the total
    weight of all preceding nodes.
    """

    leaves: int
    leaf_bytes: float
    #: Range (max - min) of each dimension over the whole table.
    spans: list[float | None]

    def split(self, nodes: DataFrame, left_leaves: int) -> DataFrame:
        """Split each node after ``left_leaves`` leaves, assigning later rows to the right child.

        Weight accumulates across all nodes in order, so each split targets a multiple of
        ``leaf_bytes`` and errors do not compound across levels.
        """
        coordinate = get("point", col("axis"))
        right_shard = col("shard") + left_leaves
        normalized = zeroifnull(try_divide(coordinate - col("least"), col("width")))
        bin_index = when(coordinate.isNull(), -1).otherwise(floor(normalized * _BINS))
        key = struct(
            bin_index.alias("bin"), coordinate.alias("along"), "point", "tie_break"
        )
        keyed = self._look_up(nodes, self._widest_axes(nodes)).withColumn("key", key)
        splits = _find_weighted_medians(
            keyed, aim=right_shard * self.leaf_bytes
        ).filter(right_shard < self.leaves)
        key, median = col("key"), col("median")
        moves_right = (key > median["key"]) | (key == median["key"]) & median["moves"]
        updated_columns = {
            "shard": when(moves_right, right_shard).otherwise(col("shard")),
            "offset": when(moves_right, median["offset"]).otherwise(col("offset")),
        }
        return (
            self._look_up(keyed, splits)
            .withColumns(updated_columns)
            .select(*nodes.columns)
        )

    def _widest_axes(self, nodes: DataFrame) -> DataFrame:
        widths = _dimension_ranges(len(self.spans))
        relative_widths = array(
            *(width / (span or 1.0) for width, span in zip(widths, self.spans))
        )
        axis = zeroifnull(
            array_position(relative_widths, array_max(relative_widths)) - 1
        ).cast("int")
        minimums = (F.min(col("point")[i]) for i in range(len(widths)))
        return nodes.groupBy("shard").agg(
            axis.alias("axis"),
            get(array(*minimums), axis).alias("least"),
            get(array(*widths), axis).alias("width"),
        )

    def _look_up(self, df: DataFrame, node_lookup: DataFrame) -> DataFrame:
        max_bytes = self.leaves * (_NODE_BYTES + 8 * len(self.spans))
        joined = join_lookup(
            df, materialize(node_lookup, "nodes"), "shard", col("identity"), max_bytes
        )
        # A broadcast join is cheap to recompute in every later pass, but a shuffle join is not.
        return (
            joined if should_broadcast(max_bytes) else materialize(joined, "tree-level")
        )


def _find_weighted_medians(keyed: DataFrame, aim: Column) -> DataFrame:
    """Find each node's first ``key`` at which the cumulative weight exceeds ``aim``, if any.

    Rows with that key go to the side that holds most of their weight; ``moves`` is true for the
    right side. ``offset`` is the total weight of all rows to the left of the split.
    """
    weight = col("weight")
    cumulative_weight = col("reached")
    binned = keyed.select("shard", "offset", "key", "key.bin", "weight")
    median_bins = (
        binned.groupBy("shard", "offset", "bin")
        .agg(F.sum(weight).alias("weight"))
        .withColumn(
            "reached", F.sum(weight).over(Window.partitionBy("shard").orderBy("bin"))
        )
        .withColumn("reached", col("offset") + cumulative_weight)
        .filter(cumulative_weight > aim)
        .groupBy("shard")
        .agg(
            F.min("bin").alias("crossing"),
            F.min(cumulative_weight - weight).alias("before"),
        )
    )
    joined = join_lookup(
        binned, materialize(median_bins, "median-bins"), "shard", col("key")
    )
    moves_right = cumulative_weight - col("tied") / 2 > aim
    offset = when(moves_right, cumulative_weight - col("tied")).otherwise(
        cumulative_weight
    )
    return (
        running_total(
            joined.filter("bin = crossing"), weight, ["key"], within=["shard"]
        )
        .withColumn("reached", col("before") + col("running"))
        .filter(cumulative_weight > aim)
        .groupBy("shard")
        .agg(
            F.min(
                struct("key", moves_right.alias("moves"), offset.alias("offset"))
            ).alias("median")
        )
    )


def _with_tie_breaks(points: DataFrame, heavier_than: float) -> DataFrame:
    """Add a tie-breaker so points whose total weight exceeds ``heavier_than`` can be split."""
    point_flags = points.groupBy("point").agg(
        (F.sum("weight") > heavier_than).alias("heavy")
    )
    heavy_points = materialize(point_flags.filter("heavy"), "heavy-points")
    flagged = join_lookup(points, heavy_points, "point", col("identity"))
    return flagged.withColumn("tie_break", when(col("heavy"), col("identity"))).drop(
        "heavy"
    )


def _dimension_ranges(num_dimensions: int) -> list[Column]:
    point = col("point")
    return [F.max(point[axis]) - F.min(point[axis]) for axis in range(num_dimensions)]


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, so dots are not parsed as nested field access."""
    return col(f"`{name.replace('`', '``')}`")


def _coordinate(df: DataFrame, name: str) -> Column:
    column = _quoted_column(name)
    if isinstance(df.schema[name].dataType, NumericType | TimestampType | BooleanType):
        value = column.cast("double")
        return when(F.abs(value) < math.inf, value)
    return when(column.isNotNull(), F.hash(column).cast("double"))
