"""k-means on vectors in a ``features`` column.

Each pass sends the centers to the executors and collects only a count, cost and sum per center.
Vectors are never shuffled, so uneven cluster sizes do not cause skew.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    forall,
    from_json,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_seconds,
)

from tidemill.functions.text import is_finite
from tidemill.operators.centers import (
    INITIAL_VERSION_START,
    ClusterModel,
    OnlineUpdateRule,
    ModelHistory,
    ClusterStats,
    tally_partition,
    unpack_cluster_stats,
)
from tidemill.operators.frames import in_order
from tidemill.storage import Location, AtomicPublisher

#: Models are serialized with every task, so their size is limited.
MAX_MODEL_COORDINATES = 1 << 20
_MAX_FETCHED_VALUES = 1 << 20
_ASSIGNMENT_SCHEMA = "center_id bigint, cost double"


def is_valid_vector(features: Column, dimensions: int) -> Column:
    """Return whether an array has exactly ``dimensions`` elements, all non-null and finite."""
    return ((size(features) == dimensions) & forall(features, is_finite)).eqNullSafe(
        True
    )


def load_center_sets(centers: DataFrame, dimensions: int) -> dict[str, ClusterModel]:
    """Load each ``center_set`` as a model with zero weights, skipping invalid centers."""
    max_centers = MAX_MODEL_COORDINATES // dimensions
    rows = centers.filter(is_valid_vector(col("center"), dimensions)).take(
        max_centers + 1
    )
    if len(rows) > max_centers:
        raise ValueError(
            f"more than {max_centers} starting centres of {dimensions} dimensions"
        )
    center_sets = defaultdict(dict)
    for row in rows:
        center_sets[row.center_set][row.center_id] = row.center
    return {
        name: ClusterModel.at(list(center_sets[name].values()), list(center_sets[name]))
        for name in sorted(center_sets)
    }


def load_center_set(centers: DataFrame, name: str, dimensions: int) -> ClusterModel:
    """Load the named ``center_set`` as a model with zero weights."""
    models = load_center_sets(centers.filter(col("center_set") == name), dimensions)
    if not models:
        raise ValueError(f"the set {name!r} has no centre of {dimensions} dimensions")
    return models[name]


def first_distinct_vectors(
    vectors: DataFrame, order: str, count: int
) -> list[list[float]]:
    """Return up to the first ``count`` distinct vectors by ``order``, avoiding a global sort."""
    distinct_vectors: list[list[float]] = []
    sorted_features = sort_array(collect_list(struct(order, "features")))["features"]
    while len(distinct_vectors) < count:
        is_seen = array_contains(
            _nested_literal(distinct_vectors, "array<array<double>>"), col("features")
        )
        (candidates,) = (
            vectors.filter(~is_seen)
            .orderBy(order)
            .limit(count)
            .agg(sorted_features)
            .first()
        )
        if not candidates:
            break
        distinct_vectors += map(list, dict.fromkeys(map(tuple, candidates)))
    return distinct_vectors[:count]


def assign(vectors: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the ``center_id`` of each vector's nearest center and the squared distance as ``cost``."""
    assignment = arrow_udf(model.assign, _ASSIGNMENT_SCHEMA)("features")
    return vectors.withColumn("best", assignment).select(*vectors.columns, "best.*")


def assign_as_of_batch(
    vectors: DataFrame, versions_df: DataFrame, clusters: int, dimensions: int
) -> Iterator[DataFrame]:
    """Like `assign`, but use the latest model version as of each vector's ``batch_start``.

    ``versions_df`` holds ``(batch_start, center_id, center)``, with a null ``batch_start`` for the
    initial centers. The ``trained`` output column is false where those were used. Versions are
    serialized with the tasks, so vectors need no join or shuffle. If the history is too large to
    send at once, it is split by time range and one DataFrame is yielded per range.
    """
    start_seconds = coalesce(unix_seconds("batch_start"), lit(INITIAL_VERSION_START))
    centers_df = versions_df.select(start_seconds.alias("start"), "center_id", "center")
    chunk_size = clusters * max(1, MAX_MODEL_COORDINATES // (clusters * dimensions))
    histories = map(
        ModelHistory, batched(in_order(centers_df, "start", "center_id"), chunk_size)
    )
    for history, next_history in pairwise(chain(histories, [None])):
        in_range = start_seconds >= int(history.starts[0])
        if next_history:
            in_range &= start_seconds < int(next_history.starts[0])
        assignment = arrow_udf(
            history.assign, f"{_ASSIGNMENT_SCHEMA}, trained boolean"
        )(start_seconds, "features")
        yield vectors.filter(in_range).withColumn("best", assignment).select(
            *vectors.columns, "best.*"
        )


def tally(vectors: DataFrame, models: Sequence[ClusterModel]) -> list[ClusterStats]:
    """Compute cluster statistics for several models in a single pass over the vectors."""
    if sum(model.centers.size for model in models) > MAX_MODEL_COORDINATES:
        raise ValueError(
            f"the models have more than {MAX_MODEL_COORDINATES} coordinates"
        )
    features_df = vectors.select("features")
    stats_df = features_df.mapInArrow(
        partial(tally_partition, models), "packed array<double>"
    )
    packed_size = sum(len(model.ids) * (model.dimensions + 2) for model in models)
    if features_df.rdd.getNumPartitions() * packed_size > _MAX_FETCHED_VALUES:
        stats_df = _sum_partition_stats(stats_df)
    return unpack_cluster_stats(
        sum((row.packed for row in stats_df.collect()), np.zeros(packed_size)), models
    )


def refit_centers(
    vectors: DataFrame, start: ClusterModel, iterations: int
) -> tuple[ClusterModel, ClusterStats]:
    """Run Lloyd's algorithm from ``start`` until it converges or reaches ``iterations``.

    Returns the final model and its cluster statistics. Cache ``vectors`` first, since every
    iteration scans it.
    """
    model, (stats,) = start, tally(vectors, [start])
    for _ in range(iterations):
        prev_model = model
        model = model.absorb(stats, decay=0.0)
        if np.array_equal(model.centers, prev_model.centers):
            break
        (stats,) = tally(vectors, [model])
    return model, stats


def train_online(
    vectors: DataFrame,
    models: Sequence[ClusterModel],
    rule: OnlineUpdateRule,
    scratch_dir: Location,
) -> Iterator[tuple[int, list[ClusterModel], list[ClusterStats]]]:
    """Train several models together on each ``batch_start`` in chronological order.

    Yields each batch's start in epoch seconds, the updated models and the batch's cluster
    statistics. Each batch depends on the previous one, so it needs a separate pass. Vectors are
    first staged under ``scratch_dir``, partitioned by batch, so that each pass reads only its own
    batch, in parallel.
    """
    batched_df = vectors.select(unix_seconds("batch_start").alias("batch"), "features")
    reader = vectors.sparkSession.read.schema(batched_df.drop("batch").schema)
    with AtomicPublisher(scratch_dir).draft() as staging_dir:
        batched_df.write.partitionBy("batch").parquet(staging_dir.path)
        partition_specs = (name.partition("=") for name in staging_dir.names())
        for batch_start in sorted(
            int(value) for column, _, value in partition_specs if column == "batch"
        ):
            stats = tally(
                reader.parquet((staging_dir / f"batch={batch_start}").path), models
            )
            models = list(map(rule.update, models, stats))
            yield batch_start, models, stats


def _sum_partition_stats(stats_df: DataFrame) -> DataFrame:
    """Sum per-partition statistics on the executors into one row, or no rows for empty input."""
    exploded_df = stats_df.select(posexplode("packed").alias("cell", "value"))
    totals_df = exploded_df.groupBy("cell").agg(F.sum("value").alias("value"))
    sorted_totals = sort_array(collect_list(struct("cell", "value")))
    return totals_df.agg(sorted_totals["value"].alias("packed")).filter(
        size("packed") > 0
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a single literal from a nested list, as JSON that Spark parses at planning time."""
    return from_json(lit(json.dumps(value)), data_type)
