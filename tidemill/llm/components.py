"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from tidemill.llm.frames import join_lookup, materialize

_EDGE_BYTES = 64


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges ``(a, b)``, where the root is the component's minimum node.

    Roots have no row of their own. Iterations never increase the edge count, and their number is
    roughly logarithmic in the longest path. Each step is materialized so that losing an executor
    recomputes only one step.
    """
    high = col("high")
    low = col("low")
    min_id = col("least")
    edges = pairs.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    edges = materialize(edges.filter(high != low).distinct(), "edges")
    max_bytes = edges.count() * _EDGE_BYTES

    def with_min_neighbour(join_key: str, edges: DataFrame) -> DataFrame:
        neighbours = edges.groupBy(high.alias(join_key)).agg(F.min(low).alias("least"))
        return join_lookup(edges, neighbours, join_key, struct(high, low), max_bytes)

    while not _is_star_forest(edges):
        large_star = with_min_neighbour("low", edges).select(
            high, coalesce(min_id, low).alias("low")
        )
        small_star = with_min_neighbour(
            "high", materialize(large_star.distinct(), "edges")
        ).select(
            when(low == min_id, high).otherwise(low).alias("high"), min_id.alias("low")
        )
        edges = materialize(small_star.distinct(), "edges")
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single edge to a smaller node, or only larger neighbours."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    role_count = F.sum("is_high") + F.max(1 - col("is_high"))
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
