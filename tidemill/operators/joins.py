"""Joins that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
_SALT_BUCKETS = 64


def fits_broadcast(num_rows: int, values: int = 1) -> bool:
    """Return whether ``num_rows`` rows of ``values`` numbers each are small enough to broadcast."""
    return num_rows * (_ROW_OVERHEAD_BYTES + 8 * values) <= BROADCAST_BYTES


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, join_key: str, at_most: int, values: int = 1
) -> DataFrame:
    """Inner-join a DataFrame to a lookup table that has one row per join key.

    The lookup table has up to ``at_most`` rows of ``values`` numbers each, and is broadcast if that
    bound is small enough. Otherwise the join is salted to spread hot keys across tasks, with each
    lookup row replicated to every salt bucket.
    """
    if fits_broadcast(at_most, values):
        return df.join(broadcast(lookup_df), join_key)
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), lit(_SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "salt"]).drop("salt")
