"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Results up to this many rows are collected at once, which is faster than one job per partition.
FEW_ROWS = 4096


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block.

    Lineage is preserved, so lost partitions can be recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union static or streaming DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame so small data, such as a model, is written as one file."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def in_order(summary_df: DataFrame, *columns: str) -> Iterator[Row]:
    """Iterate over rows on the driver, sorted by ``columns``.

    Intended for DataFrames with a fixed number of rows per batch. Small results are collected at
    once, and larger ones are fetched one partition at a time.
    """
    sorted_df = summary_df.orderBy(*columns)
    head = sorted_df.take(FEW_ROWS + 1)
    return iter(head) if len(head) <= FEW_ROWS else sorted_df.toLocalIterator()


def sums(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]
