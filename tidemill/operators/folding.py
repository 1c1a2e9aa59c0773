"""Reduce groups with a user-defined binary Python function."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    udf,
)
from pyspark.sql.types import DataType

#: Combines two values into one of the same type. It must be associative, and also commutative
#: unless a sort order is specified.
Reducer = Callable[[Any, Any], Any]

_GROUPS_IN_MEMORY = 1 << 16


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    reducer: Reducer,
    order: Sequence[str] = (),
) -> DataFrame:
    """Reduce the non-null values of each group, from left to right by ``order`` if given.

    Each task does a map-side combine first, so a hot key sends few rows to the final shuffle. With
    ``order``, rows are range-partitioned and sorted first, and the partial results are merged in
    partition order.
    """
    max_groups = _GROUPS_IN_MEMORY

    def reduce_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = {}

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            columns = list(zip(*((*key, result) for key, result in partials.items())))
            partials.clear()
            return pa.record_batch(list(map(list, columns)), schema)

        for chunk in chunks:
            for *key_fields, value in zip(
                *(column.to_pylist() for column in chunk.columns)
            ):
                key = tuple(key_fields)
                partials[key] = (
                    reducer(partials[key], value) if key in partials else value
                )
            if len(partials) >= max_groups:
                yield flush(chunk.schema)
        if partials:
            yield flush(chunk.schema)

    values_df = rows.filter(isnotnull(value_col))
    if order:
        values_df = values_df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
    values_df = values_df.select(*keys, value_col)
    partial_df = values_df.mapInArrow(reduce_partition, values_df.schema.toNullable())
    final_agg = reduce_small_group(
        value_col, values_df.schema[value_col].dataType, reducer, order="turn"
    )
    return (
        partial_df.withColumn("turn", monotonically_increasing_id())
        .groupBy(*keys)
        .agg(final_agg)
    )


def reduce_small_group(
    value_col: str, data_type: DataType, reducer: Reducer, order: str
) -> Column:
    """Return an aggregate that reduces a group known to be small, such as the panes of a window."""
    reduce_udf = udf(lambda values: reduce(reducer, values), data_type, useArrow=True)
    return reduce_udf(
        sort_array(collect_list(struct(order, value_col)))[value_col]
    ).alias(value_col)
