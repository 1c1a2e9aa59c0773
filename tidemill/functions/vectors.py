"""Vector operations on arrays of doubles."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, zip_with


def vector_to_columns(vector: str, *names: str) -> list[Column]:
    """Expand an array column into one named column per element."""
    return [get(vector, position).alias(name) for position, name in enumerate(names)]


def dot(left: Column, right: Column, dimensions: int) -> Column:
    """Return the dot product, unrolled so that Spark can use code generation."""
    return reduce(add, (left[i] * right[i] for i in range(dimensions)))


def squared_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
