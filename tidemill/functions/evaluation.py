"""Helpers for controlling when Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive column once per row, regardless of downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which repeats a full parse
    for every reference to its result. Filters on a generator's output cannot be pushed below it,
    while filters on other columns are still pushed down to the scan.
    """
    return explode(array(column))
