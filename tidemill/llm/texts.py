"""Shared text and UDF helpers. Null text is treated as empty, and words split on ASCII whitespace.

Text is passed to Python as UTF-8 bytes because ``bytes.split`` uses exactly those word boundaries
and ``bytes.lower`` lowercases only ASCII letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_WORDS_HELD = 1 << 18


def utf8(text: str | Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def word_count(text: str | Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def limit_python_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def apply_arrow_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result: str,
    *columns: Column,
) -> Column:
    """Apply a UDF that takes one Arrow array per column and returns an array of type ``result``."""
    limit_python_batches(spark)
    return arrow_udf(function, result)(*columns)


def apply_batch_udf(
    spark: SparkSession,
    function: Callable[..., Iterable],
    result: str,
    *columns: Column,
) -> Column:
    """Apply a UDF that takes one list per column and returns a value of type ``result`` per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result))

    def apply(*arrays: pa.Array) -> pa.Array:
        values = (array.to_numpy(zero_copy_only=False).tolist() for array in arrays)
        return pa.array(function(*values), arrow_type)

    return apply_arrow_udf(spark, apply, result, *columns)


def apply_row_udf(
    spark: SparkSession, function: Callable, result: str, *columns: Column
) -> Column:
    """Row-wise variant of `apply_batch_udf`, for when one document is enough work per call."""
    return apply_batch_udf(
        spark, lambda *values: list(map(function, *values)), result, *columns
    )


def count_words(
    docs: DataFrame, extract_words: Callable[[bytes], Iterable[bytes]], group: Column
) -> DataFrame:
    """Return exact counts of the words produced by ``extract_words`` as ``(group, word, n)``.

    Each task pre-aggregates a bounded number of distinct words at a time, and Spark sums the
    partial counts.
    """
    limit_python_batches(docs.sparkSession)

    def flush_counts(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"group": pa.string(), "word": pa.binary(), "n": pa.int64()})
        while counts:
            group_key, counter = counts.popitem()
            yield pa.record_batch(
                [[group_key] * len(counter), list(counter), list(counter.values())],
                schema,
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for group_key, text in zip(
                batch["group"].to_pylist(), batch["text"].to_pylist()
            ):
                counts.setdefault(group_key, Counter()).update(extract_words(text))
            if sum(map(len, counts.values())) > _WORDS_HELD:
                yield from flush_counts(counts)
        yield from flush_counts(counts)

    return (
        docs.select(group.cast("string").alias("group"), utf8("text").alias("text"))
        .mapInArrow(aggregate_partition, "group string, word binary, n bigint")
        .groupBy("group", "word")
        .agg(F.sum("n").alias("n"))
    )
