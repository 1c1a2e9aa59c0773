"""MQTT and AMQP sources. Spark has no built-in reader for them, so a connector must be installed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.layouts import DELIVERY_SCHEMA


def read_delivery_stream(
    spark: SparkSession, format: str, options: Mapping[str, str | None]
) -> DataFrame:
    """Stream from a connector that produces `DELIVERY_SCHEMA`. Options set to None are omitted."""
    reader_options = {key: value for key, value in options.items() if value is not None}
    return (
        spark.readStream.format(format)
        .schema(DELIVERY_SCHEMA)
        .options(**reader_options)
        .load()
    )
