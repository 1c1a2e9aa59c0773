"""Strict parsing of JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64

from tidemill.functions.evaluation import evaluate_once
from tidemill.operators.messages import decode

# JSON allows duplicate keys, with the last value taking precedence. Spark rejects them by default.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"


def parse_json_records(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into a variant ``record``, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
    second element only if exactly one complete value precedes it.
    """
    for key, value in JSON_SETTINGS.items():
        if df.sparkSession.conf.get(key) != value:
            raise ValueError(f"parsing JSON records needs {key}={value}")
    sentinel = xxhash64(text_col)
    wrapped_json = concat(
        lit("["), text_col, lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = get("sealed", 1).try_cast("bigint") == sentinel
    record = when(
        is_single_value & col(text_col).rlike(_OBJECT_START_PATTERN), get("sealed", 0)
    )
    return (
        df.withColumn(
            "sealed", from_json(wrapped_json, "array<variant>", _STRICT_JSON_OPTIONS)
        )
        .withColumn("record", evaluate_once(record))
        .drop("sealed")
    )


def parse_json_events(events: DataFrame) -> DataFrame:
    """Parse event payloads into ``record`` and keep only those that are valid JSON objects."""
    return parse_json_records(decode(events, "text"), "text").filter(
        col("record").isNotNull()
    )
