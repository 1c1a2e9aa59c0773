"""Parsing of sensor lines, e.g. ``2024-03-01 00:07:41, 27.4 55.0, cpu:31.2 mem:58.9 disk:40.3``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timezone
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    is_valid_utf8,
    isnotnull,
    isnull,
    raise_error,
    size,
    split,
    substring_index,
    when,
)

from tidemill.functions.evaluation import evaluate_once
from tidemill.functions.text import NUMBER_WORD, is_finite, split_part
from tidemill.functions.times import (
    TIMESTAMP_PATTERN,
    DEVICE_ZONE,
    parse_validated_time,
)
from tidemill.sources.layouts import MESSAGE_KEY

LOAD_MEASURES = ("cpu", "memory", "disk")
MEASURES = ("temp", "humidity", *LOAD_MEASURES)
MEASURE_COLUMNS = ", ".join(f"{name} double" for name in MEASURES)

# Patterns for the consecutive fields of a line. Tags and extra tokens are not validated.
_FIELD_END = r"(?![^ ,])"
_LOAD_FIELD = rf" [^ ,:]*+:{NUMBER_WORD}(?::[^ ,]*+)?+{_FIELD_END}"
_FIELD_PATTERNS = {
    "time": rf"\A{TIMESTAMP_PATTERN},",
    "temp": rf"[^ ,]*+ {NUMBER_WORD}{_FIELD_END}",
    "humidity": rf" {NUMBER_WORD}{_FIELD_END}",
    "cpu": rf"[^,]*+,[^ ,]*+{_LOAD_FIELD}",
    "memory": _LOAD_FIELD,
    "disk": _LOAD_FIELD,
}

# Fast path: nearly all lines match this format and can skip per-field validation.
_PLAIN_NUMBER = r"-?+\d{1,9}+(?:\.\d++)?+"
_PLAIN_LINE = rf"\A{TIMESTAMP_PATTERN},\w*+(?: {_PLAIN_NUMBER}){{2}}+,\w*+(?: \w*+:{_PLAIN_NUMBER}){{3}}+\s*+\z"


def parse_sensor_messages(
    messages: DataFrame, strict: bool = False, zone: timezone = DEVICE_ZONE
) -> DataFrame:
    """Parse each payload into ``reading_time``, the `MEASURES` and a rejection ``reason``.

    The reason is null for a valid reading, and only then are the other columns meaningful.
    Otherwise it is the first failed check: ``missing``, ``encoding``, ``sections``, ``time`` or the
    name of an invalid measure. In strict mode, an invalid payload fails the query instead.
    """
    text = col("text")
    climate = split_part(text, ",", 2)
    load = split_part(text, ",", 3)
    fields = [split_part(climate, " ", position) for position in (2, 3)]
    fields += [
        split_part(split_part(load, " ", position), ":", 2) for position in (2, 3, 4)
    ]
    values = {
        name: field.try_cast("double")
        for name, field in zip(MEASURES, fields, strict=True)
    }

    needs_validation = isnull("reading_time") | ~text.rlike(_PLAIN_LINE)
    parsed_df = (
        messages.withColumn("text", col("payload").cast("string"))
        .withColumn(
            "reading_time", parse_validated_time(substring_index(text, ",", 1), zone)
        )
        .withColumn(
            "reason",
            evaluate_once(when(needs_validation, _first_reject_reason(text, values))),
        )
        .withColumns(values)
        .drop("text")
    )
    if not strict:
        return parsed_df
    error_message = format_string(
        "bad sensor message (%s) at %s/%d/%d", "reason", *MESSAGE_KEY
    )
    reason = col("reason")
    return parsed_df.withColumn(
        "reason", when(reason.isNotNull(), raise_error(error_message)).otherwise(reason)
    )


def _first_reject_reason(text: Column, values: Mapping[str, Column]) -> Column:
    in_range = {"time": isnotnull("reading_time")}
    in_range |= {name: is_finite(value) for name, value in values.items()}
    reason = (
        when(text.isNull(), "missing")
        .when(~is_valid_utf8(text), "encoding")
        .when(size(split(text, ",", 3)) < 3, "sections")
    )
    for name, prefix_pattern in zip(
        _FIELD_PATTERNS, accumulate(_FIELD_PATTERNS.values())
    ):
        reason = reason.when(~(text.rlike(prefix_pattern) & in_range[name]), name)
    return reason


def parse_valid_readings(messages: DataFrame) -> DataFrame:
    """Parse sensor messages and keep only the valid readings."""
    return (
        parse_sensor_messages(messages)
        .filter(isnull("reason"))
        .drop("payload", "reason")
    )


def parse_device_readings(messages: DataFrame) -> DataFrame:
    """Return the valid readings that have a message key, with the key renamed to ``device``."""
    keyed_df = messages.filter(col("msg_key").isNotNull())
    return parse_valid_readings(keyed_df).withColumnRenamed("msg_key", "device")
