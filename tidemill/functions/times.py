"""Timestamp arithmetic, parsing and formatting."""

from __future__ import annotations

from datetime import UTC, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60

# Sensor boards and elevators report timestamps in local time (UTC+8).
DEVICE_ZONE = timezone(timedelta(hours=8))

# Matches exactly yyyy-MM-dd HH:mm:ss. Does not check that the date is a valid calendar date.
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned interval of length ``seconds``."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def parse_time(text: Column, zone: timezone = UTC) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp in ``zone``, returning null if invalid."""
    return when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), parse_validated_time(text, zone)
    )


def parse_validated_time(text: Column, zone: timezone) -> Column:
    """Like `parse_time`, but assumes the text already matches `TIMESTAMP_PATTERN`."""
    seconds = (text.try_cast("timestamp_ntz") - expr(_EPOCH)).cast("bigint")
    return timestamp_seconds(seconds - int(zone.utcoffset(None).total_seconds()))


def format_utc(time: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, e.g. ``2024-02-29T15:30:10Z``."""
    utc_time = expr(_EPOCH) + expr("INTERVAL 1 SECOND") * unix_seconds(time)
    return concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z"))
