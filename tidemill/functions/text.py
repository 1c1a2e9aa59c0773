"""Column expressions for decoding text, splitting it into lines and words, and parsing numbers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    collect_list,
    lit,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    try_validate_utf8,
    when,
)

# Matches a decimal number. Spark's cast alone would also accept NaN, Infinity, 0x1p3 and 1f.
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_NUMBER = rf"\A[\x00-\x20]*+{_DECIMAL}[\x00-\x20]*+\z"
NUMBER_WORD = rf"[\x00-\x1f]*+{_DECIMAL}[\x00-\x1f]*+"
_NUMBER_WORDS = rf"\A{NUMBER_WORD}(?: {NUMBER_WORD})*+ *+\z"


def payload_text(payload: Column) -> Column:
    """Decode bytes as UTF-8. Invalid input returns null rather than replacement characters."""
    return try_validate_utf8(payload.cast("string"))


def text_lines(text: Column) -> Column:
    """Split text into lines using universal newlines.

    Lines end at CRLF, LF or CR. A trailing line terminator does not produce an extra empty line.
    """
    normalised = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    lines = split(normalised, "\n")
    is_last_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    return when(is_last_empty, F.slice(lines, 1, size(lines) - 1)).otherwise(lines)


def split_part(text: Column, separator: str, position: int) -> Column:
    """Return the part at the 1-based ``position`` without splitting the whole string.

    Returns the last part if there are fewer than ``position`` parts.
    """
    return substring_index(substring_index(text, separator, position), separator, -1)


def words(line: Column) -> Column:
    """Split a line on single spaces, returning null if it has no words.

    Leading and interior empty strings count as words but trailing ones do not, so an empty line has
    one empty word and a line of only spaces has none.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " "))


def is_finite(value: Column) -> Column:
    """Return whether a double is finite. NaN fails because Spark orders it above all values."""
    return F.abs(value) <= sys.float_info.max


def number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace. Returns null if invalid."""
    value = text.try_cast("double")
    return when(is_finite(value) & text.rlike(_NUMBER), value)


def numbers(line: Column) -> Column:
    """Parse a line into an array of doubles, returning null if any word is not a valid `number`."""
    values = words(line).try_cast("array<double>")
    all_finite = is_finite(array_min(values)) & is_finite(array_max(values))
    return when(all_finite & line.rlike(_NUMBER_WORDS), values)


def concat_ordered(text: Column, sort_key: Column, separator: str) -> Column:
    """Return an aggregate that concatenates a group's strings in ascending ``sort_key`` order."""
    entries = collect_list(struct(sort_key.alias("order"), text.alias("text")))
    return array_join(sort_array(entries)["text"], separator)
