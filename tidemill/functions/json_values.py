"""Helpers for extracting typed fields from JSON variants and updating raw JSON strings."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    try_element_at,
    variant_get,
    when,
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BETWEEN_COMMAS = rf'(?:{_STRING}|[^",]++)++'
_NON_BRACKET_TOKEN = rf'{_STRING}|[^"\[\]{{}}]++'
_LAST_STRING_VALUE = rf"\A\s*+:\s*+{_STRING}\s*+}}\s*+\z"
_WHITESPACE = " \t\r\n"

# Maps each non-numeric SQL type to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return when(
        value.isNotNull(), coalesce(try_element_at(type_map, sql_type), lit("number"))
    )


def json_fields(record: Column) -> Column:
    """Return the top-level fields of a variant object as a map of variants."""
    return record.cast("map<string, variant>")


def string_field(record: Column, name: str) -> Column:
    """Return a field of a variant object, or null if it is not a JSON string."""
    return _typed_field(record, name, "string", "STRING")


def integer_field(record: Column, name: str) -> Column:
    """Return a field of a variant object, or null if it is not an integer literal."""
    return _typed_field(record, name, "bigint", "BIGINT")


def number_field(record: Column, name: str) -> Column:
    """Return a field of a variant object, or null if it is not a JSON number."""
    return _typed_field(record, name, "double", "BIGINT", "DECIMAL", "DOUBLE")


def _typed_field(
    record: Column, name: str, result_type: str, *accepted_types: str
) -> Column:
    value = variant_get(record, f"$.{name}", "variant")
    sql_type = substring_index(schema_of_variant(value), "(", 1)
    return when(sql_type.isin(*accepted_types), value.try_cast(result_type))


def overwrite_last_field(text: Column, name: str, value: Column) -> Column:
    """Replace everything after the last comma with a string field and a closing brace.

    Returns null if there is no comma. The text is not parsed, so the result may not be valid JSON.
    ``value`` must not require escaping.
    """
    prefix_len = length(text) - length(substring_index(text, ",", -1))
    return when(
        prefix_len > 0, concat(left(text, prefix_len), _closing_field(name, value))
    )


def set_field(text: Column, name: str, value: Column) -> Column:
    """Append a string field to a valid JSON object, removing existing fields with that name.

    Other fields are copied verbatim, which preserves numbers that no SQL type can represent.
    ``value`` must not require escaping.
    """
    # Fast path: the name first appears as the last field, with no escape sequences before it.
    quoted = json.dumps(name)
    prefix = substring_index(text, quoted, 1)
    is_last = substr(text, length(prefix) + len(quoted) + 1).rlike(_LAST_STRING_VALUE)
    others = when(is_last & ~prefix.contains("\\"), prefix).otherwise(
        _fields_except(text, name)
    )
    return concat(others, _closing_field(name, value))


def _fields_except(text: Column, name: str) -> Column:
    """Return an opening brace and all top-level fields except ``name``, each ending in a comma."""
    trimmed = btrim(text, lit(_WHITESPACE))
    body = btrim(substring(trimmed, 2, length(trimmed) - 2), lit(_WHITESPACE))
    name_pattern = "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in name)

    def make_state(depth: Column, dropping: Column, output: Column) -> Column:
        return struct(
            depth.alias("depth"), dropping.alias("dropping"), output.alias("kept")
        )

    def update_state(acc: Column, segment: Column) -> Column:
        # A segment at depth zero starts a top-level field; nested ones continue the previous field.
        matches_name = segment.rlike(rf'\A\s*+"{name_pattern}"')
        dropping = when(acc["depth"] == 0, matches_name).otherwise(acc["dropping"])
        suffix = when(dropping, "").otherwise(concat(segment, lit(",")))
        depth = acc["depth"] + _bracket_depth_delta(segment)
        return make_state(depth, dropping, concat(acc["kept"], suffix))

    segments = regexp_extract_all(body, lit(_BETWEEN_COMMAS), 0)
    return aggregate(segments, make_state(lit(0), lit(False), lit("{")), update_state)[
        "kept"
    ]


def _bracket_depth_delta(segment: Column) -> Column:
    brackets = regexp_replace(segment, _NON_BRACKET_TOKEN, "")
    delta = 2 * length(translate(brackets, "]}", "")) - length(brackets)
    return when(segment.rlike(r"[\[\]{}]"), delta).otherwise(0)


def _closing_field(name: str, value: Column) -> Column:
    return concat(lit(f'{json.dumps(name)}:"'), value, lit('"}'))
