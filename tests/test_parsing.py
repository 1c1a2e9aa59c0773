"""Test column expressions and parsers on known cases, and fuzz them against plain Python.

The random and corrupted inputs are synthetic.
"""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_rows, run_duckdb_sql
from tests.odd_rows import (
    INVALID_BYTES,
    EDGE_CASE_EVENTS,
    EDGE_CASE_NUMBERS,
    at,
    sensor_line,
    write_data,
)
from tidemill.functions import json_values, text, times
from tidemill.functions.routes import matches_filter
from tidemill.operators.frames import create_small_df
from tidemill.operators.logs import DOCUMENT_FIELDS, parse_log_lines
from tidemill.operators.points import parse_points
from tidemill.operators.records import JSON_SETTINGS, parse_json_records
from tidemill.operators.sensors import MEASURES, parse_sensor_messages
from tidemill.plans.sensors.sql import READING_DOCUMENTS, REJECTED_SENSOR_MESSAGES
from tidemill.session import settings
from tidemill.sources.layouts import MESSAGE_KEY, MESSAGE_SCHEMA


def lines(spark, values, data_type="string"):
    return create_small_df(spark, zip(values), f"line {data_type}")


def apply(spark, column_fn, values, data_type="string") -> list:
    result_df = lines(spark, values, data_type).select(column_fn(F.col("line")))
    return [value for (value,) in collect_rows(result_df)]


def random_texts(tokens, count=3000, longest=9) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest))) for _ in range(count)
    ]


def test_word_split_keeps_only_leading_and_inner_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a b": ["", "a", "b"],
        "a b   ": ["a", "b"],
        "": [""],
        "   ": None,
    }
    assert apply(spark, text.words, cases) == list(cases.values())


def test_word_split_matches_python_reference(spark):
    samples = random_texts("  a\t\n é")
    assert [w or [] for w in apply(spark, text.words, samples)] == list(
        map(plain.words, samples)
    )


def test_line_split_matches_python_reference(spark):
    samples = random_texts("a \r\n")
    actual = apply(spark, text.text_lines, samples)
    assert [split_lines or [] for split_lines in actual] == [
        sample.splitlines() for sample in samples
    ]


def test_number_parsing_matches_python_reference(spark):
    samples = random_texts("0199..eE+- \tfdx") + EDGE_CASE_NUMBERS
    assert apply(spark, text.number, samples) == list(map(plain.number, samples))


def test_numbers_returns_null_if_any_token_is_invalid(spark):
    samples = random_texts(["1", "1", "2.", " ", " ", "-", "\t", "e999", "f", "NaN"])
    parsed_samples = [
        list(map(plain.number, plain.words(sample))) for sample in samples
    ]
    expected = [
        values if values and None not in values else None for values in parsed_samples
    ]
    assert apply(spark, text.numbers, samples) == expected


def test_invalid_utf8_decodes_to_null(spark):
    payloads = [*INVALID_BYTES, None, b"", "門😀".encode()]
    assert apply(spark, text.payload_text, payloads, "binary") == list(
        map(plain.text, payloads)
    )


def test_device_time_converts_to_utc_across_calendar_edge_cases(spark):
    cases = {
        "2016-05-01 03:04:05": "2016-04-30T19:04:05Z",
        "2024-03-01 00:04:05": "2024-02-29T16:04:05Z",
        "2024-01-01 07:59:59": "2023-12-31T23:59:59Z",
        # DST transitions in the session time zone: a skipped hour, then a repeated hour.
        "2024-03-10 10:30:00": "2024-03-10T02:30:00Z",
        "2024-11-03 12:45:00": "2024-11-03T04:45:00Z",
        "2023-02-29 00:00:00": None,
    }
    actual = apply(
        spark,
        lambda col: times.format_utc(times.parse_time(col, times.DEVICE_ZONE)),
        cases,
    )
    assert actual == list(cases.values())


def test_floor_time_aligns_pre_epoch_timestamps(spark):
    timestamps = [
        datetime.fromtimestamp(second, UTC) for second in (-3.5, -0.000001, 0, 2.999999)
    ]
    batch_starts = apply(
        spark,
        lambda col: unix_seconds(times.floor_time(col, 3)),
        timestamps,
        "timestamp",
    )
    assert batch_starts == [-6, -3, 0, 0]


def test_log_parser_matches_backtracking_regex(spark):
    pattern = re.compile(r"((\d*-)*\d*) ((\d*:)*\d*)(,\d*) ([A-Z]*) (.*)", re.ASCII)
    samples = random_texts(
        ["1", "-", " ", " ", ":", ", ", "A", "x"], count=20000, longest=14
    )

    def extract_fields(sample):
        match = pattern.search(sample)
        if match and ":" in match[7]:
            yield sample, *match.group(0, 1, 3, 6), match[7].partition(":")[0]

    entries_df = parse_log_lines(lines(spark, samples)).filter("reason IS NULL")
    expected = [entry for sample in samples for entry in extract_fields(sample)]
    assert len(expected) > 300
    assert collect_rows(entries_df.select("line", *DOCUMENT_FIELDS)) == expected


def test_log_parser_takes_linear_time_on_long_lines(spark):
    n = 1_000_000
    samples = ["11" * n, "1-" * n, " " + "1:" * n, " ,  a:" + "b " * n]
    reasons = collect_rows(parse_log_lines(lines(spark, samples)).select("reason"))
    assert reasons == [("no_match",)] * 3 + [(None,)]


def test_sensor_measures_are_parsed_by_position(spark):
    payload = sensor_line("2016-05-10 14:03:22", 25.3, 61.0, 12.5, 40.1, 71.0)
    messages_df = create_small_df(
        spark, [(1, "t", 0, at(0), None, payload)], MESSAGE_SCHEMA
    )
    parsed_df = parse_sensor_messages(messages_df)
    assert collect_rows(
        parsed_df.select(times.format_utc("reading_time"), *MEASURES, "reason")
    ) == [("2016-05-10T06:03:22Z", 25.3, 61.0, 12.5, 40.1, 71.0, None)]


def test_sensor_parser_matches_sql_reference_on_corrupted_payloads(spark, tmp_path):
    rng = random.Random(3)
    valid_payload = sensor_line("2024-02-29 23:58:00", 20.5, 50, 1.5, 30, 4)
    insertions = [
        b"",
        *(c.encode() for c in " ,:.-+e9x\t\n"),
        b"\xff",
        b"e999",
        b"9" * 400,
    ]

    def corrupt(payload: bytes) -> bytes:
        pos = rng.randrange(len(payload) + 1)
        return (
            payload[:pos] + rng.choice(insertions) + payload[pos + rng.randrange(3) :]
        )

    payloads = [
        corrupt(valid_payload if n % 2 else corrupt(valid_payload)) for n in range(6000)
    ]
    rows = [(n, "t", 0, at(0), None, payload) for n, payload in enumerate(payloads)]
    data_dir = write_data(tmp_path, sensor_messages=rows)
    parsed_df = parse_sensor_messages(create_small_df(spark, rows, MESSAGE_SCHEMA))

    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        *MESSAGE_KEY, "reason", "payload"
    )
    assert_same_rows(rejected_df, run_duckdb_sql(REJECTED_SENSOR_MESSAGES, data_dir)[1])
    columns = [*MESSAGE_KEY, *MEASURES, times.format_utc("reading_time")]
    valid_df = parsed_df.filter("reason IS NULL").select(*columns)
    assert_same_rows(valid_df, run_duckdb_sql(READING_DOCUMENTS, data_dir)[1])


@pytest.mark.parametrize("legacy, features", [(False, [2.0, 3.0]), (True, [2.0, 0.0])])
def test_legacy_point_parsing_zeroes_last_feature(spark, legacy, features):
    parsed_df = parse_points(lines(spark, ["1.0,2.0 3.0"]), 2, legacy_last_zero=legacy)
    assert collect_rows(parsed_df.select("status", "label", "features")) == [
        ("ok", 1.0, features)
    ]


def make_corrupted_events() -> list[str]:
    rng = random.Random(2)

    def corrupt(event: str) -> str:
        pos = rng.randrange(len(event) + 1)
        return (
            event[:pos]
            + rng.choice(["", *'{}[]",:\\ 0'])
            + event[pos + rng.randrange(3) :]
        )

    return EDGE_CASE_EVENTS + [
        corrupt(event) for event in EDGE_CASE_EVENTS[:-1] for _ in range(150)
    ]


def test_json_parser_accepts_exactly_the_strict_json_objects(spark):
    samples = make_corrupted_events()
    with settings(spark, JSON_SETTINGS):
        records_df = parse_json_records(lines(spark, samples), "line").filter(
            "record IS NOT NULL"
        )
        actual = collect_rows(records_df.select("line"))
    assert actual == [
        (sample,) for sample in samples if plain.parse_json_object(sample) is not None
    ]


def test_json_parser_requires_session_to_allow_duplicate_keys(spark):
    with pytest.raises(ValueError, match="allowDuplicateKeys"):
        parse_json_records(lines(spark, []), "line")


def test_set_field_preserves_other_fields(spark):
    samples = [
        s for s in make_corrupted_events() if plain.parse_json_object(s) is not None
    ]
    samples.append('{"huge":1e999,"half":"\\ud800","createTime":0}')
    actual = apply(
        spark, lambda col: json_values.set_field(col, "createTime", lit("T")), samples
    )
    for sample, updated_json in zip(samples, actual, strict=True):
        assert plain.parse_json_object(updated_json) == {
            **plain.parse_json_object(sample),
            "createTime": "T",
        }
        keys = [key for key, _ in json.loads(updated_json, object_pairs_hook=list)]
        assert keys.index("createTime") == len(keys) - 1


def test_overwrite_last_field_replaces_text_after_last_comma(spark):
    cases = {
        '{"a":1,"b":2}': '{"a":1,"at":"T"}',
        '{"é":"x,y"}': '{"é":"x,"at":"T"}',
        '{"a":1}': None,
    }
    actual = apply(
        spark, lambda col: json_values.overwrite_last_field(col, "at", lit("T")), cases
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    "topic_filter, matching, others",
    [
        ("a/+/c", ["a/b/c", "a//c"], ["a/c", "a/b/b/c", "a/b/c/", "A/b/c"]),
        ("a/#", ["a", "a/", "a/b/c"], ["ab", "/a"]),
        ("#", ["", "a/$b"], ["$SYS/load"]),
        ("+/load", ["/load"], ["$SYS/load"]),
        ("$SYS/#", ["$SYS/load"], ["SYS/load"]),
        ("a.b (1)", ["a.b (1)"], ["axb (1)", "a.b (1)\n"]),
    ],
)
def test_topic_filters(spark, topic_filter, matching, others):
    actual = apply(
        spark, lambda route: matches_filter(route, topic_filter), matching + others
    )
    assert actual == [True] * len(matching) + [False] * len(others)


@pytest.mark.parametrize("topic_filter", ["", "a/#/b", "a+", "a/b#"])
def test_rejects_malformed_topic_filters(spark, topic_filter):
    with pytest.raises(ValueError, match="not a topic filter"):
        matches_filter(F.col("route"), topic_filter)
