"""Small recorded streams for tests. All data is synthetic, and much is deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import batched
from pathlib import Path
from time import sleep

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 2, 29, 15, 58, tzinfo=UTC)
SPAN_SECONDS = 400

_RECEIVED_AT_FIELD = ("received_at", pa.timestamp("us", "UTC"))
_ID = pa.int64()
_TEXT = pa.string()
_PAYLOAD = ("payload", pa.binary())
_POINT_FIELDS = [("line_id", _ID), _RECEIVED_AT_FIELD, ("line", _TEXT)]
_FILE_FIELDS = [("file_id", _ID), ("line_no", _ID), _RECEIVED_AT_FIELD, ("line", _TEXT)]
_MESSAGE_FIELDS = [
    *[("msg_offset", _ID), ("topic", _TEXT), ("shard_no", pa.int32())],
    *[_RECEIVED_AT_FIELD, ("msg_key", _TEXT), _PAYLOAD],
]
SCHEMAS = {
    "socket_lines": [
        ("line_id", _ID),
        _RECEIVED_AT_FIELD,
        ("sender", _TEXT),
        ("line", _TEXT),
    ],
    "topic_messages": _MESSAGE_FIELDS,
    "sensor_messages": _MESSAGE_FIELDS,
    "broker_deliveries": [
        *[
            ("delivery_id", _ID),
            _RECEIVED_AT_FIELD,
            ("transport", _TEXT),
            ("route", _TEXT),
        ],
        *[("message_id", _ID), ("redelivered", pa.bool_()), _PAYLOAD],
    ],
    "elevator_events": [
        ("record_id", _ID),
        _RECEIVED_AT_FIELD,
        ("agent", _TEXT),
        _PAYLOAD,
    ],
    "app_log_lines": _FILE_FIELDS,
    "regression_lines": _POINT_FIELDS,
    "cluster_train_lines": _FILE_FIELDS,
    "cluster_test_lines": _POINT_FIELDS,
    "initial_counts": [("word", _TEXT), ("total", _ID)],
    "initial_centers": [
        ("center_id", _ID),
        ("center_set", _TEXT),
        ("center", pa.list_(pa.float64())),
    ],
    "documents": [("doc_id", _ID), ("text", _TEXT)],
    "embeddings": [("vec_id", _ID), ("embedding", pa.list_(pa.float32()))],
}

EDGE_CASE_LINES = [
    *[
        None,
        "",
        " ",
        "   ",
        " a",
        "a  b",
        "a b   ",
        "hello world hello",
        "Hello HELLO",
        "a,b ,",
    ],
    *[
        "tab\tword \t",
        "no\u00a0break \u3000",
        "é e\u0301 門 😀 \uffff",
        "\"q\" 'q' back\\slash \\",
    ],
    *[
        "cr\rword lf\nword end\n",
        "nul\x00 \u2028 \x85",
        "\ufeffmark",
        "x" * 5000,
        "hello " * 9000,
    ],
]
EDGE_CASE_TEXTS = [*EDGE_CASE_LINES, "\n", "\r\n\r\n", "a\r\r\nb \n\n", "a\n\rb", "a"]
INVALID_BYTES = [
    b"\xff\xfe",
    b"cut \xe6\xb8",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
]
EDGE_CASE_NUMBERS = [
    *["1.", ".5", "+2", "-0", "5e-01", "1E2", "\t7\r\n", "\x001", "1e-999"],
    *["", ".", "NaN", "None", "inf", "-Infinity", "1e999"],
    *["1f", "2d", "0x1p3", "1_0", "1e", "\u0663"],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2024-03-01 00:04:05",
        "2000-01-01 00:00:00",
        "2024-03-10 02:30:00",
        "1500-03-01 12:00:00",
    ],
    *[
        "2024-02-30 10:00:00",
        "2023-02-29 10:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
    ],
    *[
        "2024-2-29 10:00:00",
        "2024-02-29T10:00:00",
        " 2024-02-29 10:00:00",
        "2024-02-29 10:00:00\n",
    ],
    *["2024-13-01 10:00:00", "2024-02-29 10:00", "0000-01-01 10:00:00", ""],
]
EDGE_CASE_EVENTS = [
    *[
        "",
        "{}",
        " { } ",
        "[]",
        "null",
        "7",
        '"a,b"',
        "link lost, retrying",
        '{"liftId":"solo"}',
    ],
    *[
        '{"liftId":"a","floor":1} x',
        '{"liftId":"a"},{"floor":1}',
        '{"liftId":"a"}],[1',
        '{"a":1,}',
    ],
    *['{"a":NaN,"b":1}', "{'a':1,'b':2}", '{"a":01,"b":1}'],
    *['{"a":"x\ty","b":1}', '\ufeff{"a":1,"b":2}'],
    '{"liftId":"a","floor":3,"createTime":"2024-02-29 2',
    '{"liftId":"twice","liftId":"last","floor":1,"floor":"B1","n":{"k":1,"k":2}}',
    '{"liftId":7,"LIFTID":"upper","":0,"fault":true}',
    '{"liftId":"types","floor":2.5,"direction":1,"door":["open"],"loadKg":"9","fault":{"a":1}}',
    '{"liftId":"whole","floor":-2,"loadKg":12,"fault":"","note":"a, b: {c} [d] \\" \\\\"}',
    '{"liftId":"","floor":1e1,"loadKg":1.5e2,"fault":"E1,\\u00e9"}',
    '{"createTime":1,"calls":[1,{"createTime":2},[3]],"m":{"a":1,"createTime":"x"},"z":null}',
    '{"\\u0063reateTi\\u006De":{"a":[1,2]},"createTime":[",","}"],"createtime":"kept"}',
    '\n{\n  "liftId" : "spaced" ,\r\n  "createTime" : "" ,\t"big": 1234567890'
    + "0" * 40
    + " }\n",
    json.dumps({"liftId": "long", "note": '\\"' * 5000, "calls": list(range(500))}),
]
EDGE_CASE_LOG_LINES = [
    *[
        "",
        " ,  x:y",
        " , ",
        "no match",
        "2024-02-29 15:59:0",
        "2024-02-29 15:59:00.1 INFO a: dot",
    ],
    *[
        "\tat app.Worker.run(line 86)",
        "app.Fault: lane closed",
        "1" * 3000,
        "1-" * 1500 + " x",
    ],
    "[out-0] x9-2024-02-29 15:59:00,1 INFO a.b:c",
    "2024-02-29 15:59:00,1 INFO still alive",
    "2024-02-29 15:59:00,1 info a: lower",
    "2024-02-29 15:59:00,1  a: no level",
    "2024-02-29 15:59:00, ERROR  padded : twice  twice: ",
    "2024-02-29 15:59:00,1 FATAL :",
    "2024-02-29 15:59:00,1 WARN cut\u2028here: b",
    "2024-02-29 15:59:00,1 WARN a: b\r\nc\x85d",
    "1 2,3 A first 2024-02-29 15:59:00,1 ERROR a: second",
    "2024-02-29 15:59:00,1 INFO a: " + "ab " * 20000,
    *[f"{time},7 ERROR clock: odd" for time in EDGE_CASE_TIMESTAMPS],
]
ROUTES = [
    *[
        "plant/hall1/status",
        "plant/hall1/status",
        "stat",
        "stat",
        "Stat",
        "plant/hall1",
        "#",
        "",
    ],
    *[
        "plant//status",
        "plant/hall2/status",
        "plant/hall1/status/",
        "plant/hall10/x",
        "$SYS/load",
    ],
    *["/plant/hall1/status", "plant/hall1/", "plant/a/b/status", "plant/x/status\n"],
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_device_time(seconds: float) -> str:
    return f"{at(seconds + 8 * 3600):%Y-%m-%d %H:%M:%S}"


def sensor_line(time: str, temp=20, humidity=50, cpu=10, memory=30, disk=40) -> bytes:
    return f"{time}, {temp} {humidity}, cpu:{cpu} mem:{memory} disk:{disk}".encode()


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table, simulating a stream receiver."""
    schema = pa.schema(SCHEMAS[name])
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".draft")
    (table_dir / ".draft").rename(part_path)


def write_data(folder: Path, **tables: list[tuple]) -> str:
    """Write a data folder, with each table's rows shuffled across two files."""
    for name, rows in tables.items():
        shuffled = random.Random(0).sample(rows, len(rows))
        write_table(folder, name, shuffled[::2])
        write_table(folder, name, shuffled[1::2])
    return str(folder)


def write_in_time_order(folder: Path, **tables: list[tuple]) -> str:
    """Write each stream as up to three files in arrival order, ignoring batch boundaries."""
    for name, rows in tables.items():
        timestamp_index = pa.schema(SCHEMAS[name]).get_field_index("received_at")
        if timestamp_index < 0:
            write_table(folder, name, rows)
            continue
        timestamps = sorted({row[timestamp_index] for row in rows})
        for file_timestamps in batched(timestamps, len(timestamps) // 3 + 1):
            write_table(
                folder,
                name,
                [row for row in rows if row[timestamp_index] in file_timestamps],
            )
            sleep(0.01)
    return str(folder)


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "socket_lines": _make_socket_lines(rng),
        "topic_messages": _make_messages(
            rng, ["chat", "notes", "chat-retry"], _make_timed_payloads(rng)
        ),
        "sensor_messages": _make_sensor_messages(rng),
        "broker_deliveries": _make_deliveries(rng),
        "elevator_events": _make_elevator_events(rng),
        "app_log_lines": _make_log_lines(rng),
        "regression_lines": _make_regression_lines(rng),
        "cluster_train_lines": _make_training_lines(rng),
        "cluster_test_lines": _make_line_rows(
            rng, _make_cluster_lines(rng, 250) + _make_edge_case_point_lines(8) + [None]
        ),
        "initial_counts": [
            ("", 5),
            ("hello", 2**32),
            ("never", 9),
            ("a", 0),
            ("w1", 2**31 - 1),
        ],
        "initial_centers": _make_centers(rng),
        "documents": list(enumerate(EDGE_CASE_TEXTS)),
        "embeddings": _make_embeddings(rng),
    }


def _random_arrival_seconds(rng: random.Random) -> float:
    """Sample an arrival offset in seconds from a skewed distribution.

    A third of rows arrive within one second, many with equal timestamps. None arrive in [200, 260).
    """
    if rng.random() < 1 / 3:
        return rng.choice([60, 60.5, 60.999999])
    seconds = rng.randrange((SPAN_SECONDS - 60) * 4) / 4
    return seconds + 60 if seconds >= 200 else seconds


def _texts(rng: random.Random) -> list[str | None]:
    def sample_word() -> str:
        return "hello" if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.5))}"

    return EDGE_CASE_LINES * 2 + [
        " ".join(sample_word() for _ in range(rng.randint(1, 9))) for _ in range(250)
    ]


def _make_timed_payloads(rng: random.Random) -> list[tuple]:
    payloads = [text and text.encode() for text in _texts(rng)] + INVALID_BYTES
    return [
        (_random_arrival_seconds(rng), rng.choice(["room", None]), payload)
        for payload in payloads
    ]


def _make_line_rows(rng: random.Random, lines: list) -> list[tuple]:
    return [
        (line_id, at(_random_arrival_seconds(rng)), line)
        for line_id, line in enumerate(lines)
    ]


def _make_socket_lines(rng: random.Random) -> list[tuple]:
    events = [(_random_arrival_seconds(rng), text) for text in _texts(rng)]
    # Add gaps of exactly one minute and just over one minute, and a final row with no words.
    events += [
        (10, "gap"),
        (70, "gap"),
        (130.000001, "gap"),
        (345, "edge"),
        (405, None),
    ]
    senders = ["relay", "relay", "term", "", None]
    return [
        (n, at(seconds), rng.choice(senders), text)
        for n, (seconds, text) in enumerate(events)
    ]


def _make_messages(
    rng: random.Random, topics: list[str], events: list[tuple]
) -> list[tuple]:
    rows, offsets = [], {}
    for seconds, key, payload in sorted(events, key=lambda row: row[0]):
        shard = rng.choice(topics), rng.randrange(2)
        offsets[shard] = offsets.get(shard, 2**32) + rng.choice([1, 1, 1, 1, 3])
        rows.append((offsets[shard], *shard, at(seconds), key, payload))
    return rows + rows[::7] + [rows[len(rows) // 2]] * 30


def _make_sensor_messages(rng: random.Random) -> list[tuple]:
    keys = ["gateway", "gateway", "node", "NODE", "", None]
    events = []
    for _ in range(500):
        seconds = _random_arrival_seconds(rng)
        humidity, cpu, memory, disk = (rng.randrange(1000) / 10 for _ in range(4))
        temp = f"{15 + 0.2 * cpu + 0.1 * memory + rng.gauss(0, 1):.1f}"
        device_time = format_device_time(
            seconds - rng.choice([0] * 6 + [59, 60, 61, 62, 90000])
        )
        payload = sensor_line(device_time, temp, humidity, cpu, memory, disk)
        events.append((seconds, rng.choice(keys), payload))

    start_time = format_device_time(0)
    edge_case_payloads = [
        None,
        b"",
        b"a,b",
        *INVALID_BYTES,
        *map(sensor_line, EDGE_CASE_TIMESTAMPS),
    ]
    edge_case_payloads += [
        sensor_line(start_time, temp=number) for number in EDGE_CASE_NUMBERS
    ]
    edge_case_payloads += [
        sensor_line(start_time, **{metric: "?"})
        for metric in ("humidity", "cpu", "memory", "disk")
    ]
    for readings in (
        *["env 1 2 3,sys a:4:x :5 c:6 net:7,fw 2", "溫 1 2, a:4 b:5 c:6\r\n", ","],
        *[
            "  1 2, a:4 b:5 c:6",
            " 1 2, a:4 b=5 c:6",
            " 1 2, a:4 b:5",
            " 1, a:4 b:5 c:6",
        ],
    ):
        edge_case_payloads.append(f"{start_time},{readings}".encode())
    events += [
        (_random_arrival_seconds(rng), rng.choice(keys), payload)
        for payload in edge_case_payloads
    ]
    # Add gaps of exactly two minutes and just over two minutes, and a final row with no device key.
    events += [(seconds, "quiet", None) for seconds in (0, 120, 240.000001)]
    events += [(290, "edge", None), (410, None, None)]
    return _make_messages(rng, ["status-east", "status-west", "status-lab"], events)


def _make_deliveries(rng: random.Random) -> list[tuple]:
    rows = []
    for index, (seconds, _, payload) in enumerate(_make_timed_payloads(rng) * 3):
        route = rng.choice(["mqtt", "amqp"]), rng.choice(ROUTES)
        message_id = rng.choice([None, 1, rng.randrange(40)])
        rows.append(
            (-index, at(seconds), *route, message_id, rng.random() < 0.5, payload)
        )
    return rows


def _make_elevator_events(rng: random.Random) -> list[tuple]:
    events = [
        (_random_arrival_seconds(rng), payload) for payload in (None, *INVALID_BYTES)
    ]
    events += [
        (_random_arrival_seconds(rng), text.encode()) for text in EDGE_CASE_EVENTS
    ]
    for create_time in [*EDGE_CASE_TIMESTAMPS, *[None] * 150]:
        seconds = _random_arrival_seconds(rng)
        record = {
            "liftId": rng.choice(["atrium", "atrium", "Atrium", "north"]),
            "floor": rng.choice([0, 7, "B1", None]),
            "direction": "up",
            "loadKg": rng.randrange(900) / 2,
            "fault": rng.choice([None] * 6 + ["E2", "E10", "e2"]),
            "createTime": create_time,
        }
        if create_time is None:
            record["createTime"] = format_device_time(seconds - rng.randint(-20, 80))
        events.append((seconds, json.dumps(record).encode()))
    agents = ["one", "two", "", None]
    return [
        (n, at(seconds), rng.choice(agents), body)
        for n, (seconds, body) in enumerate(events)
    ]


def _make_log_lines(rng: random.Random) -> list[tuple]:
    lines = EDGE_CASE_LOG_LINES * 2 + ["\tat app.Router.call(line 7)"] * 80
    for _ in range(200):
        logged_at = at(_random_arrival_seconds(rng) - rng.choice([0, 0, 0, 150000]))
        level = rng.choice(["INFO", "WARN", "ERROR", "FATAL"])
        source = rng.choice("aab")
        message = f"app.{source}: lane {source} lane slow"
        lines.append(f"{logged_at:%Y-%m-%d %H:%M:%S},215 {level} {message}")
    rng.shuffle(lines)
    file_ids = [rng.choice([0, 0, 0, 1, 2, 3, 4, 5]) for _ in lines]
    indexed_lines = enumerate(zip(file_ids, lines))
    return [
        (file_id, 3 * n - 20, at(70 * file_id + n % 5), line)
        for n, (file_id, line) in indexed_lines
    ]


def _make_edge_case_point_lines(dimensions: int) -> list[str]:
    padding = " 0.25" * (dimensions - 1)
    return [
        *[
            "",
            ",",
            "1,",
            "1, ",
            f"1 0.5{padding}",
            f"1, 0.5{padding}",
            f"1,0.5 {padding}",
            f"1,{padding}",
        ],
        *[
            f"1,0.5{padding}  ",
            f" 1 ,0.5{padding},checked",
            f"1,0.5{padding} 1",
            "1,1" + " 1" * 1500,
        ],
        *[f"{number},0.5{padding}" for number in EDGE_CASE_NUMBERS],
        *[f"1,{number}{padding}" for number in EDGE_CASE_NUMBERS if number != "1E2"],
    ]


def _make_regression_lines(rng: random.Random) -> list[tuple]:
    samples = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(400)]
    lines = [f"{2 * a - b + rng.gauss(0, 0.3):.4f},{a:.4f} {b:.4f}" for a, b in samples]
    return _make_line_rows(
        rng, [*lines, *_make_edge_case_point_lines(2), None, "3,0 0"]
    )


def _make_cluster_lines(rng: random.Random, count: int) -> list[str]:
    def make_line(cluster_id: int) -> str:
        features = (
            f"{4 * (cluster_id == d) + rng.gauss(0, 0.6):.3f}" for d in range(8)
        )
        return f"{rng.choice(['0', '1', '1.0', '2'])},{' '.join(features)}"

    return [make_line(rng.choice([0, 0, 1, 2, 3])) for _ in range(count)]


def _make_training_lines(rng: random.Random) -> list[tuple]:
    line_counts_by_arrival = {30: 300, 60: 40, 61: 1, 150: 280, 300: 200, 380: 220}
    edge_case_lines = _make_edge_case_point_lines(8)
    return [
        (seconds, line_no, at(seconds + rng.random() * 0.9), line)
        for seconds, count in line_counts_by_arrival.items()
        for line_no, line in enumerate(
            _make_cluster_lines(rng, count) + edge_case_lines * (count == 40)
        )
    ] + [(0, 0, at(100), "a batch without a vector")]


def _make_centers(rng: random.Random) -> list[tuple]:
    def sample_center(cluster_id: int) -> list[float]:
        return [2 * (cluster_id == d) + rng.gauss(0, 0.2) for d in range(8)]

    outlier_center = [90.0] * 8
    invalid_centers = [
        [],
        [1.0] * 3,
        [1.0] * 7,
        [float("nan")] * 8,
        [None] * 8,
        [float("inf")] * 8,
    ]
    center_sets = {
        "main": [*map(sample_center, range(4)), *invalid_centers],
        "stale": [sample_center(1), outlier_center, sample_center(0), outlier_center],
        "single": [outlier_center],
        "broken": invalid_centers,
    }
    rows = [
        (name, center) for name, centers in center_sets.items() for center in centers
    ]
    return [(100 - 3 * index, *row) for index, row in enumerate(rows)]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    valid_vectors = [
        [(n % 12 == d) + rng.gauss(0, 0.1) for d in range(64)] for n in range(120)
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        [None] * 64,
        [float("nan")] * 64,
        [float("-inf")] * 64,
    ]
    return list(enumerate([valid_vectors[0]] * 25 + invalid_vectors + valid_vectors))
