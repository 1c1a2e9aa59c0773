"""Row-by-row Python reference implementations of the parsers and models, to verify the jobs."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_BLANKS = "".join(map(chr, range(33)))


def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def grouped(rows: Iterable, key: Callable) -> dict:
    """Group rows by key, with the keys in ascending order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(sorted(groups.items(), key=lambda item: item[0]))


def floor(timestamp: datetime, seconds: int = 1) -> datetime:
    return datetime.fromtimestamp(
        timestamp.replace(microsecond=0).timestamp() // seconds * seconds, UTC
    )


def windows(timestamp: datetime) -> list[datetime]:
    return [
        floor(timestamp, 5) - timedelta(seconds=offset) for offset in range(0, 30, 5)
    ]


def text(payload: bytes | None) -> str | None:
    try:
        return None if payload is None else payload.decode()
    except UnicodeDecodeError:
        return None


def words(line: str | None) -> list[str]:
    tokens = [] if line is None else line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def number(piece: str) -> float | None:
    piece = piece.strip(_BLANKS)
    return (
        float(piece)
        if _NUMBER.fullmatch(piece) and math.isfinite(float(piece))
        else None
    )


def parse_json_object(body: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            body or "", parse_constant=reject_constant, parse_float=Decimal
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_sensor_readings(
    data_dir: str, distinct: bool = False
) -> list[SimpleNamespace]:
    rows = table(data_dir, "sensor_messages")
    if distinct:
        rows = {(row.topic, row.shard_no, row.msg_offset): row for row in rows}.values()
    readings = []
    for row in rows:
        try:
            timestamp, climate, load = (text(row.payload) or "").split(",")[:3]
            fields = climate.split(" ")[1:3] + [
                p.split(":")[1] for p in load.split(" ")[1:4]
            ]
            values = list(map(number, fields))
            row.temp, row.humidity, row.cpu, row.memory, row.disk = values
            is_canonical = (
                str(datetime.strptime(timestamp, "%Y-%m-%d %H:%M:%S")) == timestamp
            )
        except (ValueError, IndexError):
            continue
        if is_canonical and None not in values:
            row.y, row.x = row.temp, np.array([row.memory / 100, row.cpu / 100])
            readings.append(row)
    return readings


def vectors(
    data_dir: str, name: str, dimensions=8, last_zero=False
) -> list[SimpleNamespace]:
    valid_rows = []
    for row in table(data_dir, name):
        label, feature_text, *_ = f"{row.line or ''},".split(",")
        features = list(map(number, words(feature_text)))
        if len(features) == dimensions and None not in features:
            row.y, row.x = number(label), np.array(
                [*features[:-1], 0.0] if last_zero else features
            )
            valid_rows.append(row)
    return valid_rows


def points(
    data_dir: str, name: str, dimensions=8, last_zero=False
) -> list[SimpleNamespace]:
    return [
        row
        for row in vectors(data_dir, name, dimensions, last_zero)
        if row.y is not None
    ]


def run_gradient_descent(
    weights: np.ndarray, rows: list, step_size: float = 0.1
) -> tuple[np.ndarray, int]:
    x = np.array([row.x for row in rows])
    y = np.array([row.y for row in rows])
    with np.errstate(all="ignore"):
        for k in range(1, 51):
            step = step_size / math.sqrt(k) * ((x @ weights - y) @ x) / len(y)
            weights = weights - step
            if k >= 2 and np.linalg.norm(step) < 0.001 * max(
                1, np.linalg.norm(weights)
            ):
                break
    return weights, k


def sum_squared_errors(weights: np.ndarray, rows: list) -> float:
    with np.errstate(all="ignore"):
        return float(sum((row.y - row.x @ weights) ** 2 for row in rows))


def train_online_regression(
    rows: list, step_size: float = 0.1
) -> Iterator[SimpleNamespace]:
    weights = np.zeros(len(rows[0].x)) if rows else None
    for start, batch in grouped(rows, lambda row: floor(row.received_at)).items():
        prior_weights = weights
        weights, steps = run_gradient_descent(prior_weights, batch, step_size)
        yield SimpleNamespace(
            start=start,
            rows=batch,
            n=len(batch),
            steps=steps,
            prior=prior_weights,
            weights=weights,
            prior_sse=sum_squared_errors(prior_weights, batch),
            sse=sum_squared_errors(weights, batch),
        )


def load_center_sets(data_dir: str) -> dict[str, dict[int, np.ndarray]]:
    valid_rows = [
        row
        for row in table(data_dir, "initial_centers")
        if len(row.center) == 8
        and all(c is not None and math.isfinite(c) for c in row.center)
    ]
    valid_rows.sort(key=lambda row: row.center_id)
    return {
        name: {row.center_id: np.array(row.center) for row in rows}
        for name, rows in grouped(valid_rows, lambda row: row.center_set).items()
    }


def find_nearest_center(
    centers: dict[int, np.ndarray], x: np.ndarray
) -> tuple[float, int]:
    """Return the squared distance to the nearest centre, and its id."""
    return min(
        (float(np.cumsum((x - center) ** 2)[-1]), i) for i, center in centers.items()
    )


def update_clusters(
    model: SimpleNamespace, xs: list, decay=1.0, revive=True
) -> SimpleNamespace:
    centers = dict(model.centers)
    weights = {i: weight * decay for i, weight in model.weights.items()}
    members = grouped(xs, lambda x: find_nearest_center(model.centers, x)[1])
    for i, assigned in members.items():
        centers[i] = (weights[i] * centers[i] + sum(assigned)) / (
            weights[i] + len(assigned)
        )
        weights[i] += len(assigned)
    largest = max(weights, key=weights.get)
    smallest = min(weights, key=weights.get)
    roles = {}
    if revive and weights[smallest] < 1e-8 * weights[largest]:
        weights[largest] = weights[smallest] = (
            weights[largest] + weights[smallest]
        ) / 2
        split_center = centers[largest]
        centers[largest] = split_center + 1e-14 * np.maximum(abs(split_center), 1)
        centers[smallest] = split_center - 1e-14 * np.maximum(abs(split_center), 1)
        roles = {largest: "split", smallest: "revived"}
    return SimpleNamespace(
        centers=centers, weights=weights, members=members, roles=roles
    )


def init_cluster_model(centers: dict[int, np.ndarray]) -> SimpleNamespace:
    return SimpleNamespace(
        centers=centers, weights=dict.fromkeys(centers, 0.0), start=None
    )


def train_online_kmeans(
    data_dir: str, centers: dict, last_zero=False, **rule
) -> list[SimpleNamespace]:
    """Return the initial model and the model after each training batch."""
    versions = [init_cluster_model(centers)]
    train_rows = vectors(data_dir, "cluster_train_lines", last_zero=last_zero)
    for start, batch in grouped(train_rows, lambda row: floor(row.received_at)).items():
        versions.append(update_clusters(versions[-1], [row.x for row in batch], **rule))
        versions[-1].start = start
    return versions


def run_kmeans(centers: dict, xs: list, iterations: int) -> dict[int, np.ndarray]:
    for _ in range(iterations):
        centers = update_clusters(init_cluster_model(centers), xs, revive=False).centers
    return centers
