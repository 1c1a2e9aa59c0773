"""Result checks against brute-force references for queries that cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tests import brute_force as plain
from tests.helpers import assert_same_rows, run_duckdb_sql
from tidemill.plans.brokers import quality
from tidemill.plans.clustering import offline, online, profiles
from tidemill.plans.elevators import indexing
from tidemill.plans.logs.sql import REJECTED_LOG_LINES
from tidemill.plans.regression import history, points, temperature
from tidemill.plans.sensors import devices, summaries
from tidemill.plans.sensors.sql import REJECTED_SENSOR_MESSAGES
from tidemill.plans.words import custom, estimates

RESULT_CHECKS: dict[Callable, Callable[[list[tuple], str], None]] = {}


def register_check(query: Callable):
    """Register an assertion function that takes the query's rows and the data directory."""
    return lambda check: RESULT_CHECKS.setdefault(query, check)


def register_expected_rows(query: Callable):
    """Register a function that takes the data directory and yields the query's expected rows."""

    def register(expected_fn):
        register_check(query)(
            lambda rows, data_dir: assert_same_rows(rows, expected_fn(data_dir))
        )
        return expected_fn

    return register


def _load_regression_points(data_dir, last_zero=False):
    return plain.points(data_dir, "regression_lines", 2, last_zero)


def _message_key(reading):
    return reading.topic, reading.shard_no, reading.msg_offset


def _arrival_minute(row):
    return plain.floor(row.received_at, 60)


@register_expected_rows(points.socket_point_regression)
def predictions_after_each_batch(data_dir, last_zero=False):
    for v in plain.train_online_regression(
        _load_regression_points(data_dir, last_zero)
    ):
        yield from (
            (p.line_id, v.start, p.y, p.x @ v.weights, v.sse / v.n) for p in v.rows
        )


@register_expected_rows(points.legacy_point_regression)
def predictions_without_the_last_feature(data_dir):
    return predictions_after_each_batch(data_dir, last_zero=True)


@register_expected_rows(points.regression_model_history)
def linear_versions(data_dir):
    n = sse = 0
    for v in plain.train_online_regression(_load_regression_points(data_dir)):
        n, sse = n + v.n, sse + v.sse
        yield v.start, v.n, v.steps, *v.weights, v.sse, sse / n


@register_expected_rows(points.regression_drift_windows)
def errors_per_window(data_dir):
    versions = plain.train_online_regression(_load_regression_points(data_dir))
    window_versions = ((start, v) for v in versions for start in plain.windows(v.start))
    for start, group in plain.grouped(window_versions, lambda pair: pair[0]).items():
        n = sum(v.n for _, v in group)
        yield start, n, sum(v.prior_sse for _, v in group) / n, sum(
            v.sse for _, v in group
        ) / n


@register_expected_rows(points.regression_step_sweep)
def models_per_step_size(data_dir):
    rows = _load_regression_points(data_dir)
    for step_size in (0.001, 0.01, 0.1, 0.3, 1000.0):
        versions = list(plain.train_online_regression(rows, step_size))
        if not versions:
            yield step_size, False, 0.0, 0.0, None
        elif all((abs(v.weights) <= 1e12).all() for v in versions):
            yield step_size, False, *versions[-1].weights, sum(
                v.prior_sse for v in versions
            ) / len(rows)
        else:
            yield step_size, True, None, None, None


@register_expected_rows(points.regression_full_refit)
def fits_of_all_points(data_dir):
    if rows := _load_regression_points(data_dir):
        ols_weights = np.linalg.lstsq([row.x for row in rows], [row.y for row in rows])[
            0
        ]
        gd_weights, _ = plain.run_gradient_descent(np.zeros(2), rows)
        for method, w in (("descent", gd_weights), ("least_squares", ols_weights)):
            yield method, len(rows), *w, plain.sum_squared_errors(w, rows) / len(rows)


@register_expected_rows(temperature.sensor_temperature_regression)
def temperature_versions(data_dir):
    for v in plain.train_online_regression(plain.parse_sensor_readings(data_dir)):
        yield v.start, v.n, *v.weights, v.sse / v.n


@register_expected_rows(temperature.sensor_temperature_predictions)
def predicted_temperatures(data_dir):
    for v in plain.train_online_regression(plain.parse_sensor_readings(data_dir)):
        yield from (
            (*_message_key(row), v.start, row.y, row.x @ v.weights) for row in v.rows
        )


@register_expected_rows(history.sensor_regression_all_features)
def standardised_versions(data_dir):
    if rows := plain.parse_sensor_readings(data_dir):
        x = np.array([[r.humidity, r.cpu, r.memory, r.disk] for r in rows])
        mean_temp = fmean(row.temp for row in rows)
        for row, scaled in zip(rows, (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)):
            row.x, row.y = scaled, row.temp - mean_temp
    for v in plain.train_online_regression(rows):
        yield v.start, v.n, *v.weights, v.sse / v.n


@register_expected_rows(temperature.sensor_regression_per_device)
def device_models(data_dir):
    keyed = (
        row for row in plain.parse_sensor_readings(data_dir) if row.msg_key is not None
    )
    for device, rows in plain.grouped(keyed, lambda row: row.msg_key).items():
        versions = list(plain.train_online_regression(rows))
        prior_mse = sum(v.prior_sse for v in versions) / len(rows)
        yield device, len(rows), len(versions), *versions[-1].weights, prior_mse


@register_expected_rows(temperature.sensor_cross_topic_scoring)
def scores_of_other_topics(data_dir):
    splits = plain.grouped(
        plain.parse_sensor_readings(data_dir), lambda row: row.topic == "status-east"
    )
    versions = list(plain.train_online_regression(splits.get(True, [])))

    def predict(row) -> float:
        n_available = bisect_right(versions, row.received_at, key=lambda v: v.start)
        return row.x @ versions[n_available - 1].weights if n_available else 0.0

    test_groups = plain.grouped(
        splits.get(False, []), lambda row: (row.topic, _arrival_minute(row))
    )
    for key, rows in test_groups.items():
        mse = fmean((row.y - predict(row)) ** 2 for row in rows)
        yield *key, len(rows), fmean(row.y for row in rows), fmean(
            map(predict, rows)
        ), mse


@register_expected_rows(temperature.sensor_residual_outliers)
def worst_predictions(data_dir):
    rows = plain.parse_sensor_readings(data_dir, distinct=True)
    for v in plain.train_online_regression(rows):
        for row in v.rows:
            row.prediction = row.x @ v.prior
    for minute, group in plain.grouped(rows, _arrival_minute).items():
        group.sort(key=lambda row: (-abs(row.y - row.prediction), _message_key(row)))
        for rank, row in enumerate(group[:10], 1):
            yield minute, rank, *_message_key(row), row.msg_key, row.y, row.prediction


@register_check(history.sensor_temperature_backtest)
def held_out_predictions(rows, data_dir):
    minutes = list(
        plain.grouped(
            plain.parse_sensor_readings(data_dir, distinct=True), _arrival_minute
        ).values()
    )
    split = math.ceil(4 * len(minutes) / 5)
    train_rows = sum(minutes[:split], [])
    test_rows = sum(minutes[split:], [])

    def build_features(r):
        return np.array([1, r.humidity, r.cpu, r.memory, r.disk])

    weights = (
        test_rows
        and np.linalg.lstsq(
            list(map(build_features, train_rows)), [r.temp for r in train_rows]
        )[0]
    )
    assert_same_rows(
        rows,
        ((*_message_key(r), r.temp, build_features(r) @ weights) for r in test_rows),
    )


def _train_main_model_versions(data_dir, **kwargs):
    return plain.train_online_kmeans(
        data_dir, plain.load_center_sets(data_dir)["main"], **kwargs
    )


def _explode_centers(centers):
    for center_id, center in centers.items():
        yield from ((center_id, dim, value) for dim, value in enumerate(center, 1))


def _score_points_on_arrival(data_dir, last_zero=False):
    versions = _train_main_model_versions(data_dir, last_zero=last_zero)
    for point in plain.points(data_dir, "cluster_test_lines", last_zero=last_zero):
        model = [
            v for v in versions if v.start is None or v.start <= point.received_at
        ][-1]
        point.cost, point.center_id = plain.find_nearest_center(model.centers, point.x)
        point.trained = model.start is not None
        yield point


@register_expected_rows(online.kmeans_train_and_score)
def clusters_on_arrival(data_dir):
    return ((p.line_id, p.y, p.center_id) for p in _score_points_on_arrival(data_dir))


@register_expected_rows(online.legacy_kmeans_scoring)
def clusters_without_the_last_feature(data_dir):
    return (
        (p.line_id, p.y, p.center_id)
        for p in _score_points_on_arrival(data_dir, last_zero=True)
    )


@register_expected_rows(online.kmeans_farthest_points)
def farthest_on_arrival(data_dir):
    scored = (point for point in _score_points_on_arrival(data_dir) if point.trained)
    for center_id, group in plain.grouped(
        scored, lambda point: point.center_id
    ).items():
        group.sort(key=lambda point: (-point.cost, point.line_id))
        for rank, point in enumerate(group[:20], 1):
            yield center_id, rank, point.line_id, math.sqrt(point.cost)


@register_expected_rows(online.kmeans_model_history)
def cluster_versions(data_dir):
    for v in _train_main_model_versions(data_dir)[1:]:
        for i, dim, value in _explode_centers(v.centers):
            yield v.start, i, dim, len(v.members.get(i, [])), value, v.weights[i]


@register_expected_rows(online.kmeans_decayed)
def decayed_centers(data_dir):
    model = _train_main_model_versions(data_dir, decay=0.5)[-1]
    return (
        (i, dim, value, model.weights[i])
        for i, dim, value in _explode_centers(model.centers)
    )


@register_expected_rows(online.kmeans_label_agreement)
def labels_per_cluster(data_dir):
    centers = _train_main_model_versions(data_dir)[-1].centers
    test_points = plain.points(data_dir, "cluster_test_lines")
    for i, members in plain.grouped(
        test_points, lambda p: plain.find_nearest_center(centers, p.x)[1]
    ).items():
        for label, group in plain.grouped(members, lambda p: p.y).items():
            cost = fmean(plain.find_nearest_center(centers, p.x)[0] for p in group)
            yield i, label, len(group), len(group) / len(members), cost


@register_expected_rows(online.kmeans_start_comparison)
def cost_per_start(data_dir):
    test_rows = plain.vectors(data_dir, "cluster_test_lines")
    for name, centers in plain.load_center_sets(data_dir).items():
        model = plain.train_online_kmeans(data_dir, centers, revive=False)[-1]
        cost = (
            fmean(
                plain.find_nearest_center(model.centers, row.x)[0] for row in test_rows
            )
            if test_rows
            else None
        )
        yield name, len(centers), list(model.weights.values()).count(0), cost


def _load_training_vectors(data_dir):
    return [row.x for row in plain.vectors(data_dir, "cluster_train_lines")]


@register_check(online.kmeans_random_start)
def random_start_conserves_mass_and_finds_clouds(rows, data_dir):
    assert sorted(row[:2] for row in rows) == [
        (c, d) for c in range(5) for d in range(1, 9)
    ]
    values = np.array(sorted(rows)).reshape(5, 8, 4)
    centers = values[:, :, 2]
    weights = values[:, 0, 3]
    xs = np.array(_load_training_vectors(data_dir))
    assert weights.sum() == len(xs)
    if len(xs):
        assert weights @ centers / len(xs) == pytest.approx(xs.mean(axis=0), abs=1e-6)
        cost = sum(
            plain.find_nearest_center(dict(enumerate(centers)), x)[0] for x in xs
        )
        assert cost < 0.75 * ((xs - xs.mean(axis=0)) ** 2).sum()


@register_expected_rows(offline.kmeans_dying_cluster_split)
def revived_centers(data_dir):
    initial_model = plain.init_cluster_model(plain.load_center_sets(data_dir)["stale"])
    model = plain.update_clusters(initial_model, _load_training_vectors(data_dir))
    for i, dim, value in _explode_centers(model.centers):
        yield i, dim, value, model.weights[i], model.roles.get(i, "kept")


def _cluster_sizes_and_costs(centers, xs):
    assignments = plain.grouped(
        (plain.find_nearest_center(centers, x) for x in xs), lambda pair: pair[1]
    )
    costs = {i: [cost for cost, _ in assignments.get(i, [])] for i in centers}
    return {i: (len(costs[i]), math.fsum(costs[i])) for i in centers}


@register_expected_rows(offline.kmeans_full_refit)
def settled_centers(data_dir):
    xs = _load_training_vectors(data_dir)
    centers = plain.run_kmeans(plain.load_center_sets(data_dir)["main"], xs, 20)
    cluster_stats = _cluster_sizes_and_costs(centers, xs)
    return (
        (i, dim, value, *cluster_stats[i])
        for i, dim, value in _explode_centers(centers)
    )


def _cost_after_ten_iterations(initial_centers, xs):
    if not xs:
        return 0.0
    centers = plain.run_kmeans(
        dict(enumerate(np.array(initial_centers, dtype=float))), xs, 10
    )
    return sum(plain.find_nearest_center(centers, x)[0] for x in xs)


_INITIAL_LOAD_CENTERS = [(10, 20, 20), (40, 60, 40), (80, 80, 60), (20, 40, 80)]


@register_expected_rows(profiles.sensor_load_profiles)
def profiles_per_device(data_dir):
    rows = plain.parse_sensor_readings(data_dir, distinct=True)
    for row in rows:
        row.x = np.array([row.cpu, row.memory, row.disk])
    fitted = plain.run_kmeans(
        dict(enumerate(np.array(_INITIAL_LOAD_CENTERS, float))), [r.x for r in rows], 10
    )
    centers = dict(enumerate(sorted(fitted.values(), key=list)))
    keyed = (row for row in rows if row.msg_key is not None)
    for device, device_rows in plain.grouped(keyed, lambda row: row.msg_key).items():
        for cluster, group in plain.grouped(
            device_rows, lambda r: plain.find_nearest_center(centers, r.x)[1]
        ).items():
            yield device, cluster, len(group), max(r.received_at for r in group), len(
                group
            ) / len(device_rows)


@register_check(profiles.sensor_load_clusters)
def load_profiles_are_ordered_and_tight(rows, data_dir):
    xs = [
        np.array([r.cpu, r.memory, r.disk])
        for r in plain.parse_sensor_readings(data_dir, distinct=True)
    ]
    assert len(rows) == (4 if xs else 0)
    centers = dict(enumerate(np.array(sorted(row[1:4] for row in rows))))
    cluster_stats = _cluster_sizes_and_costs(centers, xs)
    assert_same_rows(rows, ((i, *centers[i], *cluster_stats[i]) for i in centers))
    assert sum(row[5] for row in rows) <= 1.0001 * _cost_after_ten_iterations(
        _INITIAL_LOAD_CENTERS, xs
    )


@register_check(offline.embedding_clusters)
def embeddings_are_measured_against_their_cluster_mean(rows, data_dir):
    valid_embeddings = {
        row.vec_id: tuple(row.embedding)
        for row in sorted(
            plain.table(data_dir, "embeddings"), key=lambda row: row.vec_id
        )
        if len(row.embedding or []) == 64
        and np.isfinite(np.array(row.embedding, float)).all()
    }
    assert sorted(row[0] for row in rows) == list(valid_embeddings)
    assignments = {(valid_embeddings[vec_id], cluster) for vec_id, cluster, _ in rows}
    assert len(assignments) == len({*valid_embeddings.values()})
    for cluster, members in plain.grouped(rows, lambda row: row[1]).items():
        xs = np.array([valid_embeddings[member[0]] for member in members])
        assert 0 <= cluster <= 9
        assert [m[2] for m in members] == pytest.approx(
            ((xs - xs.mean(axis=0)) ** 2).sum(axis=1)
        )
    initial_centers = list(dict.fromkeys(valid_embeddings.values()))[:10]
    xs = list(map(np.array, valid_embeddings.values()))
    assert sum(row[2] for row in rows) <= 1.0001 * _cost_after_ten_iterations(
        initial_centers, xs
    )


@register_check(indexing.elevator_lossless_stamp)
def stamped_records_keep_every_other_field(rows, data_dir):
    expected = {}
    for event in plain.table(data_dir, "elevator_events"):
        record = plain.parse_json_object(plain.text(event.payload))
        if record is not None:
            batch_end = plain.floor(event.received_at, 10) + timedelta(seconds=10)
            create_time = f"{batch_end:%Y-%m-%dT%H:%M:%SZ}"
            record["createTime"] = create_time
            expected[event.record_id] = create_time, len(record), record
    assert len(rows) == len(expected)
    for record_id, create_time, field_count, doc in rows:
        assert (create_time, field_count, plain.parse_json_object(doc)) == expected[
            record_id
        ]
        field_names = [name for name, _ in json.loads(doc, object_pairs_hook=list)]
        assert field_names.count("createTime") == 1


def _event_parse_status(event) -> str:
    text = plain.text(event.payload)
    return (
        "no_text"
        if text is None
        else "not_json" if plain.parse_json_object(text) is None else "ok"
    )


def _point_parse_status(row) -> str:
    label, *sections = (row.line or "").split(",")
    if not sections:
        return "no_comma"
    features = list(map(plain.number, plain.words(sections[0])))
    if len(features) != 2:
        return "wrong_length"
    if None in features:
        return "bad_feature"
    return "unlabeled" if plain.number(label) is None else "ok"


@register_expected_rows(quality.stream_reject_rates)
def outcomes_per_minute(data_dir):
    log_rejects = {
        row[:2]: row[2] for row in run_duckdb_sql(REJECTED_LOG_LINES, data_dir)[1]
    }
    sensor_rejects = {
        row[:3]: row[3] for row in run_duckdb_sql(REJECTED_SENSOR_MESSAGES, data_dir)[1]
    }
    classifiers = {
        "app_log_lines": lambda row: log_rejects.get((row.file_id, row.line_no), "ok"),
        "sensor_messages": lambda row: sensor_rejects.get(_message_key(row), "ok"),
        "elevator_events": _event_parse_status,
        "regression_lines": _point_parse_status,
    }
    for source, classify in classifiers.items():
        for minute, rows in plain.grouped(
            plain.table(data_dir, source), _arrival_minute
        ).items():
            for status, n in Counter(map(classify, rows)).items():
                yield source, minute, status, n, n / len(rows)


@register_check(estimates.approx_distinct_words)
def vocabulary_is_within_five_percent(rows, data_dir):
    window_words = (
        (start, word)
        for row in plain.table(data_dir, "socket_lines")
        for start in plain.windows(row.received_at)
        for word in plain.words(row.line)
    )
    windows = plain.grouped(window_words, lambda pair: pair[0])
    assert_same_rows(
        (row[:2] for row in rows), ((s, len(group)) for s, group in windows.items())
    )
    for start, _, estimate in rows:
        assert estimate == pytest.approx(len(set(windows[start])), rel=0.05, abs=3)


@register_check(estimates.approx_frequent_words)
def frequent_words_are_found_and_rare_ones_are_not(rows, data_dir):
    lines = plain.table(data_dir, "socket_lines")
    counts = Counter(word for row in lines for word in plain.words(row.line))
    n = counts.total()
    assert {row[0] for row in rows} >= {
        word for word in counts if counts[word] >= 0.001 * n
    }
    for word, estimate, n_words in rows:
        assert n_words == n
        assert 0.0005 * n <= counts[word] <= estimate <= counts[word] + 0.0005 * n


@register_check(estimates.approx_word_lookup)
def looked_up_counts_are_never_low_and_seldom_high(rows, data_dir):
    messages = plain.table(data_dir, "topic_messages")
    counts = Counter(
        word for row in messages for word in plain.words(plain.text(row.payload))
    )
    expected = (
        (row.word, counts.total()) for row in plain.table(data_dir, "initial_counts")
    )
    assert_same_rows(((word, n_words) for word, _, n_words in rows), expected)
    errors = [estimate - counts[word] for word, estimate, _ in rows]
    assert min(errors) >= 0
    assert (
        fmean(error <= math.ceil(0.0001 * counts.total()) for error in errors) >= 0.99
    )


@register_check(summaries.approx_sensor_quantiles)
def percentiles_have_nearly_the_right_rank(rows, data_dir):
    by_topic = plain.grouped(
        plain.parse_sensor_readings(data_dir), lambda row: row.topic
    )
    assert len({row[:2] for row in rows}) == len(rows) == 5 * len(by_topic)
    for topic, measure, n, *quantiles in rows:
        values = np.array([getattr(row, measure) for row in by_topic[topic]])
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.002) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * n - 1


@register_check(devices.approx_active_devices)
def device_counts_are_within_five_percent(rows, data_dir):
    keyed = [
        row
        for row in plain.table(data_dir, "sensor_messages")
        if row.msg_key is not None
    ]
    groups = plain.grouped(keyed, lambda row: (row.topic, _arrival_minute(row)))
    assert_same_rows(
        (row[:3] for row in rows), ((*key, len(g)) for key, g in groups.items())
    )
    for topic, minute, _, n_active, n_cumulative in rows:
        seen_devices = {
            row.msg_key
            for row in keyed
            if row.topic == topic and _arrival_minute(row) <= minute
        }
        active_devices = {row.msg_key for row in groups[topic, minute]}
        assert (n_active, n_cumulative) == pytest.approx(
            (len(active_devices), len(seen_devices)), rel=0.05
        )


@register_expected_rows(custom.user_function_stream)
def sender_profiles(data_dir):
    lines = plain.table(data_dir, "socket_lines")
    for sender in {row.sender for row in lines}:
        sender_rows, max_batch_size, max_lengths = (
            [row for row in lines if row.sender == sender],
            0,
            Counter(),
        )
        for start, batch in plain.grouped(
            sender_rows, lambda row: plain.floor(row.received_at)
        ).items():
            texts = [row.line or "" for row in batch]
            yield "sql", start, sender, len(batch)
            yield "batch_action", start, sender, len("".join(texts).encode())
            if len(batch) > max_batch_size:
                max_batch_size = len(batch)
                yield "keyed_state", start, sender, max_batch_size
            for window in plain.windows(start):
                max_lengths[window] = max(max_lengths[window], *map(len, texts))
        yield from (
            ("window_reducer", start, sender, value)
            for start, value in max_lengths.items()
        )
        latest_lengths = {
            window: len(row.line)
            for row in sorted(
                sender_rows, key=lambda row: (row.received_at, row.line_id)
            )
            if row.line is not None
            for window in plain.windows(row.received_at)
        }
        yield from (
            ("ordered_reducer", start, sender, value)
            for start, value in latest_lengths.items()
        )
    if lines:
        yield "row_action", None, None, len(lines)
