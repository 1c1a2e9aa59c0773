"""Test the online models against Spark MLlib and brute force, and check the model jobs' output."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.mllib.clustering import StreamingKMeansModel
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from pyspark.sql.functions import avg, count, lit, spark_partition_id

from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_rows
from tests.odd_rows import at, format_device_time, sensor_line
from tidemill.operators import kmeans, regression
from tidemill.operators.centers import ClusterModel, OnlineUpdateRule
from tidemill.operators.descent import GradientDescent
from tidemill.operators.frames import create_small_df, union_all
from tidemill.operators.scaling import FeatureScaler
from tidemill.plans.clustering.offline import cluster_embeddings, refit_clusters
from tidemill.plans.clustering.online import ClusterTrainer, load_initial_centers
from tidemill.plans.regression.history import (
    StandardisedRegression,
    backtest_temperature,
)
from tidemill.plans.regression.points import (
    PointPredictor,
    PointTrainer,
    refit_linear_model,
)
from tidemill.plans.regression.temperature import TemperatureRegression
from tidemill.session import settings
from tidemill.sources.layouts import EMBEDDING_SCHEMA, MESSAGE_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.streaming.replay import replay

POINTS_SCHEMA = (
    "model string, batch_start timestamp, label double, features array<double>"
)


def train(spark, rows, dimensions, optimizer) -> list[tuple]:
    points_df = create_small_df(spark, rows, POINTS_SCHEMA)
    moments_df = regression.compute_moments(
        points_df, ["model", "batch_start"], dimensions
    )
    versions_df = regression.train_online(moments_df, dimensions, optimizer, tasks=2)
    return sorted(
        collect_rows(
            versions_df.select("model", "batch_start", "iterations", "weights", "sse")
        )
    )


@pytest.mark.filterwarnings("ignore:Deprecated in 2.0.0:FutureWarning")
def test_single_pass_gradient_descent_matches_mllib(spark):
    rng = np.random.default_rng(3)
    batches = [rng.normal(size=(40, 3)) for _ in range(3)]
    rows = [
        ("m", at(n), x @ [2, -1, 0.5], x)
        for n, batch in enumerate(batches)
        for x in batch
    ]
    versions = train(spark, rows, 3, GradientDescent(tolerance=0.01))
    assert any(2 <= iterations < 50 for _, _, iterations, _, _ in versions)

    expected = [0.0] * 3
    for batch, (_, _, _, weights, _) in zip(batches, versions, strict=True):
        labeled_points = [LabeledPoint(x @ [2, -1, 0.5], x) for x in batch]
        points_rdd = spark.sparkContext.parallelize(labeled_points, 1)
        expected = LinearRegressionWithSGD.train(
            points_rdd,
            iterations=50,
            step=0.1,
            initialWeights=expected,
            convergenceTol=0.01,
        ).weights
        assert weights == pytest.approx(expected.toArray(), abs=1e-12)


def test_per_model_weights_carry_over_across_arrow_batches(spark):
    rng = np.random.default_rng(4)
    points = [
        SimpleNamespace(
            model=f"m{rng.zipf(1.6)}",
            received_at=at(int(rng.integers(40))),
            x=x,
            y=sum(x),
        )
        for x in rng.normal(size=(400, 5))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = train(
            spark,
            [(p.model, p.received_at, p.y, p.x) for p in points],
            5,
            GradientDescent(),
        )
    expected = [
        (model, v.start, v.steps, list(v.weights), v.sse)
        for model, model_points in plain.grouped(points, lambda p: p.model).items()
        for v in plain.train_online_regression(model_points)
    ]
    assert_same_rows(actual, expected)


def test_non_finite_weights_fail_job_and_are_not_persisted(folder, inbox):
    source = inbox("regression_lines")
    source.feed(PointTrainer(folder), (1, at(0), "1,1 1"))
    with pytest.raises(
        StreamingQueryException, match="non-finite weights .* 2024-02-29T15:58:01Z"
    ):
        source.feed(
            job := PointTrainer(folder), (2, at(1), "1,1e9 1e9"), (3, at(2), "1,1 1")
        )
    assert collect_rows(job.result().select("batch_start")) == [(at(0),)]


def test_trigger_without_valid_points_preserves_weights(folder, inbox):
    source = inbox("regression_lines")
    for line_id, text in enumerate(["1,1 0", "no point", "1,1 0"]):
        source.feed(
            job := PointPredictor(folder, predict_first=True),
            (line_id, at(line_id), text),
        )
    (trained_weight, _), _ = plain.run_gradient_descent(
        np.zeros(2), [SimpleNamespace(x=[1, 0], y=1)]
    )
    assert_same_rows(
        job.result().select("line_id", "prediction"), [(0, 0.0), (2, trained_weight)]
    )
    assert_same_rows(job.quarantine.read(), [(1, "no_comma", "no point")])


@pytest.mark.parametrize(
    "show_predictions, shown",
    [
        (False, '{"batch_mse":9.0}'),
        (True, '{"label":3.0,"prediction":0.0,"batch_mse":9.0}'),
    ],
)
def test_displays_mse_with_or_without_predictions(
    folder, inbox, show_predictions, shown
):
    job = PointPredictor(folder, predict_first=True, show_predictions=show_predictions)
    inbox("regression_lines").feed(job, (1, at(0), "3,1 1"))
    assert collect_rows(job.display.files.read()) == [
        ("--- 2024-02-29T15:58:00Z ---",),
        (shown,),
    ]


def test_reported_mse_matches_persisted_predictions(spark, folder, odd_dir):
    job = TemperatureRegression(folder)
    report_df = replay(job, recording(spark, odd_dir, "sensor_messages"))
    predictions_by_batch = job.predictions.read().groupBy("batch_start")
    expected_df = predictions_by_batch.agg(count("*"), avg(regression.squared_error()))
    assert_same_rows(
        report_df.select("batch_start", "n", "mse"), collect_rows(expected_df)
    )
    rejected_count = len(plain.table(odd_dir, "sensor_messages")) - len(
        plain.parse_sensor_readings(odd_dir)
    )
    assert job.quarantine.read().count() == rejected_count


def test_least_squares_returns_minimum_norm_solution(spark, folder):
    lines_df = create_small_df(
        spark, [(f"{5 * x},{x} {2 * x}",) for x in (0.1, 0.7, -3)], "line string"
    )
    least_squares_df = refit_linear_model(lines_df, folder).filter(
        "method = 'least_squares'"
    )
    assert_same_rows(least_squares_df.select("weights", "mse"), [([1.0, 2.0], 0.0)])


@pytest.mark.parametrize("values", [[0.1] * 7, [5.0], []])
def test_constant_feature_scales_to_zero(spark, values):
    df = create_small_df(spark, zip(values), "cpu double").repartition(3)
    scaled_df = df.select(FeatureScaler.fit(df, ["cpu"]).standardised("cpu"))
    assert collect_rows(scaled_df) == [(0.0,)] * len(values)


@pytest.fixture
def with_constants(spark):
    """Return a DataFrame with constant columns whose mean over a 49-row partition has rounding error."""
    return spark.range(148, numPartitions=3).withColumns(
        {"cpu": lit(64.0), "disk": lit(99.1)}
    )


def test_constant_features_have_zero_stddev_despite_rounding(with_constants):
    assert FeatureScaler.fit(with_constants, ["cpu", "disk"]).deviations == {
        "cpu": 0,
        "disk": 0,
    }


def test_constant_features_get_zero_weight(with_constants):
    points_df = with_constants.selectExpr(
        "array(sin(id), cpu, disk) AS features", "id * 1D AS label"
    )
    weights, intercept = regression.fit_with_intercept(
        regression.compute_global_moments(points_df, 3)
    )
    expected_slope, expected_intercept = np.polyfit(
        np.sin(np.arange(148)), np.arange(148), 1
    )
    assert [*weights, intercept] == pytest.approx(
        [expected_slope, 0, 0, expected_intercept]
    )


def test_restart_reuses_original_scaler(spark, folder, odd_dir):
    history_df = recording(spark, odd_dir, "sensor_messages").table()
    first_job = StandardisedRegression(folder, history_df)
    assert (
        StandardisedRegression(folder, history_df.limit(5)).scaling == first_job.scaling
    )


def test_holdout_temperatures_do_not_leak_into_training(spark, folder):
    def make_message(minute: int, temp: float) -> tuple:
        return (
            minute,
            "t",
            0,
            at(60 * minute),
            None,
            sensor_line(format_device_time(0), temp, cpu=minute),
        )

    rows = [make_message(minute, 10 + 2 * minute) for minute in range(4)] + [
        make_message(4, 9999)
    ]
    predictions_df = backtest_temperature(
        create_small_df(spark, rows, MESSAGE_SCHEMA), folder
    )
    assert_same_rows(predictions_df, [("t", 0, 4, 9999.0, 18.0)])
    assert_same_rows(
        spark.read.parquet((folder / "error").path).drop("epoch"), [(1, 9981.0)]
    )


@pytest.mark.parametrize("far", [False, True], ids=["settling", "dying"])
def test_online_kmeans_matches_mllib(spark, folder, far):
    rng = np.random.default_rng(5)
    batches = [rng.normal(3, 2, size=(60, 2)) for _ in range(1 if far else 3)]
    initial_centers = [[0.0, 0.0], [100.0, 100.0] if far else [4.0, 4.0]]
    rows = [("", at(n), None, x) for n, batch in enumerate(batches) for x in batch]
    vectors_df = create_small_df(spark, rows, POINTS_SCHEMA).repartition(3)
    updates = kmeans.train_online(
        vectors_df, [ClusterModel.at(initial_centers)], OnlineUpdateRule(0.5), folder
    )

    expected = StreamingKMeansModel(initial_centers, [0.0, 0.0])
    for batch, (_, (model,), _) in zip(batches, updates, strict=True):
        expected = expected.update(
            spark.sparkContext.parallelize(batch, 1), 0.5, "batches"
        )
        assert model.centers == pytest.approx(
            np.array(expected.centers), rel=0, abs=5e-15
        )
        assert model.weights == pytest.approx(list(expected.clusterWeights))


def test_each_batch_is_aggregated_separately_across_multiple_partitions(
    spark, folder, monkeypatch
):
    rows = [("", at(n % 2), None, [float(n)]) for n in range(60)]
    partition_sizes, original_tally = [], kmeans.tally

    def tally_spy(df, models):
        partition_sizes.append(
            [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_tally(df, models)

    monkeypatch.setattr(kmeans, "tally", tally_spy)
    vectors_df = create_small_df(spark, rows, POINTS_SCHEMA).repartition(3)
    list(
        kmeans.train_online(
            vectors_df, [ClusterModel.at([[0.0]])], OnlineUpdateRule(), folder
        )
    )
    assert [(len(sizes), sum(sizes)) for sizes in partition_sizes] == [(3, 30), (3, 30)]
    assert folder.names() == []


def test_rejects_restart_with_different_feature_config(folder, inbox):
    source = inbox("cluster_train_lines")
    initial_model = ClusterModel.random(2, 2)
    source.feed(ClusterTrainer(folder, initial_model), (1, 1, at(0), "0,1 1"))
    with pytest.raises(
        ValueError, match="was started with .*'legacy_last_zero': False"
    ):
        source.feed(ClusterTrainer(folder, initial_model, legacy_last_zero=True))


def test_merging_partial_aggregates_on_executors_matches_driver(spark, monkeypatch):
    features = np.random.default_rng(6).normal(size=(200, 4))
    vectors_df = create_small_df(
        spark, zip(features), "features array<double>"
    ).repartition(5)
    models = [ClusterModel.random(3, 4), ClusterModel.random(2, 4, seed=1)]
    driver_stats = kmeans.tally(vectors_df, models)
    monkeypatch.setattr(kmeans, "_MAX_FETCHED_VALUES", 0)
    for expected, actual in zip(
        driver_stats, kmeans.tally(vectors_df, models), strict=True
    ):
        assert expected.counts.sum() == 200
        assert actual.cells == pytest.approx(expected.cells)


def test_ties_are_broken_by_lowest_center_id(spark):
    model = ClusterModel.at([[1.0], [-1.0]], ids=[9, 4])
    midpoint_df = create_small_df(spark, [([0.0],)], "features array<double>")
    assert collect_rows(
        kmeans.assign(midpoint_df, model).select("center_id", "cost")
    ) == [(4, 1.0)]
    assert dict(zip(model.ids, kmeans.tally(midpoint_df, [model])[0].counts)) == {
        4: 1,
        9: 0,
    }


@pytest.mark.parametrize("most_coordinates, parts", [(1000, 1), (4, 2), (1, 4)])
def test_assigns_vectors_using_model_version_as_of_batch(
    spark, monkeypatch, most_coordinates, parts
):
    monkeypatch.setattr(kmeans, "MAX_MODEL_COORDINATES", most_coordinates)
    positions = {None: 1.0, at(2): 2.0, at(3): 9.0, at(7): 4.0}
    moving_center_rows = [
        (start, 8, [position]) for start, position in positions.items()
    ]
    fixed_center_rows = [(start, 3, [-4.0]) for start in positions]
    schema = "batch_start timestamp, center_id bigint, center array<double>"
    versions_df = create_small_df(spark, moving_center_rows + fixed_center_rows, schema)
    vectors_df = create_small_df(
        spark, [("", at(n), n, [0.0]) for n in (1, 2, 3, 6, 7, 8)], POINTS_SCHEMA
    )

    assigned_dfs = list(
        kmeans.assign_as_of_batch(vectors_df, versions_df, clusters=2, dimensions=1)
    )
    assert len(assigned_dfs) == parts
    expected = {1: (8, 1.0), 2: (8, 4.0), **dict.fromkeys((3, 6, 7, 8), (3, 16.0))}
    assert_same_rows(
        union_all(assigned_dfs).select("batch_start", "center_id", "cost", "trained"),
        [
            (at(second), *assignment, second >= 2)
            for second, assignment in expected.items()
        ],
    )


def test_rejects_oversized_models(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_MODEL_COORDINATES", 16)
    with pytest.raises(ValueError, match="more than 2 starting centres"):
        load_initial_centers(spark, odd_dir)


def test_persists_seeded_initial_model_and_reports_training(folder, inbox):
    initial_model = ClusterModel.random(2, 2, seed=0)
    assert not np.array_equal(
        initial_model.centers, ClusterModel.random(2, 2, seed=1).centers
    )
    rows = [(1, 1, at(0), "0,1 1"), (1, 2, at(0), "?,2 2"), (1, 3, at(0), "0,1 1 1")]
    inbox("cluster_train_lines").feed(
        job := ClusterTrainer(folder, initial_model), *rows
    )
    persisted_model = job.model.current(before=0)["main"]
    assert np.array_equal(
        persisted_model.centers, ClusterModel.random(2, 2, seed=0).centers
    )
    expected_lines = ["--- 2024-02-29T15:58:00Z ---", '{"training_vectors":2}']
    assert_same_rows(job.training_display.files.read(), zip(expected_lines))
    assert_same_rows(job.quarantine.read(), [(True, 1, 3, "wrong_length", "0,1 1 1")])


def test_refitted_centers_can_initialize_online_model(spark, folder, odd_dir):
    lines_df = recording(spark, odd_dir, "cluster_train_lines").table()
    centers_df = refit_clusters(
        lines_df, folder, load_initial_centers(spark, odd_dir), iterations=2
    )
    model = kmeans.load_center_set(centers_df, "main", 8)
    assert_same_rows(
        centers_df.select("center_id", "center"), zip(model.ids, model.centers.tolist())
    )


def test_fewer_distinct_embeddings_than_clusters(spark, folder):
    rows = [(n, [float(n % 2), 0.0]) for n in range(30)] + [
        (30, [1.0]),
        (31, [1.0, None]),
    ]
    assigned_df = cluster_embeddings(
        create_small_df(spark, rows, EMBEDDING_SCHEMA), folder, dimensions=2
    )
    assert_same_rows(assigned_df, [(n, n % 2, 0.0) for n in range(30)])
    assert spark.read.parquet((folder / "quarantine").path).count() == 2
