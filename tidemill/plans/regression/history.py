"""Feature scaling and backtesting for temperature models, using historical sensor data."""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, unix_seconds, when

from tidemill.functions.text import is_finite
from tidemill.functions.times import SECONDS_PER_MINUTE, floor_time
from tidemill.functions.vectors import dot
from tidemill.operators import regression
from tidemill.operators.frames import cached, create_small_df
from tidemill.operators.messages import deduplicate_messages
from tidemill.operators.scaling import SCALER_SCHEMA, FeatureScaler
from tidemill.operators.sensors import LOAD_MEASURES, MEASURES, parse_valid_readings
from tidemill.plans.regression.temperature import LOAD_FEATURES, build_training_report
from tidemill.sinks.tables import SnapshotTable, write_snapshot
from tidemill.sources.layouts import MESSAGE_KEY, MESSAGE_KEY_COLUMNS
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.models import OnlineLinearModel
from tidemill.streaming.replay import replay

log = logging.getLogger(__name__)

ALL_FEATURES = ("humidity", *LOAD_MEASURES)
_MODEL_SCHEMA = "weights array<double>, intercept double"
_PREDICTION_SCHEMA = f"{MESSAGE_KEY_COLUMNS}, label double, prediction double"


def standardise_points(messages: DataFrame, folder: Location) -> DataFrame:
    """Save labelled points with standardised load features, and the scaler for scoring new data."""
    readings = parse_valid_readings(messages).select(
        *MESSAGE_KEY, col("temp").alias("label"), *LOAD_FEATURES
    )
    with cached(deduplicate_messages(readings)) as df:
        scaler = FeatureScaler.fit(df, LOAD_FEATURES)
        write_snapshot(scaler.to_frame(folder.spark), folder / "scaling")
        features = (
            scaler.standardised(name).alias(f"z_{name}") for name in LOAD_FEATURES
        )
        return write_snapshot(
            df.select(*MESSAGE_KEY, "label", *features), folder / "points"
        )


def sensor_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to temperature-labelled points with standardised memory and CPU load."""
    messages = recording(spark, data_dir, "sensor_messages").table()
    return standardise_points(messages, scratch_folder(spark, "sensor_scaled_points"))


class StandardisedRegression(BatchedJob):
    """Trains an online model of centred temperature on the other four measures, standardised.

    The scaler is fitted to ``history`` on the first run and saved alongside the weights. Later
    runs load the saved scaler, since the weights are only valid for the scaling used in training.
    """

    condenses_input = True

    def __init__(self, folder: Location, history: DataFrame) -> None:
        super().__init__(folder)
        self.model = OnlineLinearModel(folder / "model", len(ALL_FEATURES))
        scaler_table = SnapshotTable(folder / "scaling", SCALER_SCHEMA)
        if scaler_table.exists():
            self.scaling = FeatureScaler.from_frame(scaler_table.read())
        else:
            self.scaling = FeatureScaler.fit(parse_valid_readings(history), MEASURES)
            scaler_table.create(self.scaling.to_frame(self.spark))

    def transform(self, messages: DataFrame) -> DataFrame:
        features = array(*map(self.scaling.standardised, ALL_FEATURES)).alias(
            "features"
        )
        label = self.scaling.centered("temp").alias("label")
        return parse_valid_readings(messages).select("received_at", label, features)

    def prepare(self, df: DataFrame) -> DataFrame:
        return self.model.summarise(df)

    def handle(self, batches: Batches) -> None:
        self.model.learn_summaries(batches.rows, batches.epoch)

    def result(self) -> DataFrame:
        return build_training_report(
            self.model.versions.read(), [f"w_{name}" for name in ALL_FEATURES]
        )


def sensor_regression_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor history to train on all features, with a scaler fitted to the same data."""
    messages = recording(spark, data_dir, "sensor_messages")
    folder = scratch_folder(spark, "sensor_regression_all_features")
    return replay(StandardisedRegression(folder, messages.table()), messages)


def backtest_temperature(
    messages: DataFrame, folder: Location, training_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Backtest a temperature model using a chronological train/test split by minute.

    The model is a least-squares fit with an intercept. It is saved and reloaded for scoring,
    and its RMSE on the held-out minutes is saved and logged.
    """
    minute = unix_seconds(floor_time("received_at", SECONDS_PER_MINUTE)).alias("minute")
    with cached(
        deduplicate_messages(
            parse_valid_readings(messages).select(*MESSAGE_KEY, minute, *MEASURES)
        )
    ) as df:
        is_training = col("minute") <= _last_training_minute(df, training_share)
        points = df.withColumns(
            {"label": col("temp"), "features": array(*ALL_FEATURES)}
        )
        model = write_snapshot(_fit(points.filter(is_training)), folder / "model")
        scored = _score(points.filter(~is_training), model)
        predictions = write_snapshot(scored, folder / "predictions", _PREDICTION_SCHEMA)

    rmse = sqrt(avg(regression.squared_error())).alias("rmse")
    metrics = write_snapshot(
        predictions.agg(count("*").alias("n"), rmse), folder / "error"
    ).first()
    log.info(
        "backtest on %d readings: root mean squared error %s", metrics.n, metrics.rmse
    )
    return predictions.withColumnRenamed("label", "temp")


def _last_training_minute(df: DataFrame, training_share: Fraction) -> int | None:
    minutes = df.select("minute").distinct()
    num_training_minutes = math.ceil(minutes.count() * training_share)
    return (
        minutes.orderBy("minute")
        .limit(num_training_minutes)
        .agg(F.max("minute"))
        .first()[0]
    )


def _fit(points: DataFrame) -> DataFrame:
    moments = regression.compute_global_moments(points, len(ALL_FEATURES))
    model_params = (
        regression.fit_with_intercept(moments)
        if moments
        else ([0.0] * len(ALL_FEATURES), 0.0)
    )
    return create_small_df(points.sparkSession, [model_params], _MODEL_SCHEMA)


def _score(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, falling back to the intercept if extreme features overflow."""
    weights, intercept = model.first()
    prediction = intercept + dot(col("features"), lit(weights), len(weights))
    return points.withColumn(
        "prediction", when(is_finite(prediction), prediction).otherwise(intercept)
    )


def sensor_temperature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 80% of the sensor history and predict the remaining 20%."""
    messages = recording(spark, data_dir, "sensor_messages").table()
    return backtest_temperature(
        messages, scratch_folder(spark, "sensor_temperature_backtest")
    )
