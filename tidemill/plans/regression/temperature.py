"""Linear models that predict a sensor board's temperature from its memory and CPU load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from tidemill.functions.times import SECONDS_PER_MINUTE, floor_time
from tidemill.functions.vectors import vector_to_columns
from tidemill.operators import regression
from tidemill.operators.messages import deduplicate_messages
from tidemill.operators.ranking import top_n_per_group
from tidemill.operators.sensors import (
    parse_device_readings,
    parse_sensor_messages,
    parse_valid_readings,
)
from tidemill.plans.sensors.ingest import REJECTED_MESSAGE_SCHEMA
from tidemill.sinks.display import Display, FileDisplay
from tidemill.sinks.tables import EpochTable
from tidemill.sources.layouts import MESSAGE_KEY, MESSAGE_KEY_COLUMNS
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.models import LinearModelSet, OnlineLinearModel, show_training
from tidemill.streaming.replay import replay
from tidemill.streaming.screening import QuarantineJob, keep_if_rejected

LOAD_FEATURES = ("memory", "cpu")
WEIGHT_NAMES = tuple(f"w_{name}" for name in LOAD_FEATURES)
PREDICTION_SCHEMA = (
    f"{MESSAGE_KEY_COLUMNS}, batch_start timestamp, label double, prediction double"
)


def select_load_features(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the arrival time, temperature as ``label``, and the load features."""
    return df.select(
        *extra_cols, "received_at", col("temp").alias("label"), *LOAD_FEATURES
    )


def to_labeled_points(df: DataFrame) -> DataFrame:
    """Add a ``features`` array to the output of `select_load_features`.

    Features are scaled to fractions because raw percentages make gradient descent diverge.
    """
    return df.withColumn(
        "features", array(*(col(name) / 100 for name in LOAD_FEATURES))
    )


def build_training_report(
    versions: DataFrame, weight_names: Sequence[str]
) -> DataFrame:
    """Return each batch's row count, updated weights, and post-update mean squared error (MSE)."""
    mse = (col("sse") / col("n")).alias("mse")
    return versions.select(
        "batch_start", "n", *vector_to_columns("weights", *weight_names), mse
    )


class TemperatureRegression(QuarantineJob):
    """Regresses temperature on load, scores every reading, and displays each batch's MSE."""

    quarantine_schema = REJECTED_MESSAGE_SCHEMA

    def __init__(
        self,
        folder: Location,
        display: Display | None = None,
        show_predictions: bool = False,
    ) -> None:
        super().__init__(folder)
        self.show_predictions = show_predictions
        self.model = OnlineLinearModel(folder / "model", len(LOAD_FEATURES))
        self.predictions = EpochTable(folder / "predictions", PREDICTION_SCHEMA)
        self.display = display or FileDisplay(folder / "shown")

    def transform(self, messages: DataFrame) -> DataFrame:
        parsed_df = parse_sensor_messages(messages).withColumn(
            "payload", keep_if_rejected("payload")
        )
        return select_load_features(parsed_df, *MESSAGE_KEY, "reason", "payload")

    def use(self, accepted: Batches) -> None:
        points = to_labeled_points(accepted.rows)
        versions = self.model.learn(points, accepted.epoch)
        report = build_training_report(versions, WEIGHT_NAMES)
        predictions = self.model.predict(points, versions, accepted)
        display_df = predictions if self.show_predictions else None
        self.together(
            lambda: self.predictions.write(predictions, accepted.epoch),
            lambda: show_training(self.display, accepted, report, display_df),
        )

    def result(self) -> DataFrame:
        return build_training_report(self.model.versions.read(), WEIGHT_NAMES)


def sensor_temperature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide temperature model's weights and training MSE per one-second batch."""
    job = TemperatureRegression(scratch_folder(spark, "sensor_temperature_regression"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


def sensor_temperature_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's actual temperature and the prediction after training on its batch."""
    job = TemperatureRegression(scratch_folder(spark, "sensor_temperature_predictions"))
    replay(job, recording(spark, data_dir, "sensor_messages"))
    return job.predictions.read()


class DeviceModels(BatchedJob):
    """Trains a separate temperature model for each device."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.models = LinearModelSet(folder / "models", len(LOAD_FEATURES))

    def transform(self, messages: DataFrame) -> DataFrame:
        return select_load_features(
            parse_device_readings(messages).withColumnRenamed("device", "model"),
            "model",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return regression.compute_moments(
            to_labeled_points(df), ["model", "batch_start"], len(LOAD_FEATURES)
        )

    def handle(self, batches: Batches) -> None:
        self.models.learn(batches.rows, batches.epoch)

    def result(self) -> DataFrame:
        weight_cols = vector_to_columns("weights", *WEIGHT_NAMES)
        device = col("model").alias("device")
        return self.models.read().select(
            device, "n", "batches", *weight_cols, "prior_mse"
        )


def sensor_regression_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's temperature model and its MSE on unseen readings."""
    job = DeviceModels(scratch_folder(spark, "sensor_regression_per_device"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))


class CrossTopicScoring(BatchedJob):
    """Trains on one topic and scores the others to evaluate how well the model generalises."""

    def __init__(self, folder: Location, training_topic: str) -> None:
        super().__init__(folder)
        self.training_topic = training_topic
        self.model = OnlineLinearModel(folder / "model", len(LOAD_FEATURES))
        self.predictions = EpochTable(folder / "predictions", PREDICTION_SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        return select_load_features(parse_valid_readings(messages), *MESSAGE_KEY)

    def counted(self) -> dict[str, Column]:
        return {"training": col("topic") == self.training_topic}

    def handle(self, batches: Batches) -> None:
        points = to_labeled_points(batches.rows)
        is_training = col("topic") == self.training_topic
        if batches.counts["training"]:
            self.model.learn(points.filter(is_training), batches.epoch)
        self.predictions.write(
            self.model.score(points.filter(~is_training), batches), batches.epoch
        )

    def result(self) -> DataFrame:
        return (
            self.predictions.read()
            .groupBy(
                "topic",
                floor_time("batch_start", SECONDS_PER_MINUTE).alias("minute_start"),
            )
            .agg(
                count("*").alias("n"),
                avg("label").alias("mean_temp"),
                avg("prediction").alias("mean_prediction"),
                avg(regression.squared_error()).alias("mse"),
            )
        )


def sensor_cross_topic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``status-east`` and return per-minute evaluation metrics for the other topics."""
    job = CrossTopicScoring(
        scratch_folder(spark, "sensor_cross_topic_scoring"), "status-east"
    )
    return replay(job, recording(spark, data_dir, "sensor_messages"))


class ResidualOutliers(BatchedJob):
    """Finds the readings with the largest absolute residuals per minute, using prior weights."""

    places = 10

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.model = OnlineLinearModel(folder / "model", len(LOAD_FEATURES))
        self.candidates = EpochTable(
            folder / "candidates",
            f"minute_start timestamp, place int, {MESSAGE_KEY_COLUMNS}, device string, "
            "temp double, prediction double",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return select_load_features(
            parse_valid_readings(messages), *MESSAGE_KEY, "msg_key"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return deduplicate_messages(df)

    def handle(self, batches: Batches) -> None:
        points = to_labeled_points(batches.rows)
        versions = regression.with_prior_weights(
            self.model.learn(points, batches.epoch)
        )
        predictions = (
            self.model.predict(points, versions, batches)
            .withColumnsRenamed({"msg_key": "device", "label": "temp"})
            .withColumn("minute_start", floor_time("received_at", SECONDS_PER_MINUTE))
        )
        self.candidates.write(self._worst(predictions), batches.epoch)

    def result(self) -> DataFrame:
        # A minute may span several triggers, so re-rank the top N candidates from each trigger.
        return self._worst(self.candidates.read())

    def _worst(self, df: DataFrame) -> DataFrame:
        abs_residual = F.abs(col("temp") - col("prediction"))
        return top_n_per_group(
            df, ["minute_start"], [abs_residual.desc(), *MESSAGE_KEY], self.places
        )


def sensor_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten readings with the largest temperature prediction error in each minute."""
    job = ResidualOutliers(scratch_folder(spark, "sensor_residual_outliers"))
    return replay(job, recording(spark, data_dir, "sensor_messages"))
