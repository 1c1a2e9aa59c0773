"""Linear regression jobs for labelled points parsed from text lines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    when,
)

from tidemill.functions.vectors import vector_to_columns
from tidemill.operators import regression
from tidemill.operators.descent import GradientDescent
from tidemill.operators.frames import create_small_df, sums
from tidemill.operators.points import OK, parse_points, points
from tidemill.operators.windows import SlidingWindows
from tidemill.sinks.display import Display, FileDisplay
from tidemill.sinks.tables import EpochTable, write_snapshot
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.models import LinearModelSet, OnlineLinearModel, show_training
from tidemill.streaming.replay import replay
from tidemill.streaming.screening import QuarantineJob, keep_if_rejected

DIMENSIONS = 2


class PointTrainer(QuarantineJob):
    """Trains a linear model on labelled points and quarantines invalid lines."""

    quarantine_schema = "line_id bigint, reason string, line string"

    def __init__(
        self,
        folder: Location,
        dimensions: int = DIMENSIONS,
        descent: GradientDescent | None = None,
        legacy_last_zero: bool = False,
    ) -> None:
        super().__init__(folder)
        self.legacy_last_zero = legacy_last_zero
        self.model = OnlineLinearModel(folder / "model", dimensions, descent)

    def fixed_parameters(self) -> dict[str, object]:
        feature_params = {
            "dimensions": self.model.dimensions,
            "legacy_last_zero": self.legacy_last_zero,
        }
        return {**super().fixed_parameters(), **feature_params}

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            parse_points(
                lines.drop("sender"), self.model.dimensions, self.legacy_last_zero
            )
            .withColumn("reason", nullif("status", lit(OK)))
            .withColumn("line", keep_if_rejected("line"))
            .drop("status")
        )

    def use(self, accepted: Batches) -> None:
        self.model.learn(accepted.rows, accepted.epoch)

    def result(self) -> DataFrame:
        return self.model.versions.read()


class PointPredictor(PointTrainer):
    """Trains the model, scores every point, and displays each batch's mean squared error (MSE).

    By default, points are scored after training on their batch, which measures training error.
    With ``predict_first``, the prior weights are used, which measures error on unseen data.
    """

    def __init__(
        self,
        folder: Location,
        display: Display | None = None,
        predict_first: bool = False,
        show_predictions: bool = False,
        **training,
    ) -> None:
        super().__init__(folder, **training)
        self.predict_first = predict_first
        self.show_predictions = show_predictions
        self.display = display or FileDisplay(folder / "shown")
        self.predictions = EpochTable(
            folder / "predictions",
            "line_id bigint, batch_start timestamp, label double, prediction double, "
            "batch_mse double",
        )

    def use(self, accepted: Batches) -> None:
        versions = self.model.learn(accepted.rows, accepted.epoch)
        if self.predict_first:
            versions = regression.with_prior_weights(versions)
        versions = versions.withColumn("batch_mse", col("sse") / col("n"))
        predictions = self.model.predict(accepted.rows, versions, accepted, "batch_mse")
        batch_metrics = versions.select("batch_start", "batch_mse")
        display_df = predictions.drop("batch_mse") if self.show_predictions else None
        self.together(
            lambda: self.predictions.write(predictions, accepted.epoch),
            lambda: show_training(self.display, accepted, batch_metrics, display_df),
        )

    def result(self) -> DataFrame:
        return self.predictions.read()


def socket_point_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the socket points in one-second batches, scoring each batch after its update."""
    job = PointPredictor(scratch_folder(spark, "socket_point_regression"))
    return replay(job, recording(spark, data_dir, "regression_lines"))


def legacy_point_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and predict with legacy parsing, which leaves the last feature of every point at 0."""
    job = PointPredictor(
        scratch_folder(spark, "legacy_point_regression"), legacy_last_zero=True
    )
    return replay(job, recording(spark, data_dir, "regression_lines"))


def regression_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the point model, restarting the job halfway through training."""
    job = PointTrainer(scratch_folder(spark, "regression_model_history"))
    versions = replay(job, recording(spark, data_dir, "regression_lines"), restarts=1)
    weight_cols = vector_to_columns("weights", "w1", "w2")
    running_mse = (col("total_sse") / col("total_n")).alias("running_mse")
    return versions.select(
        "batch_start", "n", "iterations", *weight_cols, "sse", running_mse
    )


def drift_windows(versions: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute pre- and post-update MSE per window; a widening gap indicates drift."""
    totals = windows.reduce(versions, "batch_start", [], sums("n", "prior_sse", "sse"))
    return totals.select(
        "window_start",
        "n",
        (col("prior_sse") / col("n")).alias("prior_mse"),
        (col("sse") / col("n")).alias("updated_mse"),
    )


def regression_drift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the point model for drift over 30-second windows that slide every 5 seconds."""
    job = PointTrainer(scratch_folder(spark, "regression_drift_windows"))
    versions = replay(job, recording(spark, data_dir, "regression_lines"))
    return drift_windows(versions, SlidingWindows())


class StepSizeSweep(BatchedJob):
    """Trains one model per step size on the same points, computing their moments only once."""

    condenses_input = True

    def __init__(
        self,
        folder: Location,
        step_sizes: Sequence[float],
        dimensions: int = DIMENSIONS,
    ) -> None:
        super().__init__(folder)
        self.step_sizes = sorted(set(map(float, step_sizes)))
        self.models = LinearModelSet(folder / "models", dimensions)

    def transform(self, lines: DataFrame) -> DataFrame:
        return points(lines, self.models.dimensions).select(
            "received_at", "label", "features"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return regression.compute_moments(df, ["batch_start"], self.models.dimensions)

    def handle(self, batches: Batches) -> None:
        moments_by_step_size = batches.rows.withColumn(
            "step_size", explode(lit(self.step_sizes))
        )
        self.models.learn(self._named(moments_by_step_size), batches.epoch)

    def result(self) -> DataFrame:
        """Return one row per step size, with null weights and MSE for diverged models."""
        step_sizes_df = create_small_df(
            self.spark, zip(self.step_sizes), "step_size double"
        )
        models = self._named(step_sizes_df).join(self.models.read(), "model", "left")
        diverged = coalesce("diverged", lit(False))
        weights = coalesce("weights", array_repeat(lit(0.0), self.models.dimensions))
        return models.select(
            "step_size",
            diverged.alias("diverged"),
            when(~diverged, weights).alias("weights"),
            when(~diverged, col("prior_mse")).alias("prior_mse"),
        )

    @staticmethod
    def _named(df: DataFrame) -> DataFrame:
        return df.withColumn("model", col("step_size").cast("string"))


def regression_step_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five step sizes on the recorded socket points."""
    folder = scratch_folder(spark, "regression_step_sweep")
    job = StepSizeSweep(folder, step_sizes=[0.001, 0.01, 0.1, 0.3, 1000])
    models = replay(job, recording(spark, data_dir, "regression_lines"))
    return models.select(
        "step_size", "diverged", *vector_to_columns("weights", "w1", "w2"), "prior_mse"
    )


def refit_linear_model(
    lines: DataFrame, folder: Location, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Fit and save gradient descent and least squares models in one pass over all stored points."""
    moments = regression.compute_global_moments(points(lines, dimensions), dimensions)
    rows = []
    if moments is not None:
        n = int(moments.n[0])
        for method, weights in (
            ("descent", regression.fit_gradient_descent(moments, GradientDescent())),
            ("least_squares", regression.fit_least_squares(moments)),
        ):
            (sse,) = moments.squared_error(weights[np.newaxis])
            rows.append((method, n, weights.tolist(), sse / n))
    schema = "method string, n bigint, weights array<double>, mse double"
    return write_snapshot(create_small_df(folder.spark, rows, schema), folder / "fits")


def regression_full_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full-batch gradient descent with the optimal least squares fit."""
    lines = recording(spark, data_dir, "regression_lines").table()
    fits = refit_linear_model(lines, scratch_folder(spark, "regression_full_refit"))
    return fits.select("method", "n", *vector_to_columns("weights", "w1", "w2"), "mse")
