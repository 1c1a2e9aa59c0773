"""Online models trained incrementally on each batch of a stream.

Each trigger starts from the state persisted by earlier epochs, never from in-memory state, so a
retried trigger or restarted job produces the same models as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    desc,
    exists,
    lit,
    max_by,
)

from tidemill.functions.times import MICROS_PER_SECOND
from tidemill.functions.vectors import dot
from tidemill.operators import kmeans, regression
from tidemill.operators.centers import ClusterModel, OnlineUpdateRule, ClusterStats
from tidemill.operators.descent import GradientDescent
from tidemill.operators.frames import create_small_df, sums
from tidemill.operators.running import join_versions_as_of
from tidemill.session import get_shuffle_partitions
from tidemill.sinks.display import Display, format_line
from tidemill.sinks.tables import EpochTable, MergeTable
from tidemill.storage import Location
from tidemill.streaming.batched import Batches


class OnlineLinearModel:
    """A linear model with no intercept and zero initial weights, versioned per batch.

    Each version stores its own batch's metrics plus the cumulative ``total_n`` and ``total_sse``.
    """

    def __init__(
        self, folder: Location, dimensions: int, descent: GradientDescent | None = None
    ) -> None:
        self.dimensions = dimensions
        self.descent = descent or GradientDescent()
        self.versions = EpochTable(
            folder, f"{regression.MODEL_VERSION_SCHEMA}, total_n long, total_sse double"
        )

    def summarise(self, points_df: DataFrame) -> DataFrame:
        """Aggregate points into per-batch moments, the model's sufficient statistics."""
        return regression.compute_moments(points_df, ["batch_start"], self.dimensions)

    def learn(self, points_df: DataFrame, epoch: int) -> DataFrame:
        """Train on each batch of points in order, and return the new model versions."""
        return self.learn_summaries(self.summarise(points_df), epoch)

    def learn_summaries(self, moments_df: DataFrame, epoch: int) -> DataFrame:
        """Train on the per-batch moments from `summarise`, and return the new model versions.

        If the weights become non-finite, the trigger fails and stores none of its versions.
        """
        previous_version = (
            self.current(before=epoch).select("weights", "total_n", "total_sse").first()
        )
        weights, total_n, total_sse = previous_version or (
            [0.0] * self.dimensions,
            0,
            0.0,
        )
        training_df = moments_df.withColumns(
            {"model": lit("linear"), "weights": lit(weights)}
        )
        versions_df = regression.train_online(
            training_df, self.dimensions, self.descent, tasks=1
        )
        cumulative_window = Window.partitionBy("model").orderBy("batch_start")
        validated_df = versions_df.withColumns(
            {
                "weights": regression.require_finite_weights(),
                "total_n": total_n + F.sum("n").over(cumulative_window),
                "total_sse": total_sse + F.sum("sse").over(cumulative_window),
            }
        )
        self.versions.write(validated_df, epoch)
        return self.versions.at(epoch)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest version as a single row, or an empty DataFrame if untrained."""
        return self.versions.latest(before).orderBy(desc("batch_start")).limit(1)

    def predict(
        self,
        points_df: DataFrame,
        versions_df: DataFrame,
        batches: Batches,
        *metric_columns: str,
    ) -> DataFrame:
        """Add ``prediction`` and any ``metric_columns`` using each batch's model version."""
        per_batch_df = versions_df.select("batch_start", "weights", *metric_columns)
        joined_df = batches.attach(
            points_df, per_batch_df, values=self.dimensions + len(metric_columns)
        )
        prediction = dot(col("features"), col("weights"), self.dimensions)
        return joined_df.withColumn("prediction", prediction).drop("weights")

    def score(self, points_df: DataFrame, batches: Batches) -> DataFrame:
        """Score points from another stream using the latest version as of each point's batch."""
        versions_df = self.current(before=batches.epoch)
        if self.versions.has(batches.epoch):
            versions_df = versions_df.unionByName(self.versions.at(batches.epoch))
        as_of_df = join_versions_as_of(
            points_df, versions_df.select("batch_start", "weights"), batches.starts
        )
        weights = coalesce("version.weights", array_repeat(lit(0.0), self.dimensions))
        return self.predict(points_df, as_of_df.withColumn("weights", weights), batches)


def show_training(
    display: Display,
    batches: Batches,
    metrics_df: DataFrame,
    predictions_df: DataFrame | None = None,
) -> None:
    """Display each batch's training metrics, alongside its first predictions if provided."""
    metric_columns = metrics_df.drop("batch_start").columns
    if predictions_df is None:
        display.report(metrics_df, batches.epoch, format_line(*metric_columns))
    else:
        joined_df = batches.attach(predictions_df, metrics_df, len(metric_columns))
        line = format_line("label", "prediction", *metric_columns)
        display.show(joined_df, batches.epoch, line, ["received_at", "label"])


class LinearModelSet:
    """A set of independent linear models that stores only the current state of each.

    A model whose weights ever exceed the divergence threshold is flagged as ``diverged`` without
    affecting the others.
    """

    _DIVERGED_ABOVE = 1e12

    def __init__(
        self, folder: Location, dimensions: int, descent: GradientDescent | None = None
    ) -> None:
        self.dimensions = dimensions
        self.descent = descent or GradientDescent()
        self.table = MergeTable(
            folder,
            "model string, batch_start timestamp, weights array<double>, diverged boolean, "
            "n bigint, batches bigint, prior_sse double",
            keys=["model"],
            reducers=[
                F.max("batch_start").alias("batch_start"),
                max_by("weights", "batch_start").alias("weights"),
                bool_or("diverged").alias("diverged"),
                *sums("n", "batches", "prior_sse"),
            ],
        )

    def learn(self, moments_df: DataFrame, epoch: int) -> None:
        """Train on the moments of each ``model`` and ``batch_start``."""
        previous_weights_df = self.table.read(before=epoch, matching=moments_df).select(
            "model", "weights"
        )
        versions_df = regression.train_online(
            moments_df.join(previous_weights_df, "model", "left"),
            self.dimensions,
            self.descent,
            tasks=get_shuffle_partitions(moments_df.sparkSession),
        )
        # Spark orders NaN above every number, so this catches non-finite weights too.
        has_diverged = exists(
            "weights", lambda weight: F.abs(weight) > self._DIVERGED_ABOVE
        )
        updates_df = versions_df.withColumns(
            {"diverged": has_diverged, "batches": lit(1)}
        )
        self.table.write(self.table.reduce(updates_df), epoch)

    def read(self) -> DataFrame:
        """Return each model with its ``prior_mse``, measured on batches before training on them."""
        return self.table.read().withColumn("prior_mse", col("prior_sse") / col("n"))


class OnlineKMeans:
    """Named k-means models trained together on the same vectors, versioned per batch.

    The initial centers are stored as a version with a null ``batch_start``.
    """

    _VERSIONS = (
        "model string, batch_start timestamp, center_id bigint, center array<double>, "
        "weight double, gained bigint"
    )

    def __init__(
        self,
        folder: Location,
        initial_models: Mapping[str, ClusterModel],
        rule: OnlineUpdateRule,
    ) -> None:
        self.spark = folder.spark
        self.rule = rule
        (self.dimensions,) = {model.dimensions for model in initial_models.values()}
        self.sizes = {name: len(model.ids) for name, model in initial_models.items()}
        self._center_count = sum(self.sizes.values())
        self.versions = EpochTable(folder, self._VERSIONS)
        self.versions.create(self._frame([(None, list(initial_models.values()), None)]))

    def learn(self, vectors_df: DataFrame, epoch: int) -> None:
        """Train on each batch of vectors in order, storing a version after each."""
        if self.versions.has(epoch):
            return
        models = list(self.current(before=epoch).values())
        new_versions = kmeans.train_online(
            vectors_df, models, self.rule, self.versions.folder
        )
        # Write a large backlog in parts to limit the number of versions held in memory.
        versions_per_part = (
            kmeans.MAX_MODEL_COORDINATES // (self._center_count * self.dimensions) or 1
        )
        self.versions.write_parts(
            map(self._frame, batched(new_versions, versions_per_part)), epoch
        )

    def newest(self, before: int | None = None) -> DataFrame:
        """Return the latest version, with one row per model and center."""
        return (
            self.versions.latest(before)
            .orderBy(desc("batch_start"))
            .limit(self._center_count)
        )

    def current(self, before: int | None = None) -> dict[str, ClusterModel]:
        """Load the latest version of each model."""
        rows = sorted(
            self.newest(before).drop("batch_start").collect(), key=lambda r: r.center_id
        )

        def build_model(name: str) -> ClusterModel:
            ids, centers, weights = zip(
                *((r.center_id, r.center, r.weight) for r in rows if r.model == name)
            )
            return ClusterModel(ids, np.array(centers), np.array(weights))

        return {name: build_model(name) for name in self.sizes}

    def score(
        self, vectors_df: DataFrame, epoch: int, model_name: str
    ) -> Iterator[DataFrame]:
        """Assign a trigger's vectors to clusters using stored versions; see `assign_as_of_batch`."""
        versions_df = self.newest(before=epoch)
        if self.versions.has(epoch):
            versions_df = versions_df.unionByName(self.versions.at(epoch))
        model_versions_df = versions_df.filter(col("model") == model_name)
        return kmeans.assign_as_of_batch(
            vectors_df, model_versions_df, self.sizes[model_name], self.dimensions
        )

    def _frame(
        self,
        versions: Iterable[
            tuple[int | None, list[ClusterModel], list[ClusterStats] | None]
        ],
    ) -> DataFrame:
        rows = []
        for start_seconds, models, cluster_stats in versions:
            start_micros = (
                None if start_seconds is None else start_seconds * MICROS_PER_SECOND
            )
            for model_index, (name, model) in enumerate(zip(self.sizes, models)):
                assigned_counts = (
                    cluster_stats[model_index].counts.tolist()
                    if cluster_stats
                    else repeat(0)
                )
                columns = (
                    model.ids,
                    model.centers.tolist(),
                    model.weights.tolist(),
                    assigned_counts,
                )
                rows += [(name, start_micros, *center) for center in zip(*columns)]
        return create_small_df(self.spark, rows, self._VERSIONS)
