"""Streaming k-means that trains on incoming files and scores a second stream."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sqrt,
    when,
)

from tidemill.operators import kmeans
from tidemill.operators.centers import ClusterModel, OnlineUpdateRule
from tidemill.operators.frames import create_small_df
from tidemill.operators.joins import join_lookup_table
from tidemill.operators.points import OK, parse_points, points, vectors
from tidemill.operators.ranking import top_n_per_group
from tidemill.sinks.display import Display, FileDisplay, format_line
from tidemill.sinks.tables import EpochTable, SnapshotTable, write_snapshot
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import Batches
from tidemill.streaming.models import OnlineKMeans
from tidemill.streaming.replay import replay
from tidemill.streaming.screening import QuarantineJob, keep_if_rejected

DIMENSIONS = 8
MAIN_MODEL = "main"


def load_initial_centers(
    spark: SparkSession, data_dir: str, center_set: str = MAIN_MODEL
) -> ClusterModel:
    """Load a named set of initial centers from the data directory."""
    centers = recording(spark, data_dir, "initial_centers").table()
    return kmeans.load_center_set(centers, center_set, DIMENSIONS)


def explode_coordinates(centers: DataFrame) -> DataFrame:
    """Explode each ``center`` into rows of ``dim`` (1-based) and ``coordinate``."""
    exploded_df = centers.select("*", posexplode("center").alias("dim", "coordinate"))
    return exploded_df.withColumn("dim", col("dim") + 1)


class ClusterTrainer(QuarantineJob):
    """Trains one model, or several named models, on vector lines and quarantines invalid lines.

    Displays the number of training vectors in each batch.
    """

    quarantine_schema = (
        "trains boolean, file_id bigint, line_id bigint, reason string, line string"
    )

    def __init__(
        self,
        folder: Location,
        start: ClusterModel | Mapping[str, ClusterModel],
        rule: OnlineUpdateRule | None = None,
        legacy_last_zero: bool = False,
        display: Display | None = None,
    ) -> None:
        super().__init__(folder)
        self.display = display or FileDisplay(folder / "shown")
        self.training_display = self.display.beside("training")
        self.legacy_last_zero = legacy_last_zero
        initial_models = (
            {MAIN_MODEL: start} if isinstance(start, ClusterModel) else start
        )
        self.model = OnlineKMeans(
            folder / "model", initial_models, rule or OnlineUpdateRule()
        )

    def fixed_parameters(self) -> dict[str, object]:
        shape = {"dimensions": self.model.dimensions, "clusters": self.model.sizes}
        return {
            **super().fixed_parameters(),
            **shape,
            "legacy_last_zero": self.legacy_last_zero,
        }

    def transform(self, training: DataFrame) -> DataFrame:
        return self._parse(
            training.withColumnRenamed("line_no", "line_id"), trains=True
        )

    def counted(self) -> dict[str, Column]:
        return {**super().counted(), "training": isnull("reason") & col("trains")}

    def use(self, accepted: Batches) -> None:
        if accepted.counts["training"]:
            self.model.learn(accepted.rows.filter("trains"), accepted.epoch)
            counts = self.training_counts(self.model.versions.at(accepted.epoch))
            self.training_display.report(
                counts, accepted.epoch, format_line("training_vectors")
            )

    def training_counts(self, versions: DataFrame) -> DataFrame:
        """Count the training vectors per model version. All models train on the same vectors."""
        per_batch = versions.filter(col("model") == min(self.model.sizes)).groupBy(
            "batch_start"
        )
        return per_batch.agg(F.sum("gained").alias("training_vectors"))

    def history(self) -> DataFrame:
        """Return the centers after each training batch, with counts of newly assigned vectors."""
        return self.model.versions.read().filter(col("batch_start").isNotNull())

    def result(self) -> DataFrame:
        """Return the current centers."""
        return self.model.newest()

    def _parse(self, lines: DataFrame, trains: bool) -> DataFrame:
        """Parse and validate lines. Training needs only features; scoring also reports a label."""
        is_valid = col("features").isNotNull() if trains else col("status") == OK
        return (
            parse_points(lines, self.model.dimensions, self.legacy_last_zero)
            .withColumns(
                {"trains": lit(trains), "reason": when(~is_valid, col("status"))}
            )
            .withColumn("line", keep_if_rejected("line"))
            .drop("status")
        )


class _TrainerWithTestStream(ClusterTrainer):
    """Runs training and scoring in a single streaming query.

    This ensures each point is scored by the model trained up to and including its own batch, even
    when processing a backlog or retrying a trigger. Scoring never updates the model.
    """

    def transform(self, training: DataFrame, test: DataFrame) -> DataFrame:
        test_points = self._parse(test.drop("sender"), trains=False)
        return (
            super()
            .transform(training)
            .unionByName(test_points, allowMissingColumns=True)
        )

    def use(self, accepted: Batches) -> None:
        super().use(accepted)
        if accepted.counts["accepted"] > accepted.counts["training"]:
            test_points = accepted.rows.filter("NOT trains")
            self.report(
                self.model.score(test_points, accepted.epoch, MAIN_MODEL),
                accepted.epoch,
            )

    @abstractmethod
    def report(self, scored_dfs: Iterable[DataFrame], epoch: int) -> None:
        """Process one trigger's scored test points, supplied as one or more DataFrames."""


class ClusterScorer(_TrainerWithTestStream):
    """Stores and displays the label and current cluster assignment of each test point."""

    def __init__(self, folder: Location, start: ClusterModel, **training) -> None:
        super().__init__(folder, start, **training)
        self.assignments = EpochTable(
            folder / "assignments",
            "batch_start timestamp, line_id bigint, label double, center_id bigint",
        )

    def report(self, scored_dfs: Iterable[DataFrame], epoch: int) -> None:
        self.assignments.write_parts(scored_dfs, epoch)
        assignments = self.assignments.at(epoch)
        self.display.show(
            assignments, epoch, format_line("label", "center_id"), ["line_id"]
        )

    def result(self) -> DataFrame:
        return self.assignments.read()


def kmeans_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test point to a cluster using the model as of its arrival."""
    folder = scratch_folder(spark, "kmeans_train_and_score")
    return replay(
        ClusterScorer(folder, load_initial_centers(spark, data_dir)),
        recording(spark, data_dir, "cluster_train_lines"),
        recording(spark, data_dir, "cluster_test_lines"),
    ).drop("batch_start")


def legacy_kmeans_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score with legacy parsing, which sets the last feature of every vector to 0."""
    folder = scratch_folder(spark, "legacy_kmeans_scoring")
    return replay(
        ClusterScorer(
            folder, load_initial_centers(spark, data_dir), legacy_last_zero=True
        ),
        recording(spark, data_dir, "cluster_train_lines"),
        recording(spark, data_dir, "cluster_test_lines"),
    ).drop("batch_start")


class FarthestPoints(_TrainerWithTestStream):
    """Tracks each cluster's farthest test points, by distance to the center at scoring time."""

    places = 20

    def __init__(self, folder: Location, start: ClusterModel, **training) -> None:
        super().__init__(folder, start, **training)
        self.candidates = SnapshotTable(
            folder / "candidates",
            "center_id bigint, place int, line_id bigint, distance double",
        )

    def report(self, scored_dfs: Iterable[DataFrame], epoch: int) -> None:
        # Filtering directly on the cluster assignment would make Spark compute it twice.
        distance = when(col("trained"), sqrt("cost"))
        new_dfs = (df.withColumn("distance", distance) for df in scored_dfs)
        previous_dfs = (
            [self.candidates.read(before=epoch)] if self.candidates.exists() else []
        )
        self.candidates.write_parts(
            map(self._farthest, chain(previous_dfs, new_dfs)), epoch
        )

    def result(self) -> DataFrame:
        return self._farthest(self.candidates.read())

    def _farthest(self, df: DataFrame) -> DataFrame:
        ranked_df = top_n_per_group(
            df, ["center_id"], [desc("distance"), "line_id"], self.places
        )
        return ranked_df.filter(isnotnull("distance"))


def kmeans_farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty test points in each cluster that are farthest from its center."""
    folder = scratch_folder(spark, "kmeans_farthest_points")
    return replay(
        FarthestPoints(folder, load_initial_centers(spark, data_dir)),
        recording(spark, data_dir, "cluster_train_lines"),
        recording(spark, data_dir, "cluster_test_lines"),
    )


def kmeans_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the centers after each training batch, restarting the job halfway through."""
    folder = scratch_folder(spark, "kmeans_model_history")
    job = ClusterTrainer(folder, load_initial_centers(spark, data_dir))
    replay(job, recording(spark, data_dir, "cluster_train_lines"), restarts=1)
    return explode_coordinates(job.history()).select(
        "batch_start", "center_id", "dim", "gained", "coordinate", "weight"
    )


def kmeans_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cluster drift by halving the weight of earlier data at each training batch."""
    folder = scratch_folder(spark, "kmeans_decayed")
    job = ClusterTrainer(
        folder, load_initial_centers(spark, data_dir), OnlineUpdateRule(decay=0.5)
    )
    centers = replay(job, recording(spark, data_dir, "cluster_train_lines"))
    return explode_coordinates(centers).select(
        "center_id", "dim", "coordinate", "weight"
    )


def kmeans_random_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five clusters from seeded random centers."""
    initial_model = ClusterModel.random(5, DIMENSIONS, seed=0)
    job = ClusterTrainer(scratch_folder(spark, "kmeans_random_start"), initial_model)
    centers = replay(job, recording(spark, data_dir, "cluster_train_lines"))
    cluster = col("center_id").cast("int").alias("cluster")
    return explode_coordinates(centers).select(cluster, "dim", "coordinate", "weight")


def crosstab_clusters_and_labels(
    test_points: DataFrame, model: ClusterModel, folder: Location
) -> DataFrame:
    """Cross-tabulate clusters and labels, with each cell's share of its cluster and mean cost."""
    label_stats = (
        kmeans.assign(test_points, model)
        .groupBy("center_id", "label")
        .agg(count("*").alias("n"), avg("cost").alias("mean_cost"))
    )
    crosstab = write_snapshot(label_stats, folder / "agreement")
    cluster_sizes = crosstab.groupBy("center_id").agg(F.sum("n").alias("size"))
    return join_lookup_table(
        crosstab, cluster_sizes, "center_id", at_most=len(model.ids)
    ).select(
        "center_id", "label", "n", (col("n") / col("size")).alias("share"), "mean_cost"
    )


def kmeans_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of test labels across the final online clusters."""
    folder = scratch_folder(spark, "kmeans_label_agreement")
    job = ClusterTrainer(folder, load_initial_centers(spark, data_dir))
    replay(job, recording(spark, data_dir, "cluster_train_lines"))
    test_lines = recording(spark, data_dir, "cluster_test_lines").table()
    return crosstab_clusters_and_labels(
        points(test_lines, DIMENSIONS), job.model.current()[MAIN_MODEL], folder
    )


def compare_models(
    test_vectors: DataFrame, models: Mapping[str, ClusterModel]
) -> DataFrame:
    """Compute each model's mean cost on held-out vectors and unused center count in one pass."""
    model_stats = kmeans.tally(test_vectors, list(models.values())) if models else []
    rows = []
    for (name, model), stats in zip(models.items(), model_stats):
        num_vectors = stats.counts.sum()
        mean_cost = stats.costs.sum() / num_vectors if num_vectors else None
        rows.append((name, len(model.ids), int((model.weights == 0).sum()), mean_cost))
    schema = "center_set string, k int, unused int, test_cost double"
    return create_small_df(test_vectors.sparkSession, rows, schema)


def kmeans_start_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all initial center sets. Dying clusters are not revived, to expose poor sets."""
    centers = recording(spark, data_dir, "initial_centers").table()
    models = kmeans.load_center_sets(centers, DIMENSIONS)
    if models:
        folder = scratch_folder(spark, "kmeans_start_comparison")
        job = ClusterTrainer(folder, models, OnlineUpdateRule(revive_dying=False))
        replay(job, recording(spark, data_dir, "cluster_train_lines"))
        models = job.model.current()
    test_lines = recording(spark, data_dir, "cluster_test_lines").table()
    return compare_models(vectors(test_lines, DIMENSIONS), models)
