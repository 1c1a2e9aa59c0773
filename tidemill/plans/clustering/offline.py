"""Batch k-means on stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemill.functions.vectors import squared_distance
from tidemill.operators import kmeans
from tidemill.operators.centers import ClusterModel, ClusterStats
from tidemill.operators.frames import cached, create_small_df
from tidemill.operators.joins import join_lookup_table
from tidemill.operators.points import parse_points, vectors
from tidemill.plans.clustering.online import (
    DIMENSIONS,
    MAIN_MODEL,
    explode_coordinates,
    load_initial_centers,
)
from tidemill.sinks.tables import write_snapshot
from tidemill.sources.layouts import CENTER_SCHEMA
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder

_FITTED_CENTER_SCHEMA = f"{CENTER_SCHEMA}, n bigint, cost double"
_MEMBERSHIP_SCHEMA = "vec_id bigint, cluster int, cost double"


def store_centers(
    model: ClusterModel, stats: ClusterStats, folder: Location
) -> DataFrame:
    """Write centers with their cluster sizes and costs, as a set for initializing online jobs."""
    columns = (
        model.ids,
        model.centers.tolist(),
        stats.counts.tolist(),
        stats.costs.tolist(),
    )
    rows = ((center_id, MAIN_MODEL, *values) for center_id, *values in zip(*columns))
    return write_snapshot(
        create_small_df(folder.spark, rows, _FITTED_CENTER_SCHEMA), folder / "centers"
    )


def store_parsed_points(
    lines: DataFrame,
    folder: Location,
    dimensions: int = DIMENSIONS,
    legacy_last_zero: bool = False,
) -> DataFrame:
    """Parse vector files once and write a typed table with one row per input line."""
    parsed_df = parse_points(lines, dimensions, legacy_last_zero)
    points_df = parsed_df.select("file_id", "line_no", "status", "label", "features")
    return write_snapshot(points_df, folder / "points")


def point_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training lines into labels and features, reporting the reason for any failure."""
    lines = recording(spark, data_dir, "cluster_train_lines").table()
    return store_parsed_points(lines, scratch_folder(spark, "point_line_parse"))


def revive_dying_cluster(lines: DataFrame, start: ClusterModel) -> DataFrame:
    """Train on all vectors as one batch and mark each center as split, revived or kept."""
    (stats,) = kmeans.tally(vectors(lines, start.dimensions), [start])
    trained_model = start.absorb(stats, decay=1.0)
    roles = dict(zip(trained_model.dying_pair() or (), ("split", "revived")))
    final_model = trained_model.revive()
    centers = zip(
        final_model.ids, final_model.centers.tolist(), final_model.weights.tolist()
    )
    rows = ((*center, roles.get(index, "kept")) for index, center in enumerate(centers))
    schema = "center_id bigint, center array<double>, weight double, role string"
    return create_small_df(lines.sparkSession, rows, schema)


def kmeans_dying_cluster_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the ``stale`` initial centers, one of which has no points assigned to it."""
    lines = recording(spark, data_dir, "cluster_train_lines").table()
    centers = revive_dying_cluster(
        lines, load_initial_centers(spark, data_dir, "stale")
    )
    return explode_coordinates(centers).select(
        "center_id", "dim", "coordinate", "weight", "role"
    )


def refit_clusters(
    lines: DataFrame, folder: Location, start: ClusterModel, iterations: int = 20
) -> DataFrame:
    """Refit centers on all stored vectors and save them, as one online pass does not converge."""
    with cached(vectors(lines, start.dimensions).select("features")) as features_df:
        return store_centers(
            *kmeans.refit_centers(features_df, start, iterations), folder
        )


def kmeans_full_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ``main`` centers on all training vectors."""
    lines = recording(spark, data_dir, "cluster_train_lines").table()
    folder = scratch_folder(spark, "kmeans_full_refit")
    centers = refit_clusters(lines, folder, load_initial_centers(spark, data_dir))
    return explode_coordinates(centers).select(
        "center_id", "dim", "coordinate", "n", "cost"
    )


def cluster_embeddings(
    embeddings: DataFrame,
    folder: Location,
    clusters: int = 10,
    dimensions: int = 64,
    iterations: int = 10,
) -> DataFrame:
    """Assign each embedding a ``cluster`` and a ``cost`` (squared distance to the cluster mean).

    The means are stored as centers. Vectors with the wrong length or with null or non-finite
    elements are quarantined.
    """
    is_valid = kmeans.is_valid_vector(col("embedding"), dimensions)
    write_snapshot(embeddings.filter(~is_valid), folder / "quarantine")
    valid_df = embeddings.filter(is_valid).select(
        "vec_id", col("embedding").alias("features")
    )
    with cached(valid_df):
        initial_centers = kmeans.first_distinct_vectors(valid_df, "vec_id", clusters)
        if not initial_centers:
            return write_snapshot(
                create_small_df(folder.spark, [], _MEMBERSHIP_SCHEMA),
                folder / "members",
            )
        model, stats = kmeans.refit_centers(
            valid_df, ClusterModel.at(initial_centers), iterations
        )
        means = store_centers(*model.settle(stats), folder).select(
            "center_id", "center"
        )
        assigned_df = join_lookup_table(
            kmeans.assign(valid_df, model),
            means,
            "center_id",
            at_most=clusters,
            values=dimensions,
        )
        cost = squared_distance(col("features"), col("center"))
        members = assigned_df.withColumns(
            {"cluster": col("center_id").cast("int"), "cost": cost}
        )
        return write_snapshot(members, folder / "members", _MEMBERSHIP_SCHEMA)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 64-dimensional embeddings into ten clusters."""
    embeddings = recording(spark, data_dir, "embeddings").table()
    return cluster_embeddings(embeddings, scratch_folder(spark, "embedding_clusters"))
