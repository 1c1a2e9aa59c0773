"""Linear regression on points with ``label`` and ``features``.

Means and covariances are sufficient statistics for squared error. A single aggregation with a
map-side combine therefore replaces the full scan that every gradient step would otherwise need,
and produces the same weights.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    forall,
    format_string,
    lit,
    raise_error,
    when,
)

from tidemill.functions.text import is_finite
from tidemill.functions.times import format_utc
from tidemill.operators.descent import DescentTrajectories, GradientDescent, Moments

# One row per model and batch. The prior_* columns hold the values before training on the batch.
MODEL_VERSION_SCHEMA = (
    "model string, batch_start timestamp, n bigint, iterations int, "
    "prior_weights array<double>, weights array<double>, prior_sse double, sse double"
)

# Singular values below this fraction of the largest are treated as numerical noise.
_RANK_TOLERANCE = 1e-13
# A feature is treated as constant if its standard deviation is below this fraction of its mean.
_SPREAD_TOLERANCE = 1e-12


def compute_moments(
    points: DataFrame, group_cols: Sequence[str], num_features: int
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and ``covariance`` of the features and label per group."""
    terms = [*(f"features[{i}]" for i in range(num_features)), "label"]
    means = ", ".join(f"avg({term})" for term in terms)
    # Sorting each pair lets Spark compute the symmetric entries of the matrix only once.
    covariances = ", ".join(
        "covar_pop({}, {})".format(*sorted((a, b))) for a in terms for b in terms
    )
    return points.groupBy(*group_cols).agg(
        count("*").alias("n"),
        expr(f"array({means})").alias("mean"),
        expr(f"array({covariances})").alias("covariance"),
    )


def train_online(
    batches: DataFrame, num_features: int, optimizer: GradientDescent, tasks: int
) -> DataFrame:
    """Train models incrementally and return their versions as `MODEL_VERSION_SCHEMA` rows.

    ``batches`` is the output of `compute_moments` per ``model`` and ``batch_start``. Each model is
    initialised from its ``weights`` column, or with zeros if that is null or absent. A
    ``step_size`` column overrides the optimizer's step size. Models are distributed over ``tasks``
    partitions. A model's batches must be processed sequentially, but each is one small row
    regardless of batch size.
    """
    initial_weights = array_repeat(lit(0.0), num_features)
    if "weights" in batches.columns:
        initial_weights = coalesce("weights", initial_weights)
    if "step_size" not in batches.columns:
        batches = batches.withColumn("step_size", lit(float(optimizer.step_size)))
    return (
        batches.withColumn("weights", initial_weights)
        .repartition(tasks, "model")
        .sortWithinPartitions("model", "batch_start")
        .mapInArrow(optimizer.fold, MODEL_VERSION_SCHEMA)
    )


def with_prior_weights(versions: DataFrame) -> DataFrame:
    """Replace ``weights`` and ``sse`` with their values from before training on each batch."""
    return versions.withColumns(
        {"weights": col("prior_weights"), "sse": col("prior_sse")}
    )


def squared_error() -> Column:
    """Return the squared difference between a row's ``label`` and ``prediction``."""
    return F.pow(col("label") - col("prediction"), 2)


def require_finite_weights() -> Column:
    """Return the ``weights`` of a model version, failing the query if the model has diverged."""
    error_message = format_string(
        "non-finite weights after the batch of %s: scale the features or lower the step size",
        format_utc("batch_start"),
    )
    weights = col("weights")
    return when(forall(weights, is_finite), weights).otherwise(
        raise_error(error_message)
    )


def compute_global_moments(points: DataFrame, num_features: int) -> Moments | None:
    """Compute the moments over all points, or return ``None`` if the input is empty."""
    moments_table = (
        compute_moments(points, [], num_features).filter(col("n") > 0).toArrow()
    )
    return Moments(moments_table.to_batches()[0]) if moments_table.num_rows else None


def fit_gradient_descent(moments: Moments, optimizer: GradientDescent) -> np.ndarray:
    """Fit weights with full-batch gradient descent, starting from zero."""
    trajectories = DescentTrajectories(
        optimizer, moments, np.array([optimizer.step_size])
    )
    weights, _ = trajectories.follow(np.array([0]), np.zeros_like(moments.cross))
    return weights[0]


def fit_least_squares(moments: Moments) -> np.ndarray:
    """Return the minimum-norm least-squares weights, without an intercept."""
    return _solve(moments.gram[0], moments.cross[0])


def fit_with_intercept(moments: Moments) -> tuple[np.ndarray, float]:
    """Return the least-squares weights and intercept. Constant features get weight 0."""
    covariance = moments.covariance[0]
    mean = moments.mean[0]
    stddev = np.sqrt(np.diag(covariance)[:-1])
    has_variance = stddev > _SPREAD_TOLERANCE * np.abs(mean[:-1])
    scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=has_variance)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    weights = _solve(correlation, covariance[:-1, -1] * scale) * scale
    return weights, float(mean[-1] - weights @ mean[:-1])


def _solve(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    if not (np.isfinite(matrix).all() and np.isfinite(target).all()):
        raise ValueError("the points are too large for their squares to be finite")
    return np.linalg.pinv(matrix, _RANK_TOLERANCE, hermitian=True) @ target
