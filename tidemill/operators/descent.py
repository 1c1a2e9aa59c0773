"""Gradient descent on squared error, computed from the moments of each batch.

These numerical routines run inside tasks on one summary row per model and batch, never on raw
points. `tidemill.operators.regression` builds and partitions those rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Moments:
    """Count, means and covariances of ``(features..., label)`` for several groups of points."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.n = rows["n"].to_numpy()
        self.mean = _to_matrix(rows["mean"])
        width = self.mean.shape[1]
        self.covariance = _to_matrix(rows["covariance"]).reshape(-1, width, width)
        second_moments = self.covariance + self.mean[:, :, None] * self.mean[:, None, :]
        # E[x x^T] and E[x y], where x is the feature vector and y the label.
        self.gram = second_moments[:, :-1, :-1]
        self.cross = second_moments[:, :-1, -1]

    def squared_error(self, weights: np.ndarray) -> np.ndarray:
        """Return each group's sum of squared errors.

        Uses squared bias plus variance to limit floating-point cancellation.
        """
        residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
        bias = np.einsum("gi,gi->g", residual_coefs, self.mean)
        variance = np.einsum(
            "gi,gij,gj->g", residual_coefs, self.covariance, residual_coefs
        )
        return self.n * (bias * bias + np.maximum(variance, 0.0))


@dataclass(frozen=True)
class GradientDescent:
    """Per-batch gradient descent for a linear model without an intercept.

    Step k updates the weights by ``step_size / sqrt(k)`` times the mean gradient. From the second
    step on, a batch converges once the update norm is below ``tolerance * max(1, |weights|)``.
    """

    step_size: float = 0.1
    max_steps: int = 50
    tolerance: float = 0.001

    def fold(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train each model on its batches in order, given moments sorted by model and time.

        Memory use does not grow with the input: only the weights of the last model in each chunk
        are carried over to the next.
        """
        carryover_weights: dict[str, np.ndarray] = {}
        for chunk in chunks:
            with np.errstate(all="ignore"):
                versions, carryover_weights = self._fold_chunk(chunk, carryover_weights)
            yield versions

    def _fold_chunk(
        self, chunk: pa.RecordBatch, carryover_weights: dict[str, np.ndarray]
    ) -> tuple[pa.RecordBatch, dict[str, np.ndarray]]:
        moments = Moments(chunk)
        trajectories = DescentTrajectories(self, moments, chunk["step_size"].to_numpy())
        models = chunk["model"].to_numpy(zero_copy_only=False)
        has_next_batch = np.append(models[1:] == models[:-1], False)
        prior_weights = _to_matrix(chunk["weights"]).copy()
        prior_weights[0] = carryover_weights.get(models[0], prior_weights[0])
        weights = np.empty_like(prior_weights)
        iterations = np.empty(len(models), dtype=np.int32)

        # Vectorize across models: process every model's first batch, then its second, and so on.
        indices = np.flatnonzero(np.append(True, ~has_next_batch[:-1]))
        while len(indices):
            weights[indices], iterations[indices] = trajectories.follow(
                indices, prior_weights[indices]
            )
            indices = indices[has_next_batch[indices]] + 1
            prior_weights[indices] = weights[indices - 1]

        versions = {
            **{name: chunk[name] for name in ("model", "batch_start", "n")},
            "iterations": iterations,
            "prior_weights": _to_list_array(prior_weights),
            "weights": _to_list_array(weights),
            "prior_sse": moments.squared_error(prior_weights),
            "sse": moments.squared_error(weights),
        }
        return pa.record_batch(versions), {models[-1]: weights[-1]}


class DescentTrajectories:
    """Precomputed gradient descent trajectories for several batches, valid for any initial weights.

    In the eigenbasis of a batch's Gram matrix, each step only rescales the gradient. All steps can
    therefore be derived from one cumulative product, precomputed here for a unit gradient. This is
    vectorized across batches and removes the loop over steps from the sequential per-batch update.
    """

    def __init__(
        self, descent: GradientDescent, moments: Moments, step_sizes: np.ndarray
    ) -> None:
        self._tolerance = descent.tolerance
        self._gram = moments.gram
        self._cross = moments.cross[:, :, None]
        eigenvalues, self._axes = np.linalg.eigh(
            np.where(np.isfinite(self._gram), self._gram, 0.0)
        )
        learning_rates = step_sizes[:, None, None] / np.sqrt(
            np.arange(1, descent.max_steps + 1)
        )
        gradient_scale = np.cumprod(
            1.0 - learning_rates[:, :, :-1] * eigenvalues[:, :, None], axis=2
        )
        # Per-step and cumulative updates, both indexed by (batch, eigenvector, step).
        self._moves = -learning_rates * np.insert(gradient_scale, 0, 1.0, axis=2)
        self._travelled = np.cumsum(self._moves, axis=2)

    def follow(
        self, batch_indices: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train one model per given batch and return the new weights and iteration counts."""
        eigenvectors = self._axes[batch_indices]
        initial_weights = weights[:, :, None]
        to_eigenbasis = eigenvectors.transpose(0, 2, 1)
        gradient = to_eigenbasis @ (
            self._gram[batch_indices] @ initial_weights - self._cross[batch_indices]
        )
        updates = gradient * self._moves[batch_indices]
        cumulative_updates = gradient * self._travelled[batch_indices]
        trajectory = to_eigenbasis @ initial_weights + cumulative_updates

        threshold_sq = self._tolerance**2 * np.maximum(
            1.0, (trajectory * trajectory).sum(axis=1)
        )
        should_stop = (updates * updates).sum(axis=1) < threshold_sq
        should_stop[:, 0], should_stop[:, -1] = False, True
        last_step = should_stop.argmax(axis=1)
        delta = (
            eigenvectors
            @ cumulative_updates[np.arange(len(last_step)), :, last_step, None]
        )
        return weights + delta[:, :, 0], last_step + 1


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
