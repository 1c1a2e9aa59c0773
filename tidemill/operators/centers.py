"""The k-means model and its update rule.

These numerical routines run inside tasks and on the small aggregates that tasks return.
`tidemill.operators.kmeans` distributes the work across those tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cluster is dying when its weight falls below this fraction of the largest weight. It is replaced
# by splitting the largest cluster in two, perturbing each coordinate by a relative SPLIT_OFFSET.
DYING_CLUSTER_THRESHOLD = 1e-8
SPLIT_OFFSET = 1e-14

#: Sentinel start time for the model version that holds the initial centers.
INITIAL_VERSION_START = -(1 << 62)


@dataclass(frozen=True)
class ClusterStats:
    """The count, total cost and sum of the vectors assigned to each cluster."""

    cells: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return self.cells[:, 0].astype(np.int64)

    @property
    def costs(self) -> np.ndarray:
        return self.cells[:, 1]

    @property
    def sums(self) -> np.ndarray:
        return self.cells[:, 2:]


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centers and weights, sorted by ID. Ties are broken by the lowest ID."""

    ids: tuple[int, ...]
    centers: np.ndarray
    weights: np.ndarray

    @classmethod
    def at(
        cls, centers: Sequence[Sequence[float]], ids: Sequence[int] | None = None
    ) -> ClusterModel:
        """Create a model with the given initial centers and zero weights."""
        if not len(centers):
            raise ValueError("clustering needs at least one starting centre")
        ids = range(len(centers)) if ids is None else ids
        sorted_centers = np.array(centers, dtype=float)[np.argsort(ids)]
        return cls(tuple(sorted(ids)), sorted_centers, np.zeros(len(centers)))

    @classmethod
    def random(cls, k: int, dimensions: int, seed: int = 0) -> ClusterModel:
        """Create a model with ``k`` centers drawn from a seeded standard normal distribution."""
        return cls.at(np.random.RandomState(seed).standard_normal((k, dimensions)))

    @property
    def dimensions(self) -> int:
        return self.centers.shape[1]

    def assign(self, features: pa.Array) -> pa.Array:
        """Return the ``center_id`` and ``cost`` of each vector's nearest center."""
        indices, costs = _find_nearest_centers(
            _to_coordinate_matrix(features), self.centers[:, :, None]
        )
        return _to_struct_array(center_id=np.take(self.ids, indices), cost=costs)

    def tally(self, coordinates: np.ndarray) -> ClusterStats:
        """Assign vectors to their nearest centers and compute per-cluster statistics."""
        indices, costs = _find_nearest_centers(coordinates, self.centers[:, :, None])
        columns = (None, costs, *coordinates)
        return ClusterStats(
            np.column_stack([np.bincount(indices, c, len(self.ids)) for c in columns])
        )

    def absorb(self, stats: ClusterStats, decay: float) -> ClusterModel:
        """Decay all weights, then update each center's running mean with its assigned vectors."""
        decayed_weights = self.weights * decay
        weights = decayed_weights + stats.counts
        nonempty = stats.counts > 0
        centers = self.centers.copy()
        centers[nonempty] = (
            decayed_weights[nonempty, None] * centers[nonempty] + stats.sums[nonempty]
        ) / weights[nonempty, None]
        return replace(self, centers=centers, weights=weights)

    def settle(self, stats: ClusterStats) -> tuple[ClusterModel, ClusterStats]:
        """Move each center to the mean of its assigned vectors and adjust the costs to match."""
        updated_model = self.absorb(stats, decay=0.0)
        cost_reduction = stats.counts * np.square(
            updated_model.centers - self.centers
        ).sum(axis=1)
        costs = np.maximum(stats.costs - cost_reduction, 0.0)
        return updated_model, ClusterStats(
            np.column_stack([stats.counts, costs, stats.sums])
        )

    def dying_pair(self) -> tuple[int, int] | None:
        """Return the indices of the largest and smallest clusters if the smallest is dying."""
        largest = int(self.weights.argmax())
        smallest = int(self.weights.argmin())
        is_dying = (
            self.weights[smallest] < DYING_CLUSTER_THRESHOLD * self.weights[largest]
        )
        return (largest, smallest) if is_dying else None

    def revive(self) -> ClusterModel:
        """Replace a dying cluster, if there is one, by splitting the largest cluster in two."""
        pair = self.dying_pair()
        if pair is None:
            return self
        centers = self.centers.copy()
        weights = self.weights.copy()
        indices = list(pair)
        split_center = self.centers[pair[0]]
        offset = SPLIT_OFFSET * np.maximum(np.abs(split_center), 1.0)
        centers[indices] = split_center + offset, split_center - offset
        weights[indices] = weights[indices].mean()
        return replace(self, centers=centers, weights=weights)


class ModelHistory:
    """Versions of a model, each valid from its start time (epoch seconds) until the next one."""

    def __init__(self, rows: Sequence[tuple[int, int, Sequence[float]]]) -> None:
        """Load complete versions from ``(start, center_id, center)`` rows in ascending order."""
        starts, ids, centers = zip(*rows)
        self.starts = np.unique(starts)
        self._ids = np.unique(ids)
        by_version = np.reshape(centers, (len(self.starts), len(self._ids), -1))
        self._by_center = by_version.transpose(1, 2, 0)

    def assign(self, epoch_seconds: pa.Array, features: pa.Array) -> pa.Array:
        """Like `ClusterModel.assign`, but use the model version as of each vector's timestamp.

        The additional ``trained`` field is false where the initial centers were used.
        """
        version_indices = (
            np.searchsorted(self.starts, epoch_seconds.to_numpy(), side="right") - 1
        )
        as_of_centers = (center[:, version_indices] for center in self._by_center)
        indices, costs = _find_nearest_centers(
            _to_coordinate_matrix(features), as_of_centers
        )
        is_trained = self.starts[version_indices] > INITIAL_VERSION_START
        return _to_struct_array(
            center_id=self._ids[indices], cost=costs, trained=is_trained
        )


@dataclass(frozen=True)
class OnlineUpdateRule:
    """Per-batch update rule for online k-means. A ``decay`` of 1 keeps all history, 0 none."""

    decay: float = 1.0
    revive_dying: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.decay <= 1:
            raise ValueError("decay must lie between 0 and 1")

    def update(self, model: ClusterModel, stats: ClusterStats) -> ClusterModel:
        updated_model = model.absorb(stats, self.decay)
        return updated_model.revive() if self.revive_dying else updated_model


def tally_partition(
    models: Sequence[ClusterModel], chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one packed row of all models' cluster statistics, or nothing for an empty partition."""
    packed = sum(
        np.concatenate([model.tally(coordinates).cells for model in models]).ravel()
        for coordinates in (
            _to_coordinate_matrix(chunk["features"]) for chunk in chunks
        )
    )
    if np.ndim(packed):
        yield pa.record_batch({"packed": [packed]})


def unpack_cluster_stats(
    packed: np.ndarray, models: Sequence[ClusterModel]
) -> list[ClusterStats]:
    """Split the packed output of `tally_partition` into one `ClusterStats` per model."""
    ends = np.cumsum([len(model.ids) for model in models])
    return [
        ClusterStats(cells)
        for cells in np.split(packed.reshape(ends[-1], -1), ends[:-1])
    ]


def _find_nearest_centers(
    coordinates: np.ndarray, centers: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cost of each vector's nearest center, breaking ties by lowest index.

    Each center is either a single column shared by all vectors or has one column per vector.
    """
    min_costs = np.full(coordinates.shape[1], np.inf)
    indices = np.zeros(coordinates.shape[1], dtype=np.intp)
    for index, center in enumerate(centers):
        cost = sum(np.square(coordinates - center))
        indices[cost < min_costs] = index
        np.minimum(min_costs, cost, out=min_costs)
    return indices, min_costs


def _to_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_coordinate_matrix(features: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix with one row per dimension and one column per vector."""
    return np.ascontiguousarray(
        features.flatten().to_numpy().reshape(len(features), -1).T
    )
