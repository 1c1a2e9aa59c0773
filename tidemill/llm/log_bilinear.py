"""A NumPy log-bilinear language model (Mnih and Hinton, 2007) over word ids.

The context word embeddings are multiplied by per-position matrices and summed into a predicted
vector. A word's score is the dot product of that vector with the word's output vector. Words are
grouped into frequency classes, with P(word) = P(class) P(word | class), so normalisation takes two
small matrix products instead of one over the whole vocabulary.

Training avoids normalisation by using noise-contrastive estimation (NCE; Mnih and Teh, 2012): the
model learns to distinguish the target class and word from samples of the unigram distribution.
Scores are offsets from the log unigram probabilities, so an untrained model is the unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

_STEP_TOKENS = 1024
_NOISE_GROUP_TOKENS = 32
_NOISE_SAMPLES = 8
_SCORE_BATCH_SIZE = 1 << 16
_LOGIT_BATCH_SIZE = 1 << 17


class LogBilinear:
    """The model architecture. Parameters are stored in one matrix so replicas are easy to average.

    ``counts`` must be positive and in roughly descending order. ``start``, the id after the last
    word id, is the start-of-text padding token and is never predicted.
    """

    def __init__(self, counts: np.ndarray, dimensions: int, context: int) -> None:
        self.start = len(counts)
        self.dimensions = dimensions
        self.context = context
        self._word_shares = counts / counts.sum()
        self._noise_bounds = np.cumsum(self._word_shares)[:-1]
        # Balance classes by total sqrt(frequency) to keep the expected cost per token low.
        sqrt_freqs = np.sqrt(self._word_shares)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs)
            / sqrt_freqs.sum()
            * math.sqrt(len(counts) / 4)
        ).astype(int)
        _, class_starts, self._class_of = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_bounds = [*class_starts, len(counts)]
        self._class_shares = np.bincount(self._class_of, self._word_shares)
        block_sizes = [
            len(counts) + 1,
            context * dimensions,
            len(class_starts),
            len(counts),
        ]
        self._part_ends = np.cumsum(block_sizes)

    def initial_parameters(self, seed: int) -> np.ndarray:
        parameters = np.zeros((self._part_ends[-1], self.dimensions), np.float32)
        embeddings, positions, _, _ = self._parts(parameters)
        embeddings[:] = np.random.default_rng(seed).normal(0, 0.1, embeddings.shape)
        self._matrices(positions)[:] = np.eye(self.dimensions) / math.sqrt(self.context)
        return parameters

    def stream(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Concatenate token ids, left-padding each text with ``start`` so no context spans two."""
        padding = np.full(self.context, self.start)
        return np.concatenate([segment for ids in texts for segment in (padding, ids)])

    def log_probabilities(
        self, parameters: np.ndarray, stream: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural log probability of each token, and 0 for ``start``."""
        embeddings, positions, classes, words = self._parts(parameters)
        class_vectors = _with_prior(classes, self._class_shares)
        word_vectors = _with_prior(words, self._word_shares)
        result = np.zeros(len(stream))
        for offset, batch in self._pieces(stream, _SCORE_BATCH_SIZE):
            targets = batch[self.context :]
            # Ids are ordered by class, so sorting by id makes each class's tokens contiguous.
            order = np.argsort(targets.astype(np.uint16), kind="stable")
            class_offsets = np.searchsorted(targets[order], self._class_bounds)
            order = order[: class_offsets[-1]]
            targets = targets[order]
            inputs = embeddings.take(batch, axis=0)
            predicted = self._predicted(inputs, positions).take(order, axis=0)
            log_probs = _log_softmax_at(
                class_vectors, predicted, self._class_of[targets]
            )
            for (first_id, end_id), (low, high) in zip(
                pairwise(self._class_bounds), pairwise(class_offsets)
            ):
                log_probs[low:high] += _log_softmax_at(
                    word_vectors[first_id:end_id],
                    predicted[low:high],
                    targets[low:high] - first_id,
                )
            result[offset + order] = log_probs
        return result

    def train(
        self,
        parameters: np.ndarray,
        streams: Iterable[np.ndarray],
        learning_rate: float,
        seed: list[int],
    ) -> int:
        """Update the parameters in place with one AdaGrad pass and return the token count."""
        rng, num_tokens = np.random.default_rng(seed), 0
        # Every token updates the few rows of the position matrices, so use a lower learning rate.
        optimisers = list(
            map(
                _AdaGrad,
                self._parts(parameters),
                (learning_rate, learning_rate / 8, learning_rate, learning_rate),
            )
        )
        for stream in streams:
            num_tokens += np.count_nonzero(stream != self.start)
            padding = np.full(
                (self.context - len(stream)) % _NOISE_GROUP_TOKENS, self.start
            )
            for _, batch in self._pieces(
                np.concatenate([stream, padding]), _STEP_TOKENS
            ):
                self._step(batch, rng, *optimisers)
        return num_tokens

    def _step(
        self,
        batch: np.ndarray,
        rng: np.random.Generator,
        embedding_opt: _AdaGrad,
        position_opt: _AdaGrad,
        class_opt: _AdaGrad,
        word_opt: _AdaGrad,
    ) -> None:
        is_padding = batch[self.context :] == self.start
        targets = np.where(is_padding, 0, batch[self.context :])
        inputs = embedding_opt.table.take(batch, axis=0)
        predicted = self._predicted(inputs, position_opt.table)
        predicted[is_padding] = 0

        # Sampling words by frequency also samples their classes by frequency, so reuse the noise.
        uniform_samples = rng.random(
            (len(targets) // _NOISE_GROUP_TOKENS, _NOISE_SAMPLES)
        )
        noise = np.searchsorted(self._noise_bounds, uniform_samples)
        class_candidates = self._class_of[targets], self._class_of[noise]
        grad_predicted = np.zeros_like(predicted)
        for output_opt, candidates in (
            (class_opt, class_candidates),
            (word_opt, (targets, noise)),
        ):
            partial_grad, rows, grad_outputs = compute_nce_gradients(
                predicted, output_opt.table, *candidates
            )
            output_opt.ascend(rows, grad_outputs)
            grad_predicted += partial_grad
        grad_predicted[is_padding] = grad_predicted[:, -1] = 0

        grad_inputs = np.zeros_like(inputs)
        grad_positions = []
        for pos, matrix in enumerate(self._matrices(position_opt.table)):
            grad_inputs[pos : pos + len(grad_predicted)] += grad_predicted @ matrix.T
            grad_positions.append(
                inputs[pos : pos + len(grad_predicted)].T @ grad_predicted
            )
        embedding_opt.ascend(batch, grad_inputs)
        position_opt.ascend(
            np.arange(len(position_opt.table)), np.vstack(grad_positions)
        )

    def _parts(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, position matrices, class vectors and word vectors."""
        return np.split(parameters, self._part_ends[:-1])

    def _matrices(self, positions: np.ndarray) -> np.ndarray:
        return positions.reshape(self.context, self.dimensions, self.dimensions)

    def _pieces(
        self, stream: np.ndarray, batch_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(offset, batch)`` pairs, with each batch prefixed by its context tokens."""
        for offset in range(self.context, len(stream), batch_size):
            yield offset, stream[offset - self.context : offset + batch_size]

    def _predicted(self, inputs: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the predicted vector for each context window.

        The last coordinate is fixed at 1, so an output vector's last coordinate acts as its bias.
        """
        num_targets = len(inputs) - self.context
        matrices = self._matrices(positions)
        predicted = sum(
            inputs[pos : pos + num_targets] @ matrix
            for pos, matrix in enumerate(matrices)
        )
        predicted[:, -1] = 1
        return predicted


def compute_nce_gradients(
    predicted: np.ndarray, vectors: np.ndarray, targets: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the NCE gradient for ``predicted``, row indices into ``vectors``, and their gradients.

    Each row of ``noise`` is shared by an equal-sized group of consecutive tokens. With k noise
    samples, a candidate with score s is the target with probability sigmoid(s - log k).
    """

    def compute_posterior(scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((scores - math.log(noise.shape[1])) / 2)

    target_vectors = vectors.take(targets, axis=0)
    noise_vectors = vectors.take(noise, axis=0)
    groups = predicted.reshape(len(noise), -1, predicted.shape[1])
    target_error = (
        1 - compute_posterior(np.einsum("nd,nd->n", predicted, target_vectors))[:, None]
    )
    noise_error = compute_posterior(groups @ noise_vectors.mT)
    grad_predicted = target_error * target_vectors - (
        noise_error @ noise_vectors
    ).reshape(predicted.shape)
    neg_grad_noise = (noise_error.mT @ groups).reshape(noise.size, -1)
    rows = np.concatenate([targets, noise.ravel()])
    return (
        grad_predicted,
        rows,
        np.concatenate([target_error * predicted, -neg_grad_noise]),
    )


class _AdaGrad:
    """AdaGrad optimiser that updates a table in place with a per-row step size."""

    def __init__(self, table: np.ndarray, learning_rate: float) -> None:
        self.table = table
        self._rate = learning_rate
        self._energy = np.full(len(table), 0.01, np.float32)
        self._slots = np.zeros(len(table), np.intp)
        self._cells = np.arange(table.size).reshape(table.shape)

    def ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Take one gradient ascent step, summing the gradients of duplicate row indices."""
        # Deduplicate without sorting: only one write per row index survives the scatter.
        self._slots[rows] = indices = np.arange(len(rows))
        unique_rows = rows[self._slots[rows] == indices]
        self._slots[unique_rows] = indices[: len(unique_rows)]
        updates = np.zeros((len(unique_rows), self.table.shape[1]), np.float32)
        flat_indices = self._cells.take(self._slots[rows], axis=0)
        # The add.at fast path requires NumPy's canonical dtype object, which unpickled arrays lack.
        np.add.at(
            updates.ravel(), flat_indices.ravel(), gradients.ravel().view(np.float32)
        )

        self._energy[unique_rows] += (
            np.einsum("nd,nd->n", updates, updates) / updates.shape[1]
        )
        updates *= (self._rate / np.sqrt(self._energy[unique_rows]))[:, None]
        self.table[unique_rows] = self.table.take(unique_rows, axis=0) + updates


def _with_prior(vectors: np.ndarray, priors: np.ndarray) -> np.ndarray:
    vectors = vectors.copy()
    vectors[:, -1] += np.log(priors)
    return vectors


def _log_softmax_at(
    vectors: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    result = np.empty(len(targets), np.float32)
    batch_size = max(1, _LOGIT_BATCH_SIZE // len(vectors))
    for offset in range(0, len(targets), batch_size):
        batch = slice(offset, offset + batch_size)
        logits = vectors @ predicted[batch].T
        logits -= logits.max(axis=0)
        result[batch] = logits[targets[batch], np.arange(logits.shape[1])]
        result[batch] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return result
