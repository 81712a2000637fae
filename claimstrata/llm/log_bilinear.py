"""A log-bilinear language model over a bounded vocabulary, for training and scoring within a single task.

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models" (2012). The
context embeddings are linearly projected to a predicted vector, and each candidate is scored by its dot product
with that vector. Symbols are grouped into classes (a two-level hierarchical softmax), so an exactly normalised
probability needs only one small softmax over the classes and one over the members of a class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from claimstrata.llm.arrays import concat_ranges, run_offsets

_BATCH_TOKENS = 2048
# Number of tokens that share one set of noise samples, so their noise scores reduce to a matrix multiplication.
_TOKENS_PER_NOISE_DRAW = 32
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. The vocabulary holds at most `classes * class_size` symbols."""

    context: int = 3
    width: int = 16
    classes: int = 64
    class_size: int = 96
    noise_samples: int = 8


class LogBilinear:
    """Log-bilinear model, initialised to the unigram distribution of `counts` (positive, most frequent first).

    All `parameters` are stored as rows of one matrix, so replicas trained in different tasks are easy to average.
    """

    def __init__(
        self, counts: np.ndarray, architecture: Architecture, seed: int = 0
    ) -> None:
        self.architecture = architecture
        self._symbols = len(counts)
        symbol_probs = counts / counts.sum()
        class_probs = np.add.reduceat(
            symbol_probs, np.arange(0, len(counts), architecture.class_size)
        )
        self._log_priors = np.log(np.concatenate([symbol_probs, class_probs])).astype(
            np.float32
        )
        self._noise = [np.cumsum(probs)[:-1] for probs in (symbol_probs, class_probs)]
        # Rows: output embeddings (symbols, classes); context embeddings (symbols, start of text); position matrices.
        self._first_context = len(self._log_priors)
        self._first_map = self._first_context + len(counts) + 1
        dim = architecture.width
        embeddings = np.random.default_rng(seed).normal(0, 0.1, (self._first_map, dim))
        embeddings[: self._first_context] = 0
        position_matrices = np.tile(np.eye(dim), (architecture.context, 1)) / math.sqrt(
            architecture.context
        )
        self.parameters = np.vstack([embeddings, position_matrices], dtype=np.float32)

    def contexts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the row indices of each token's preceding symbols in its own text; `lengths` delimits the texts."""
        positions = concat_ranges(0, lengths)
        lags = range(1, self.architecture.context + 1)
        columns = [
            np.where(positions >= lag, np.roll(symbols, lag), self._symbols)
            for lag in lags
        ]
        return np.column_stack(columns) + self._first_context

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context, normalised over the vocabulary."""
        class_size = self.architecture.class_size
        order = np.argsort((symbols // class_size).astype(np.uint16), kind="stable")
        log_probs = np.empty(len(symbols))
        for class_start, class_end in pairwise(
            run_offsets(symbols[order] // class_size)
        ):
            class_id = symbols[order[class_start]] // class_size
            members = slice(
                class_id * class_size, min((class_id + 1) * class_size, self._symbols)
            )
            for start in range(class_start, class_end, _SCORING_BATCH_SIZE):
                batch = order[start : min(start + _SCORING_BATCH_SIZE, class_end)]
                predicted = self._predict(self.parameters, contexts[batch])[1].T
                class_log_probs = self._log_softmax(
                    predicted, slice(self._symbols, self._first_context), class_id
                )
                log_probs[batch] = class_log_probs + self._log_softmax(
                    predicted, members, symbols[batch] % class_size
                )
        return log_probs

    def gradient(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        symbols: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and unaggregated gradients of the noise-contrastive estimation (NCE) log-likelihood.

        Noise is sampled from the unigram distribution. Scores are relative to it, so it cancels out of the odds.
        """
        dim = self.architecture.width
        n_samples = self.architecture.noise_samples
        inputs, predicted = self._predict(parameters, contexts)
        # Zero-pad the last group; padding rows contribute no gradient to its noise samples.
        groups = np.concatenate(
            [
                predicted,
                np.zeros((-len(symbols) % _TOKENS_PER_NOISE_DRAW, dim), np.float32),
            ]
        )
        groups = groups.reshape(-1, _TOKENS_PER_NOISE_DRAW, dim)
        rows = []
        gradients = []
        predicted_grad = np.zeros_like(predicted)
        levels = zip(
            (symbols, symbols // self.architecture.class_size),
            (0, self._symbols),
            self._noise,
        )
        for targets, row_offset, noise_cdf in levels:
            noise_rows = row_offset + np.searchsorted(
                noise_cdf, rng.random((len(groups), n_samples))
            )
            true_vectors = parameters.take(row_offset + targets, 0)
            noise_vectors = parameters.take(noise_rows, 0)
            true_error = (
                1
                - _nce_data_probability(
                    np.einsum("ij,ij->i", predicted, true_vectors), n_samples
                )[:, None]
            )
            noise_error = _nce_data_probability(groups @ noise_vectors.mT, n_samples)
            predicted_grad += (
                true_error * true_vectors
                - (noise_error @ noise_vectors).reshape(-1, dim)[: len(symbols)]
            )
            rows += [row_offset + targets, noise_rows.ravel()]
            gradients += [
                true_error * predicted,
                -(noise_error.mT @ groups).reshape(-1, dim),
            ]
        predicted_grad[:, -1] = 0
        rows += [contexts.ravel(), np.arange(self._first_map, len(parameters))]
        gradients += [
            (predicted_grad @ parameters[self._first_map :].T).reshape(-1, dim),
            inputs.T @ predicted_grad,
        ]
        return np.concatenate(rows), np.concatenate(gradients)

    def _predict(
        self, parameters: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = parameters.take(contexts, 0).reshape(len(contexts), -1)
        predicted = inputs @ parameters[self._first_map :]
        # Fix the last component at 1 so the last entry of each output embedding acts as its bias.
        predicted[:, -1] = 1
        return inputs, predicted

    def _log_softmax(
        self, predicted: np.ndarray, candidates: slice, targets: np.ndarray | int
    ) -> np.ndarray:
        logits = self.parameters[candidates] @ predicted
        logits += self._log_priors[candidates, None]
        logits -= logits.max(axis=0)
        return logits[targets, np.arange(logits.shape[1])] - np.log(
            np.exp(logits, out=logits).sum(axis=0)
        )


class Trainer:
    """Trains a local copy of a model's parameters with row-wise AdaGrad (one step size per row)."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, rng: np.random.Generator
    ) -> None:
        self._model = model
        self._learning_rate = learning_rate
        self._random = rng
        self.parameters = model.parameters.copy()
        self._squares = np.ones(len(self.parameters), np.float32)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one epoch over the given tokens, in random order."""
        order = self._random.permutation(len(symbols))
        for batch in np.array_split(order, math.ceil(len(order) / _BATCH_TOKENS)):
            self._step(
                *self._model.gradient(
                    self.parameters,
                    contexts.take(batch, 0),
                    symbols[batch],
                    self._random,
                )
            )

    def _step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        unique_rows = np.flatnonzero(np.bincount(rows) > 0)
        slots = np.empty(len(self.parameters), np.int64)
        slots[unique_rows] = np.arange(len(unique_rows))
        slots = slots[rows]
        grad_sums = np.array(
            [np.bincount(slots, column) for column in gradients.T], np.float32
        )
        self._squares[unique_rows] += np.mean(grad_sums**2, axis=0)
        grad_sums *= self._learning_rate / np.sqrt(self._squares[unique_rows])
        self.parameters[unique_rows] = (
            self.parameters.take(unique_rows, 0) + grad_sums.T
        )


def _nce_data_probability(scores: np.ndarray, noise_samples: int) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(noise_samples)))
