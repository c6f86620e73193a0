"""A log-bilinear trigram language model trained with noise-contrastive estimation (NCE).

The predicted embedding is the sum of the two context embeddings, each multiplied by its position
matrix. A candidate's score is the dot product of that with its output embedding, plus a bias.
Training only discriminates the target from a few negatives sampled by frequency, so it never sums
over the vocabulary (Mnih and Teh, "A fast and simple algorithm for training neural probabilistic
language models", 2012). Scoring uses the full softmax, so its probabilities sum to 1.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_NOISE_SAMPLES = 10
_NOISE_GROUP_SIZE = 32
_TOKENS_PER_STEP = 2048
_LEARNING_RATE = 0.15
_CONTEXTS_PER_BATCH = 128


@dataclass
class Bilinear:
    """Log-bilinear model parameters and optimizer state.

    Each row of ``state`` is a parameter vector followed by its sum of squared gradients. The rows
    are the input embeddings, the output embeddings and the two position matrices. The last value
    of an output embedding is its bias, relative to the symbol's unigram probability in ``noise``.
    """

    noise: np.ndarray
    state: np.ndarray

    @staticmethod
    def untrained(frequencies: np.ndarray, dimensions: int, seed: int) -> "Bilinear":
        """Initialize a model that predicts the unigram distribution for every context."""
        vocab_size = len(frequencies)
        width = dimensions + 1
        inputs = np.random.default_rng(seed).normal(0, 0.1, (vocab_size, width))
        weights = np.vstack(
            [inputs, np.zeros((vocab_size, width)), np.eye(width), np.eye(width)]
        )
        state = np.c_[weights, np.ones(len(weights))].astype(np.float32)
        return Bilinear(frequencies / frequencies.sum(), state)

    def _parts(self) -> list[np.ndarray]:
        return np.split(self.state[:, :-1], [len(self.noise), 2 * len(self.noise)])

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings and predictions with a trailing 1 for the bias."""
        inputs, _, position_weights = self._parts()
        embedded = inputs.take(contexts.ravel(), axis=0).reshape(
            -1, len(position_weights)
        )
        predicted = embedded @ position_weights
        predicted[:, -1] = 1
        return embedded, predicted

    def learn(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one epoch of Adagrad over ``trigrams`` in random order."""
        trigrams = trigrams.take(rng.permutation(len(trigrams)), axis=0)
        for start in range(0, len(trigrams), _TOKENS_PER_STEP):
            batch = trigrams[start : start + _TOKENS_PER_STEP]
            num_groups = -(-len(batch) // _NOISE_GROUP_SIZE)
            noise = rng.choice(
                len(self.noise), (num_groups, _NOISE_SAMPLES), p=self.noise
            )
            gradient = self.gradient(
                np.resize(batch, (num_groups * _NOISE_GROUP_SIZE, 3)), noise
            )
            self.state[:, -1] += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            self.state[:, :-1] += gradient * (
                _LEARNING_RATE / np.sqrt(self.state[:, -1:])
            )

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood.

        ``noise`` has one row of negative samples per equal-sized group of ``trigrams``.
        """
        _, outputs, position_weights = self._parts()
        embedded, predicted = self._predict(trigrams[:, :2])
        width = predicted.shape[1]
        grouped = predicted.reshape(len(noise), -1, width)
        positives = outputs.take(trigrams[:, 2], axis=0)
        negatives = outputs.take(noise, axis=0)

        def positive_probability(scores: np.ndarray) -> np.ndarray:
            odds = np.exp(np.minimum(scores, 30))
            return odds / (odds + noise.shape[1])

        pos_error = (
            1
            - positive_probability(np.einsum("ij,ij->i", predicted, positives))[:, None]
        )
        neg_error = positive_probability(grouped @ negatives.transpose(0, 2, 1))
        grad_predicted = pos_error * positives - (neg_error @ negatives).reshape(
            -1, width
        )
        grad_predicted[:, -1] = 0

        vocab_size = len(self.noise)
        rows = np.r_[
            trigrams[:, :2].ravel(),
            vocab_size + trigrams[:, 2],
            vocab_size + noise.ravel(),
        ]
        terms = [
            grad_predicted @ position_weights.T,
            pos_error * predicted,
            -neg_error.transpose(0, 2, 1) @ grouped,
        ]
        flat_indices = (rows[:, None] * width + np.arange(width)).ravel()
        sums = np.bincount(
            flat_indices, np.concatenate(terms, axis=None), len(self.state) * width
        )
        gradient = sums.reshape(-1, width).astype(self.state.dtype)
        gradient[2 * vocab_size :] = embedded.T @ grad_predicted
        return gradient

    @cached_property
    def _log_totals(self) -> np.ndarray:
        """Lazily populated cache of the softmax log-normalizer for each context."""
        return np.full(len(self.noise) ** 2, np.nan, np.float32)

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each trigram's last symbol given the first two."""
        vocab_size = len(self.noise)
        outputs = self._parts()[1].copy()
        outputs[:, -1] += np.log(self.noise)
        contexts = trigrams[:, 0] * vocab_size + trigrams[:, 1]
        uncached = np.sort(contexts[np.isnan(self._log_totals[contexts])])
        uncached = uncached[np.diff(uncached, prepend=-1) > 0]
        predicted = self._predict(np.c_[np.divmod(uncached, vocab_size)])[1]
        for start in range(0, len(uncached), _CONTEXTS_PER_BATCH):
            batch = slice(start, start + _CONTEXTS_PER_BATCH)
            scores = predicted[batch] @ outputs.T
            scores -= (row_max := scores.max(axis=1))[:, None]
            self._log_totals[uncached[batch]] = row_max + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        predicted = self._predict(trigrams[:, :2])[1]
        scores = np.einsum("ij,ij->i", predicted, outputs.take(trigrams[:, 2], axis=0))
        return np.minimum(scores - self._log_totals[contexts], 0)
