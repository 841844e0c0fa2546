"""A linear-chain conditional random field over words with sparse features (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wickline.llm.texts import lengths_to_offsets

_MIN_LOG_ODDS = -30.0


class Features(NamedTuple):
    """Sparse features in CSR layout. Word `i` has features `ids[offsets[i]:offsets[i + 1]]`, which must be non-empty."""

    ids: np.ndarray
    offsets: np.ndarray

    def take(self, word_indices: np.ndarray) -> "Features":
        lengths = self.offsets[word_indices + 1] - self.offsets[word_indices]
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(offsets[-1]) + np.repeat(
            self.offsets[word_indices] - offsets[:-1], lengths
        )
        return Features(self.ids[positions], offsets)


@dataclass
class LinearChainCRF:
    """A CRF with emission weights `weights[label, feature]` and transition weights `transitions[label, next]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def odds(self, features: Features) -> np.ndarray:
        """Return each word's emission potentials, scaled so that the highest-scoring label has value 1."""
        scores = np.stack(
            [
                np.add.reduceat(label_weights[features.ids], features.offsets[:-1])
                for label_weights in self.weights
            ],
            axis=1,
        )
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_ODDS)
        )

    def forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's posterior label probabilities and the expected transition counts.

        Sequence `i` spans `emissions[offsets[i]:offsets[i + 1]]`. All sequences are processed as one batch: rows are
        packed in time-major order, longest sequence first, so the active sequences always form a prefix.
        """
        lengths = np.diff(offsets)
        steps = np.arange(len(emissions)) - np.repeat(offsets[:-1], lengths)
        step_offsets = lengths_to_offsets(np.bincount(steps))
        packed_indices = step_offsets[steps] + np.repeat(
            np.argsort(np.argsort(-lengths, kind="stable")), lengths
        )
        source_indices = np.empty_like(packed_indices)
        source_indices[packed_indices] = np.arange(len(packed_indices))

        exp_transitions = np.exp(self.transitions)
        ones = np.ones_like(exp_transitions)
        step_offsets = step_offsets.tolist()
        step_bounds = list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
        forward = emissions.take(source_indices, axis=0)
        weighted_backward = forward.copy()
        backward = np.ones_like(forward)
        for prev_start, start, stop in step_bounds:
            current = forward[start:stop]
            current *= forward[prev_start : prev_start + stop - start].dot(
                exp_transitions
            )
            current /= current.dot(ones)
        for prev_start, start, stop in reversed(step_bounds):
            current = weighted_backward[start:stop]
            current *= backward[start:stop]
            current /= current.dot(ones)
            current.dot(
                exp_transitions.T, out=backward[prev_start : prev_start + stop - start]
            )

        posteriors = (forward * backward).take(packed_indices, axis=0)
        non_initial = np.flatnonzero(steps)
        left = forward.take(packed_indices[non_initial - 1], axis=0)
        right = weighted_backward.take(packed_indices[non_initial], axis=0)
        right /= (left.dot(exp_transitions) * right).dot(ones)
        return posteriors / posteriors.dot(ones), left.T.dot(right) * exp_transitions


class Trainer:
    """Maximizes the conditional likelihood with AdaGrad on mini-batches of labeled sequences."""

    def __init__(
        self,
        num_labels: int,
        num_features: int,
        word_rate: float = 0.1,
        transition_rate: float = 0.5,
    ):
        self.field = LinearChainCRF(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels), np.float32),
        )
        self.squares = LinearChainCRF(
            np.ones_like(self.field.weights), np.ones_like(self.field.transitions)
        )
        self.word_rate = word_rate
        self.transition_rate = transition_rate

    def learn(
        self, features: Features, labels: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Apply one AdaGrad update. The gradient is the observed counts minus the model's expected counts."""
        posteriors, expected_transitions = self.field.forward_backward(
            self.field.odds(features), offsets
        )
        active_ids, inverse_indices = np.unique(features.ids, return_inverse=True)
        for label, (weights, squared_gradients) in enumerate(
            zip(self.field.weights, self.squares.weights, strict=True)
        ):
            residuals = (labels == label) - posteriors[:, label]
            gradient = np.bincount(
                inverse_indices, np.repeat(residuals, np.diff(features.offsets))
            )
            squared_gradients[active_ids] += gradient**2
            weights[active_ids] += (
                self.word_rate * gradient / np.sqrt(squared_gradients[active_ids])
            )

        gradient = -expected_transitions
        non_initial = np.delete(np.arange(len(labels)), offsets[:-1])
        np.add.at(gradient, (labels[non_initial - 1], labels[non_initial]), 1)
        self.squares.transitions += gradient**2
        self.field.transitions += (
            self.transition_rate * gradient / np.sqrt(self.squares.transitions)
        )
