"""A linear-chain conditional random field (CRF) over batches of sequences.

A batch consists of a matrix of feature indices, with one column per token, and the lengths of the
sequences concatenated in it. All sequences are processed together, one timestep at a time.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardmetrics.llm.batches import expand_group_indices
from wardmetrics.llm.descent import minimize


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, slice, list[tuple[slice, slice]]]:
    """Order tokens by timestep, longest sequence first, so each timestep is a contiguous slice.

    Returns the token order, the slice for the first timestep, and a (previous, current) pair of
    slices for each later timestep.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    timestep, sequence_idx = expand_group_indices(batch_sizes)
    order = (np.cumsum(lengths) - lengths)[longest_first[sequence_idx]] + timestep
    spans = list(pairwise([0, *np.cumsum(batch_sizes).tolist()]))
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, _), (start, end) in pairwise(spans)
    ]
    return order, slice(*spans[0]), steps


@dataclass(frozen=True)
class Crf:
    """A CRF whose weights stack emission, transition and start rows, with one column per label."""

    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        """Transition scores from the previous label (row) to the next label (column)."""
        return self.weights[-1 - self.weights.shape[1] : -1]

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores with shape ``(n_tokens, n_labels)``."""
        scores = self.weights.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.weights.take(row, axis=0)
        return scores

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring path for each sequence and return one label per token."""
        order, first_step, steps = _pack_sequences(lengths)
        scores = np.ascontiguousarray(self.emissions(features)[order].T)
        scores[:, first_step] += self.weights[-1, :, None]
        transitions = self.transitions
        for prev, curr in steps:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        labels = np.empty(len(order), np.intp)
        for prev, curr in reversed(steps):
            labels[order[curr]] = best_labels = scores[:, curr].argmax(axis=0)
            scores[:, prev] += transitions[:, best_labels]
        labels[order[first_step]] = scores[:, first_step].argmax(axis=0)
        return labels

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood.

        This is the expected counts from the forward-backward algorithm minus the observed counts.
        """
        order, first_step, steps = _pack_sequences(lengths)
        features = features[:, order]
        observed = np.eye(self.weights.shape[1])[labels[order]]
        scores = self.emissions(features)
        scores[first_step] += self.weights[-1]
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)

        forward = exp_emit / exp_emit.sum(axis=1, keepdims=True)
        for prev, curr in steps:
            forward_message = forward[prev] @ exp_trans
            exp_emit[curr] /= (forward_message * exp_emit[curr]).sum(
                axis=1, keepdims=True
            )
            forward[curr] = forward_message * exp_emit[curr]
        backward = np.ones_like(forward)
        grad = Crf(np.zeros_like(self.weights))
        for prev, curr in reversed(steps):
            backward_message = exp_emit[curr] * backward[curr]
            backward[prev] = backward_message @ exp_trans.T
            grad.transitions[:] += exp_trans * (forward[prev].T @ backward_message)
            grad.transitions[:] -= observed[prev].T @ observed[curr]

        residuals = forward * backward - observed
        for label, label_residuals in enumerate(residuals.T):
            tiled_residuals = np.tile(label_residuals, len(features))
            grad.weights[:, label] += np.bincount(
                features.ravel(), tiled_residuals, len(self.weights)
            )
        grad.weights[-1] = residuals[first_step].sum(axis=0)
        return grad.weights


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    n_steps: int = 80,
    l2_penalty: float = 0.1,
) -> Crf:
    """Fit a CRF to labelled sequences by maximizing the L2-regularized log-likelihood."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return Crf(weights).gradient(features, lengths, labels)

    initial_weights = np.zeros((n_features + n_labels + 1, n_labels))
    return Crf(
        minimize(compute_gradient, initial_weights, n_steps, 0.5, l2_penalty).astype(
            np.float32
        )
    )
