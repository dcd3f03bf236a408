"""A linear-chain conditional random field with binary labels (good and bad), vectorized over many chains.

A label sequence's score is the sum of the emission scores of its good lines, plus a transition weight for each pair
of adjacent lines with the same label. A line's emission score is the sum of the weights for its own feature bins and
those of the previous and next lines. With two labels, each forward-backward message is a single log-odds value.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from musterbook.llm.batches import (
    iter_ranges_in_lockstep,
    offsets_to_row_indices,
    is_run_start,
)
from musterbook.llm.line_features import NUM_BINS, FEATURE_BINS

NO_NEIGHBOR = NUM_BINS
NUM_WEIGHTS = 3 * len(FEATURE_BINS) * (NUM_BINS + 1)


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    agreement: float

    def marginals(self, bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, given all lines in its chain."""
        emissions = self.weights[_weight_indexes(bins, offsets)].sum(axis=1)
        return line_marginals(emissions, self.agreement, offsets)

    @classmethod
    def fit(
        cls,
        bins: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Fit the model to boolean `labels` (true for good lines) by L2-regularized maximum likelihood."""
        indexes = _weight_indexes(bins, offsets).astype(np.intp)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = params[indexes].sum(axis=1)
            loss, emission_grad, transition_grad = negative_log_likelihood(
                emissions, params[-1], offsets, labels
            )
            weight_grad = np.bincount(
                indexes.ravel(), np.repeat(emission_grad, indexes.shape[1]), NUM_WEIGHTS
            )
            return (
                loss + l2_penalty / 2 * params @ params,
                np.append(weight_grad, transition_grad) + l2_penalty * params,
            )

        fitted_params = _minimize(objective, np.zeros(NUM_WEIGHTS + 1))
        return cls(fitted_params[:-1], float(fitted_params[-1]))


def line_marginals(
    emissions: np.ndarray, transition_weight: float, offsets: np.ndarray
) -> np.ndarray:
    forward, backward = _forward_backward(emissions, transition_weight, offsets)
    return _sigmoid(forward + backward - emissions)


def negative_log_likelihood(
    emissions: np.ndarray,
    transition_weight: float,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, float]:
    """Return the loss for `labels` and its gradients with respect to the emission scores and transition weight."""
    forward, backward = _forward_backward(emissions, transition_weight, offsets)
    is_last = np.roll(is_run_start(offsets_to_row_indices(offsets)), -1)
    pair_starts = np.flatnonzero(~is_last)
    left = forward[pair_starts]
    right = backward[pair_starts + 1]

    log_partition = (
        np.logaddexp(left, transition_weight).sum()
        + np.logaddexp(forward[is_last], 0).sum()
    )
    n_equal_pairs = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])
    expected_equal_pairs = _sigmoid(
        transition_weight + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    loss = log_partition - emissions[labels].sum() - transition_weight * n_equal_pairs
    return (
        loss,
        _sigmoid(forward + backward - emissions) - labels,
        expected_equal_pairs - n_equal_pairs,
    )


def _forward_backward(
    emissions: np.ndarray, transition_weight: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward log-odds. Both include the line's own emission score."""

    def propagate(log_odds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        for positions in iter_ranges_in_lockstep(offsets[:-1], np.diff(offsets) - 1):
            previous = log_odds[positions]
            log_odds[positions + 1] += np.logaddexp(
                previous + transition_weight, 0
            ) - np.logaddexp(previous, transition_weight)
        return log_odds

    return (
        propagate(emissions.copy(), offsets),
        propagate(emissions[::-1].copy(), offsets[-1] - offsets[::-1])[::-1],
    )


def _weight_indexes(bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_first = is_run_start(offsets_to_row_indices(offsets))
    prev_bins = np.roll(bins, 1, axis=0)
    next_bins = np.roll(bins, -1, axis=0)
    prev_bins[is_first] = next_bins[np.roll(is_first, -1)] = NO_NEIGHBOR
    return np.hstack([prev_bins, bins, next_bins]) + np.arange(
        0, NUM_WEIGHTS, NUM_BINS + 1, dtype=np.int16
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking, until the improvement is negligible."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(params)
    while np.linalg.norm(gradient) > 1e-6:
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-6 * max(loss, 1):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_times(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector = vector + step * (
            alphas.pop() - grad_delta @ vector / (step @ grad_delta)
        )
    return vector
