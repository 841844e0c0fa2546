"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

P(grade > k) = sigmoid(score - thresholds[k]), with one weight vector shared across all ordered thresholds.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-12


class SparseExamples(NamedTuple):
    """Training data in COO format: example `rows[i]` has feature `columns[i]`. `grades` are zero-based labels."""

    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return (1 + np.tanh((scores[:, None] - thresholds) / 2)) / 2


def fit(
    examples: SparseExamples, num_features: int, penalty: float, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Return (non-negative weights, thresholds) fitted by maximum likelihood with an elastic-net `penalty`.

    Every grade up to the maximum must be present. Uses accelerated projected gradient descent with backtracking over
    the weights, the first threshold and the threshold increments. Positive increments keep the thresholds ordered.
    """
    grade_cdf = np.cumsum(np.bincount(examples.grades))[:-1] / len(examples.grades)
    params = np.concatenate(
        [
            np.zeros(num_features),
            np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0),
        ]
    )
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(len(grade_cdf) - 1, 1e-3)]
    )
    feature_counts = np.bincount(examples.columns, minlength=num_features) + 1
    preconditioner = 1 / np.concatenate(
        [feature_counts, np.full(len(grade_cdf), len(examples.grades))]
    )

    lookahead, step_size = params, 1.0
    for step in range(steps):
        loss, gradient = _loss_and_gradient(lookahead, examples, num_features, penalty)
        while True:
            update = (
                np.maximum(
                    lookahead - step_size * preconditioner * gradient, lower_bounds
                )
                - lookahead
            )
            loss_bound = (
                loss
                + gradient @ update
                + (update**2 / preconditioner).sum() / (2 * step_size)
            )
            if _loss_and_gradient(lookahead + update, examples, num_features, penalty)[
                0
            ] <= loss_bound + 1e-9 * (1 + loss):
                break
            step_size /= 2
        params, prev_params = lookahead + update, params
        lookahead = np.maximum(
            params + step / (step + 3) * (params - prev_params), lower_bounds
        )
        step_size = step_size * 1.1
    return params[:num_features], np.cumsum(params[num_features:])


def _loss_and_gradient(
    params: np.ndarray, examples: SparseExamples, num_features: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient."""
    rows, columns, grades = examples
    weights = params[:num_features]
    thresholds = np.concatenate([[-np.inf], np.cumsum(params[num_features:]), [np.inf]])
    exceedance_probs = exceedance_probabilities(
        np.bincount(rows, weights[columns], len(grades)), thresholds
    )
    p_at_least, p_above = (
        exceedance_probs[np.arange(len(grades)), grades + offset] for offset in (0, 1)
    )
    likelihood = np.maximum(p_at_least - p_above, _EPSILON)
    grad_lower = p_at_least * (1 - p_at_least) / likelihood
    grad_upper = -p_above * (1 - p_above) / likelihood

    grad_weights = np.bincount(
        columns, (p_at_least + p_above - 1)[rows], num_features
    ) + penalty * (1 + weights)
    grad_thresholds = (
        np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
    )
    gradient = np.concatenate([grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]])
    return (
        penalty * (weights + weights**2 / 2).sum() - np.log(likelihood).sum(),
        gradient,
    )
