"""Logistic regression on bag-of-words features and a few dense features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Minimum word-label log-likelihood ratio (Dunning 1993) for a word to be selected as a feature.
MIN_ASSOCIATION = 12.0

_L2_PENALTY = 1.0
_MAX_ITERATIONS = 100_000
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Examples:
    """Model features. Example ``rows[i]`` contains word ID ``words[i]``; ``dense`` has one row per example."""

    rows: np.ndarray
    words: np.ndarray
    dense: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one weight per word ID (mostly 0) and one per dense feature."""

    word_weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def probabilities(self, examples: Examples) -> np.ndarray:
        active = np.flatnonzero((self.word_weights != 0)[examples.words])
        word_logits = np.bincount(
            examples.rows[active],
            self.word_weights[examples.words[active]],
            len(examples.dense),
        )
        return _sigmoid(word_logits + examples.dense @ self.dense_weights + self.bias)

    @classmethod
    def fit(
        cls, examples: Examples, labels: np.ndarray, vocab_size: int
    ) -> LinearModel:
        """Minimize the L2-regularized log loss over the examples whose label is not NaN.

        Each word feature is scaled by its log-count ratio (Wang and Manning 2012), so that regularization shrinks the
        weights of words that merely co-occur with the predictive ones.
        """
        is_labelled = ~np.isnan(labels)
        targets = labels == 1
        selected, scales = _select_word_features(
            examples, is_labelled, targets, vocab_size
        )
        word_to_column = np.full(vocab_size, -1, np.int32)
        word_to_column[selected] = np.arange(len(selected))
        active = np.flatnonzero((word_to_column >= 0)[examples.words])
        rows = examples.rows[active].astype(np.int64)
        columns = word_to_column[examples.words[active]].astype(np.int64)
        dense_mean = examples.dense.sum(axis=0) / max(len(labels), 1)
        dense = np.column_stack([examples.dense - dense_mean, np.ones(len(labels))])

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            word_coefs, dense_coefs = np.split(weights, [len(selected)])
            logits = (
                np.bincount(rows, (word_coefs * scales)[columns], len(labels))
                + dense @ dense_coefs
            )
            errors = (_sigmoid(logits) - targets) * is_labelled
            loss = np.logaddexp(0, np.where(targets, -logits, logits)) @ is_labelled
            gradient = np.concatenate(
                [
                    np.bincount(columns, errors[rows], len(selected)) * scales,
                    errors @ dense,
                ]
            )
            return (
                loss + _L2_PENALTY * (weights @ weights) / 2,
                gradient + _L2_PENALTY * weights,
            )

        word_coefs, dense_coefs, (bias,) = np.split(
            _minimize_lbfgs(objective, len(selected) + dense.shape[1]),
            [len(selected), -1],
        )
        word_weights = np.zeros(vocab_size, np.float32)
        word_weights[selected] = word_coefs * scales
        return cls(word_weights, dense_coefs, float(bias - dense_mean @ dense_coefs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_word_features(
    examples: Examples, is_labelled: np.ndarray, targets: np.ndarray, vocab_size: int
):
    """Return the IDs and log-count ratios of the words strongly associated with the positive class."""
    class_masks = targets, is_labelled & ~targets
    counts = [
        np.bincount(examples.words[mask[examples.rows]], minlength=vocab_size)
        for mask in class_masks
    ]
    class_sizes = np.array([[mask.sum()] for mask in class_masks])
    candidate_ids = np.flatnonzero(
        counts[0] * class_sizes[1] > counts[1] * class_sizes[0]
    )
    doc_freqs = np.array([count[candidate_ids] for count in counts])
    association = np.zeros(len(candidate_ids))
    for observed in (doc_freqs, class_sizes - doc_freqs):
        expected = class_sizes * observed.sum(axis=0) / max(class_sizes.sum(), 1)
        association += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    top_indices = np.argsort(-association, kind="stable")[
        : (association >= MIN_ASSOCIATION).sum()
    ]
    smoothed_rates = (doc_freqs[:, top_indices] + 1) / (class_sizes + 2)
    return candidate_ids[top_indices], np.log(smoothed_rates[0] / smoothed_rates[1])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-3 * max(1.0, loss**0.5):
            return params
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    raise RuntimeError(f"The fit did not converge within {_MAX_ITERATIONS} steps")
