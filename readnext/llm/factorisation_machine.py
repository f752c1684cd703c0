"""A second-order factorisation machine (Rendle, 2010) with a logistic link."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from readnext.llm.text import run_sums
from readnext.numeric.sparse import SparseRows

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
# Stop early once the best mean epoch loss has not improved by more than _TOLERANCE for _PATIENCE_STEPS steps.
_TOLERANCE = 2e-3
_PATIENCE_STEPS = 200


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a bias and one parameter row per feature: its linear weight followed by its latent factors."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return np.exp(-np.logaddexp(0, -self.log_odds(features)[0]))

    def log_odds(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and weighted factor sums.

        The pairwise interaction term is half the difference between the squared sum and the sum of squares, so the
        cost per row is linear in its number of features.
        """
        terms = self.parameters[features.slots] * features.weights[:, None]
        sums = run_sums(terms, features.offsets)
        sum_of_squares = run_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.offsets
        )
        return (
            self.bias
            + sums[:, 0]
            + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2,
            sums[:, 1:],
        )


def fit_factorisation_machine(
    features: SparseRows, labels: np.ndarray, rank: int, l2_penalty: float
) -> FactorisationMachine:
    """Minimise log-loss using AdaGrad with early stopping. With a single class, predict the smoothed class prior."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FactorisationMachine(bias, np.zeros((features.shape[1], 1 + rank)))
    if len(np.unique(labels)) < 2:
        return model

    rng = np.random.default_rng(0)
    active_features = np.unique(features.slots)
    model.parameters[active_features, 1:] = rng.normal(
        0, 0.01, (len(active_features), rank)
    )
    squared_gradients = np.full(model.parameters.shape, 1.0)
    n_batches = math.ceil(len(labels) / _BATCH_ROWS)
    best_loss = math.inf
    stalled_steps = 0
    while stalled_steps < _PATIENCE_STEPS:
        loss = 0.0
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            batch_loss, feature_ids, gradient = loss_gradient(
                model, features[batch], labels[batch]
            )
            gradient += l2_penalty * model.parameters[feature_ids]
            squared_gradients[feature_ids] += gradient**2
            model.parameters[feature_ids] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradients[feature_ids])
            )
            loss += batch_loss / len(labels)
        best_loss, stalled_steps = (
            (loss, 0)
            if loss < best_loss - _TOLERANCE
            else (best_loss, stalled_steps + n_batches)
        )
    return model


def loss_gradient(
    model: FactorisationMachine, features: SparseRows, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log-loss, the ids of the features present in the batch, and the gradient for those features."""
    log_odds, factor_sums = model.log_odds(features)
    errors = np.exp(-np.logaddexp(0, -log_odds)) - labels
    row_indices = features.cell_rows()
    weighted_errors = errors[row_indices] * features.weights
    other_factor_sums = (
        factor_sums[row_indices]
        - model.parameters[features.slots, 1:] * features.weights[:, None]
    )
    feature_ids, inverse = np.unique(features.slots, return_inverse=True)
    gradient = np.column_stack(
        [
            np.bincount(inverse, weighted_errors * term)
            for term in (1, *other_factor_sums.T)
        ]
    )
    return (
        float((np.logaddexp(0, log_odds) - labels * log_odds).sum()),
        feature_ids,
        gradient,
    )
