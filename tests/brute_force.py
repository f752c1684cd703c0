"""Naive single-machine reference implementations of the models and hybrid recommenders."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa


class DenseRatings:
    """Dense user-item matrix built from ``(user_id, item_id, rating)`` rows."""

    def __init__(self, ratings: pa.Table) -> None:
        users, row_indices = np.unique(
            ratings["user_id"].to_numpy(), return_inverse=True
        )
        self.items, col_indices = np.unique(
            ratings["item_id"].to_numpy(), return_inverse=True
        )
        self.row = {user: index for index, user in enumerate(users.tolist())}
        self.column = {item: index for index, item in enumerate(self.items.tolist())}
        self.matrix = np.zeros((len(users), len(self.items)))
        self.matrix[row_indices, col_indices] = ratings["rating"].to_numpy()

    def product(self, factors: pa.Table) -> np.ndarray:
        """Compute the user-item score matrix from a table of ``(side, id, factors)``."""
        vectors = {
            (row["side"], row["id"]): row["factors"] for row in factors.to_pylist()
        }
        assert len(vectors) == len(factors) == len(self.row) + len(self.column)
        user_factors = np.array([vectors["user", user] for user in self.row])
        return (
            user_factors @ np.array([vectors["item", item] for item in self.column]).T
        )

    def best_unseen(self, scores: np.ndarray, user_id: int, k: int) -> list[int]:
        user_scores = scores[self.row[user_id]].round(9)
        unseen = np.flatnonzero(self.matrix[self.row[user_id]] == 0)
        return self.items[
            unseen[np.argsort(-user_scores[unseen], kind="stable")[:k]]
        ].tolist()


def low_rank_approximation(matrix: np.ndarray, rank: int) -> np.ndarray:
    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    return u[:, :rank] * singular_values[:rank] @ vt[:rank]


def quota(items: list[int], tenths: int) -> list[int]:
    return items[: math.ceil(Fraction(tenths, 10) * len(items))]


def blend(first: list[int], second: list[int], k: int) -> list[int]:
    common = [item for item in first if item in second]
    candidates = [
        quota([item for item in items if item not in common], 5)
        for items in (first, second)
    ]
    return sum(candidates, common)[:k]


def cascade(ranked_lists: list[list[int]], k: int) -> list[int]:
    first, second, third, fourth = ranked_lists
    common = [
        item
        for item in first
        if item in third and item in fourth and (item in second or not second)
    ]
    consensus = common + [
        item for item in first if item in third and item not in common
    ]
    remaining = [
        [item for item in items if item not in consensus] for items in ranked_lists
    ]
    candidates = [
        quota(items, weight) for items, weight in zip(remaining, (5, 2, 3, 0))
    ]
    return list(dict.fromkeys(sum(candidates, consensus)))[:k]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_probabilities(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray, balanced: bool
) -> np.ndarray:
    """Fit logistic regression to convergence with Newton's method and return class probabilities for ``x_test``."""
    _, class_indices, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sample_weights = (
        len(labels) / (len(class_counts) * class_counts[class_indices])
        if balanced
        else np.ones(len(labels))
    )[:, None]
    design = np.c_[x_train, np.ones(len(x_train))]
    one_hot = np.eye(len(class_counts))[class_indices]
    penalty_mask = np.r_[np.ones(x_train.shape[1]), 0][:, None]
    parameters = np.zeros((design.shape[1], len(class_counts)))
    for _ in range(200):
        probs = softmax(design @ parameters)
        gradient = (
            design.T @ (sample_weights * (probs - one_hot)) + penalty_mask * parameters
        )
        if np.abs(gradient).max() < 1e-6:
            return softmax(np.c_[x_test, np.ones(len(x_test))] @ parameters)

        def apply_hessian(vector: np.ndarray) -> np.ndarray:
            weighted_deltas = probs * (design @ vector)
            return (
                design.T
                @ (
                    sample_weights
                    * (
                        weighted_deltas
                        - probs * weighted_deltas.sum(axis=1, keepdims=True)
                    )
                )
                + penalty_mask * vector
            )

        step = _conjugate_gradients(apply_hessian, gradient)
        parameters -= step / max(1, np.abs(design @ step).max() / 2)
    raise AssertionError("Newton's method has not converged")


def lda_probabilities(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    classes, class_indices, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    means = np.array([x_train[labels == label].mean(axis=0) for label in classes])
    deviations = x_train - means[class_indices]
    precision = np.linalg.pinv(
        deviations.T @ deviations / (len(labels) - len(classes)), 1e-12, hermitian=True
    )
    return softmax(
        x_test @ precision @ means.T
        - np.diag(means @ precision @ means.T) / 2
        + np.log(class_counts / len(labels))
    )


def pca_transform(
    x_train: np.ndarray, x_test: np.ndarray, n_components: int = 1_000
) -> np.ndarray:
    _, singular_values, components = np.linalg.svd(
        x_train - x_train.mean(axis=0), full_matrices=False
    )
    return (x_test - x_train.mean(axis=0)) @ components[
        singular_values**2 > 1e-12 * singular_values[0] ** 2
    ][:n_components].T


def _conjugate_gradients(matvec, rhs: np.ndarray) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while np.vdot(residual, residual) > 1e-4 * np.vdot(rhs, rhs):
        product = matvec(direction)
        prev_residual_sq = np.vdot(residual, residual)
        step_size = prev_residual_sq / np.vdot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual + np.vdot(residual, residual) / prev_residual_sq * direction
        )
    return solution
