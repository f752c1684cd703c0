"""Gradient-boosted trees for the log-loss (Friedman, 2001), fitted on a bounded sample and applied as an expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, lit

from readnext.functions.lists import let

_SHRINKAGE = 0.4
_LEAF_PENALTY = 1.0
_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` leads to ``2n + 1``, or above its cut to ``2n + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        """The number of decisions from a root to a leaf."""
        return self.features.shape[1].bit_length()

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The summed leaves for each row of integer features."""
        total = np.zeros(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.zeros(len(rows), int)
            for _ in range(self.depth):
                nodes = _descend(rows, nodes, features, cuts)
            total += leaves[nodes - len(features)]
        return total

    def log_odds_column(self, row: Column) -> Column:
        """``log_odds`` of an array column. The trees are a constant that the expression walks, so it stays small."""
        trees = [
            dict(zip(vars(self), tree))
            for tree in zip(*(part.tolist() for part in vars(self).values()))
        ]

        def add_trees(values: Column) -> Column:
            def add_leaf(total: Column, tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    return (
                        2 * node
                        + 1
                        + (values[tree["features"][node]] > tree["cuts"][node]).cast(
                            "int"
                        )
                    )

                leaf = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
                return total + tree["leaves"][leaf - self.features.shape[1]]

            return aggregate(
                from_json(lit(json.dumps(trees)), _TREES_SCHEMA), lit(0.0), add_leaf
            )

        return let(row, add_trees)


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> BoostedTrees:
    """Fit each tree, level by level, to a Newton step on the log-loss that the trees before it leave."""
    inner = 2**depth - 1
    model = BoostedTrees(
        np.zeros((trees, inner), int),
        np.zeros((trees, inner), int),
        np.zeros((trees, inner + 1)),
    )
    if len(rows) == 0:
        return model
    distinct, repeats = np.unique(
        np.column_stack([rows, labels]), axis=0, return_counts=True
    )
    rows = distinct[:, :-1]
    labels = distinct[:, -1]
    log_odds = np.zeros(len(distinct))
    values, bins = np.unique(rows, return_inverse=True)
    for features, cuts, leaves in zip(model.features, model.cuts, model.leaves):
        probabilities = 1 / (1 + np.exp(-log_odds))
        slopes, curvatures = repeats * (
            labels - probabilities
        ), repeats * probabilities * (1 - probabilities)
        nodes = np.zeros(len(rows), int)
        for level in (slice(2**d - 1, 2 ** (d + 1) - 1) for d in range(depth)):
            shape = level.stop - level.start, rows.shape[1], len(values)
            features[level], cut_bins = _find_best_splits(
                shape, nodes - level.start, bins, slopes, curvatures
            )
            cuts[level] = values[cut_bins]
            nodes = _descend(rows, nodes, features, cuts)
        slope, curvature = (
            np.bincount(nodes - inner, weights, len(leaves))
            for weights in (slopes, curvatures)
        )
        leaves[:] = _SHRINKAGE * slope / (curvature + _LEAF_PENALTY)
        log_odds += leaves[nodes - inner]
    return model


def _descend(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    return 2 * nodes + 1 + (rows[np.arange(len(rows)), features[nodes]] > cuts[nodes])


def _find_best_splits(
    shape: tuple[int, int, int],
    nodes: np.ndarray,
    bins: np.ndarray,
    slopes: np.ndarray,
    curvatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The feature and bin with the greatest gain for each node, from histograms by node, feature and bin."""
    cells = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), bins), shape
    ).ravel()
    slope, curvature = (
        np.bincount(cells, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (slopes, curvatures)
    )
    gains = slope**2 / (curvature + _LEAF_PENALTY)
    gains += (slope[..., -1:] - slope) ** 2 / (
        curvature[..., -1:] - curvature + _LEAF_PENALTY
    )
    return np.divmod(gains.reshape(shape[0], -1).argmax(axis=1), shape[2])
