"""k-means clustering of the rating matrix's user rows, using Lloyd's algorithm.

Centroids are stored in a distributed panel, so they need not fit on one machine. Each sweep both assigns users and
accumulates the new centroids. The Gram matrices provide centroid norms and cluster sizes, so sweeps can be chained.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, lit, nullif, sqrt

from readnext.models.matrix import SweepChain, SweepGrams, ItemPanel, RatingMatrix
from readnext.numeric.dense import ConvergenceError
from readnext.scratch import Workspace, keeps_only_result, settle

CLUSTERS = 2
# Clustering has converged once at most this fraction of users is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.005
MAX_SWEEPS = 300
SWEEPS_PER_CHECKPOINT = 5
_INIT_PERTURBATION = 1e-3


@keeps_only_result
def cluster_users(
    matrix: RatingMatrix, clusters: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster users and return ``(user_id, cluster, own_distance, other_distance)``.

    The distances are to the assigned cluster's mean and to the nearest other mean. Clusters are numbered from 0 in
    order of their smallest user id. Empty clusters are dropped.
    """
    if not matrix.items:
        schema = (
            "user_id bigint, cluster int, own_distance double, other_distance double"
        )
        return matrix.cells.sparkSession.createDataFrame([], schema)
    with matrix.in_memory(), Workspace() as space:
        panel, offsets = _fit_centroids(matrix, clusters, seed, space)
        costs = matrix.user_vectors(panel, partial(_own_and_other_cost, offsets))
        squared_norms = matrix.cells.groupBy("user_id").agg(
            F.sum(col("rating") ** 2).alias("square")
        )
        users = settle(costs.join(squared_norms, "user_id"))

    label = col("vector")[0].cast("int")
    sorted_labels = sorted(
        users.groupBy(label.alias("found")).agg(F.min("user_id")).collect(),
        key=lambda row: row[1],
    )
    cluster = array_position(lit([row.found for row in sorted_labels]), label) - 1
    own_dist, other_dist = (
        sqrt(greatest(col("square") + col("vector")[i], lit(0.0))) for i in (1, 2)
    )
    return users.select(
        "user_id",
        cluster.cast("int").alias("cluster"),
        own_dist.alias("own_distance"),
        nullif(other_dist, lit(np.inf)).alias("other_distance"),
    )


def _fit_centroids(
    matrix: RatingMatrix, clusters: int, seed: int, space: Workspace
) -> tuple[ItemPanel, np.ndarray]:
    """Return a panel of the final assignment centroids and the resulting cluster means, along with their offsets."""
    # The panel holds a small perturbation per cluster, then the last three sets of centroids. Users are compared
    # against the latest two sets.
    panel = _init_centroids(matrix, clusters, seed)
    reseeded = set()
    for _ in range(0, MAX_SWEEPS, SWEEPS_PER_CHECKPOINT):
        result = matrix.sweep(
            SweepChain(
                panel,
                slice(2 * clusters, None),
                _memberships,
                _update_centroids,
                SWEEPS_PER_CHECKPOINT,
            )
        )
        panel, (centroid_gram, membership_gram) = result.panel, result.sweeps[-1]
        space.keep_only(panel)
        sizes = np.diag(membership_gram)[clusters:]
        empty_cluster = min(set(np.flatnonzero(sizes == 0)) - reseeded, default=None)
        if empty_cluster is not None:
            # Reseed each empty cluster at most once, by splitting the largest cluster.
            transform = np.eye(4 * clusters)
            split_columns = 3 * clusters + np.array([empty_cluster, sizes.argmax()])
            transform[:, split_columns] = transform[:, split_columns[1:]] + np.outer(
                transform[:, empty_cluster], [1, -1]
            )
            panel = panel.times(transform)
            reseeded.add(empty_cluster)
        elif (
            np.trace(membership_gram, offset=clusters)
            >= (1 - CONVERGENCE_TOLERANCE) * sizes.sum()
        ):
            return panel.only(slice(clusters, 3 * clusters)), _centroid_offsets(
                centroid_gram
            )
    raise ConvergenceError(f"k-means has not settled after {MAX_SWEEPS} sweeps")


def _init_centroids(matrix: RatingMatrix, clusters: int, seed: int) -> ItemPanel:
    """Initialize centroids by slightly perturbing the mean user vector along high-variance directions.

    Seeding from individual users works poorly on sparse rows: one of them tends to remain a singleton cluster.
    """
    random_panel = ItemPanel.random(clusters, seed).then(lambda uniform: uniform - 0.5)
    steps = (lambda _, products: np.c_[products, np.ones(len(products))]), (
        lambda _, __, sums: sums
    )
    result = matrix.sweep(SweepChain(random_panel, slice(None), *steps, sweeps=1))
    directions, total = np.hsplit(np.eye(clusters + 1), [clusters])
    jitter = directions * _INIT_PERTURBATION / np.sqrt(np.diag(result.gram)[:-1].max())
    return result.panel.times(
        np.hstack([jitter, np.tile(total / result.sweeps[0].users[-1, -1] + jitter, 3)])
    )


def _update_centroids(
    grams: Sequence[SweepGrams], rows: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    jitter, _, *centroids = np.hsplit(rows, 4)
    return np.hstack(
        [
            jitter,
            *centroids,
            np.hsplit(sums / np.maximum(np.diag(grams[-1].users), 1), 2)[1],
        ]
    )


def _centroid_offsets(gram: np.ndarray) -> np.ndarray:
    """Return squared norms by set and centroid. An empty cluster's zero centroid gets infinity to exclude it."""
    return np.where(np.diag(gram) > 0, np.diag(gram), np.inf).reshape(2, -1)


def _assignment_costs(offsets: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Return the squared distance minus the user's squared norm, indexed by user, centroid set and centroid."""
    return offsets - 2 * products.reshape(len(products), *offsets.shape)


def _nearest_centroid(costs: np.ndarray) -> np.ndarray:
    # Round so that ties are broken consistently across sweeps.
    return costs.round(9).argmin(axis=-1)


def _memberships(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.eye(len(gram) // 2)[
        _nearest_centroid(_assignment_costs(_centroid_offsets(gram), products))
    ].reshape(len(products), -1)


def _own_and_other_cost(offsets: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Return each user's cluster, the cost of that cluster's mean, and the minimum cost of any other mean."""
    centroid_costs, mean_costs = _assignment_costs(offsets, products).swapaxes(0, 1)
    cluster = _nearest_centroid(centroid_costs)
    is_assigned = np.arange(offsets.shape[1]) == cluster[:, None]
    return np.c_[
        cluster,
        mean_costs[is_assigned],
        np.where(is_assigned, np.inf, mean_costs).min(axis=1),
    ]
