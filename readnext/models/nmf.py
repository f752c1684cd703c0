"""Non-negative factorisation of the rating matrix by alternating non-negative least squares.

The loss covers all cells, including zeros. This differs from both objectives that Spark's ALS offers, and it makes
each step cheap: all users share one small Gram matrix, as do all items. User factors are fitted to extrapolated
item factors (Ang and Gillis, 2019), which speeds up convergence.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np

from readnext.models.factors import FactorModel
from readnext.models.matrix import SweepChain, SweepGrams, ItemPanel, RatingMatrix
from readnext.models.svd import FACTORS
from readnext.numeric.dense import ConvergenceError
from readnext.scratch import Workspace, keeps_only_result

# The fit stops once a sweep improves the explained sum of squares by less than this fraction.
MIN_GAIN = 2e-3
MAX_SWEEPS = 200
SWEEPS_PER_CHECKPOINT = 4
_COORDINATE_CYCLES = 12


@keeps_only_result
def fit_nmf(
    matrix: RatingMatrix,
    factors: int = FACTORS,
    min_gain: float = MIN_GAIN,
    seed: int = 0,
) -> FactorModel:
    """Fit non-negative user and item factors whose product approximates the matrix."""
    if not matrix.items:
        return FactorModel.empty(matrix.cells.sparkSession)
    # The panel holds the extrapolated item factors (the input to the user step), followed by the fitted ones.
    extrapolated = slice(factors)
    fitted = slice(factors, 2 * factors)
    # A high power concentrates each initial factor on a few items, which separates the factors quickly.
    panel = ItemPanel.random(factors, seed).then(lambda uniform: uniform**8)
    explained = [0.0]
    momentum = 1.0
    with matrix.in_memory(), Workspace() as workspace:
        for _ in range(0, MAX_SWEEPS, SWEEPS_PER_CHECKPOINT):
            item_step = partial(_extrapolate_item_factors, momentum)
            result = matrix.sweep(
                SweepChain(
                    panel, extrapolated, _solve_nnls, item_step, SWEEPS_PER_CHECKPOINT
                )
            )
            # At a least-squares solution, the explained sum of squares equals the sum of squared predictions.
            explained += [
                (sweep.users * gram[fitted, fitted]).sum()
                for sweep, gram in zip(result.sweeps, result.outcomes)
            ]
            panel, item_factors = result.panel, result.panel.only(fitted)
            workspace.keep_only(panel)
            if max(explained) - min(explained[-2:]) <= min_gain * explained[-1]:
                users_df = matrix.user_vectors(
                    item_factors, partial(_solve_nnls, result.gram[fitted, fitted])
                )
                return FactorModel.of(users_df, matrix.item_vectors(item_factors))
            if np.diff(explained)[-SWEEPS_PER_CHECKPOINT:].min() < 0:
                momentum /= 2
    raise ConvergenceError(
        f"the factorisation has not converged after {MAX_SWEEPS} sweeps"
    )


def _extrapolate_item_factors(
    momentum: float, grams: Sequence[SweepGrams], rows: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Return the next ``[extrapolated, fitted]`` item factors. The first sweep has no previous fit to extrapolate from."""
    panel = np.hsplit(rows, rows.shape[1] // products.shape[1])
    fitted = _solve_nnls(grams[-1].users, products)
    previous = panel[1] if len(panel) > 1 else fitted
    return np.hstack([np.maximum(fitted + momentum * (fitted - previous), 0), fitted])


def _solve_nnls(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    """For each row ``p``, minimise ``x' gram x - 2 p' x`` subject to ``x >= 0`` by coordinate descent."""
    targets = np.ascontiguousarray(products.T)
    regularised_gram = gram + 1e-3 * np.diag(np.diag(gram))
    solution = np.maximum(np.linalg.pinv(regularised_gram, hermitian=True) @ targets, 0)
    for _ in range(_COORDINATE_CYCLES):
        for factor in np.flatnonzero(np.diag(gram)):
            residual = targets[factor] - gram[factor] @ solution
            solution[factor] = np.maximum(
                solution[factor] + residual / gram[factor, factor], 0
            )
    return np.ascontiguousarray(solution.T)
