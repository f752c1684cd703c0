"""Truncated SVD of the rating matrix by block Lanczos iteration (Golub and Underwood, 1977).

Each sweep adds a block of basis vectors using a three-term recurrence, which needs only the last two blocks of the
basis, so ten to twenty sweeps in a few chains reach full precision. Spark's ``computeSVD`` makes one pass per basis
vector and needs all item vectors on one machine.

Rounding errors cause new blocks to lose orthogonality to the existing basis, especially when one singular value
dominates. A chain's blocks are therefore accepted only while they remain orthogonal, and the next chain starts from a
block that is reorthogonalised against the whole basis (Stewart, 2001).
"""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, explode, lit, try_divide

from readnext.functions.lists import integer_divide
from readnext.functions.vectors import norm
from readnext.models.factors import FactorModel
from readnext.models.matrix import (
    SweepChain,
    SweepGrams,
    ItemPanel,
    RatingMatrix,
    ChainResult,
)
from readnext.numeric.dense import (
    ConvergenceError,
    eigendecompose,
    truncated_eigendecompose,
)
from readnext.operators.ranking import union_with_label, union_all
from readnext.scratch import keeps_only_result, settle

FACTORS = 15
# Residual tolerances relative to the squared singular value: strict for exact factors, loose for an approximate spectrum.
STRICT_TOLERANCE = 2e-8
LOOSE_TOLERANCE = 2e-2
MAX_SWEEPS = 200
SWEEPS_PER_CHECKPOINT = 5
# Once this many blocks are stored, restart from the leading Ritz vectors to bound the size of the basis.
MAX_BASIS_BLOCKS = 8
# Oversampling: extra vectors per block, which speed up convergence of the last requested ones.
_SPARE_DIRECTIONS = 17
# Maximum loss of orthogonality to the preceding basis for a block to be accepted.
_MAX_DRIFT = 1e-2


@keeps_only_result
def fit_svd(matrix: RatingMatrix, factors: int = FACTORS) -> FactorModel:
    """Fit the best approximation of rank ``factors``. User factors are scaled by the singular values, largest first."""
    if not matrix.items:
        return FactorModel.empty(matrix.cells.sparkSession)
    with matrix.in_memory():
        _, singular_vectors = truncated_svd(matrix, factors)
        return FactorModel.of(
            matrix.user_vectors(singular_vectors), matrix.item_vectors(singular_vectors)
        )


def fit_clustered_svd(
    train: DataFrame, clusters: DataFrame, factors: int = FACTORS
) -> FactorModel:
    """Fit a separate SVD per cluster in ``(user_id, cluster)``. Items with no ratings in a cluster score 0 in it."""
    return fit_clustered_svds(train, [clusters], factors)[0]


@keeps_only_result
def fit_clustered_svds(
    train: DataFrame, clusterings: Sequence[DataFrame], factors: int = FACTORS
) -> list[FactorModel]:
    """Fit a clustered SVD for each user clustering. Each sweep processes all clusters of all clusterings."""
    num_models = len(clusterings)
    part_col = (col("cluster") * num_models + col("way")).alias("part")
    assignments_df = union_with_label(dict(enumerate(clusterings)), "way").select(
        "user_id", part_col
    )
    matrix = RatingMatrix.of(settle(train.join(assignments_df, "user_id")))
    if not matrix.items:
        return [FactorModel.empty(train.sparkSession)] * num_models

    all_items_df = (
        train.select("item_id")
        .distinct()
        .withColumn("part", explode(lit(list(matrix.parts))))
    )
    factors_col = coalesce("vector", array_repeat(lit(0.0), factors)).alias("factors")
    with matrix.in_memory():
        fitted = matrix.run(
            {
                part: _block_lanczos(factors, STRICT_TOLERANCE, seed=0)
                for part in matrix.parts
            }
        )
        panels = {
            part: singular_vectors for part, (_, singular_vectors) in fitted.items()
        }
        items_df = all_items_df.join(
            matrix.item_vectors(panels), ["item_id", "part"], "left"
        )
        sides = {"user": matrix.user_vectors(panels), "item": items_df}
        factors_by_side = {
            side: df.select(col(f"{side}_id").alias("id"), "part", factors_col)
            for side, df in sides.items()
        }
        factors_df = settle(union_with_label(factors_by_side, "side"))

    def build_model(index: int) -> FactorModel:
        cluster = integer_divide(col("part"), num_models).cast("int").alias("cluster")
        model_df = factors_df.where(col("part") % num_models == index).select(
            "side", "id", cluster, "factors"
        )
        return FactorModel(
            model_df,
            [part // num_models for part in matrix.parts if part % num_models == index],
        )

    return [build_model(index) for index in range(num_models)]


def explained_variance_by_rank(
    model: FactorModel, train: DataFrame, ranks: Sequence[int]
) -> DataFrame:
    """Return ``(factors, kept_share)``: the fraction of the sum of squared ratings that the SVD explains at each rank."""
    explained = {str(rank): norm(F.slice("vector", 1, rank)) ** 2 for rank in ranks}
    squares = union_all([model.users.withColumns(explained), train.select("rating")])
    ratios = squares.agg(
        *(
            try_divide(F.sum(name), F.sum(col("rating") ** 2)).alias(name)
            for name in explained
        )
    )
    return ratios.unpivot([], list(explained), "factors", "kept_share").withColumn(
        "factors", col("factors").cast("int")
    )


def truncated_svd(
    matrix: RatingMatrix, count: int, tolerance: float = STRICT_TOLERANCE, seed: int = 0
) -> tuple[np.ndarray, ItemPanel]:
    """Return the ``count`` largest singular values and a panel of their right singular vectors, zero-padded if needed."""
    return matrix.run({0: _block_lanczos(count, tolerance, seed)})[0]


def _block_lanczos(
    count: int, tolerance: float, seed: int
) -> Generator[SweepChain, ChainResult, tuple[np.ndarray, ItemPanel]]:
    """Yield Lanczos chains until convergence, then return the singular values and right singular vectors.

    Each chain starts from ``[V, V @ coupling.T, R]``, where ``A.T @ A @ V = V * values + R @ coupling``.
    Only ``V`` is frozen.
    """
    width = count + _SPARE_DIRECTIONS
    panel = ItemPanel.random(width, seed).then(
        lambda uniform: np.hstack([0 * uniform, uniform - 0.5])
    )
    values = np.zeros(0)
    coupling = np.zeros((width, 0))
    total_sweeps = 0
    num_blocks = 0
    sweeps = SWEEPS_PER_CHECKPOINT
    log_error = -math.log(tolerance)
    while total_sweeps < MAX_SWEEPS:
        frozen = len(values)
        result = yield SweepChain(
            panel,
            slice(-width, None),
            _orthonormalise,
            _lanczos_step,
            sweeps,
            frozen,
            rewrite=not num_blocks,
        )
        total_sweeps = total_sweeps + len(result.sweeps)
        num_blocks = num_blocks + len(result.sweeps) + 1
        gram = result.gram
        basis_size = _count_orthogonal_columns(gram, frozen, width)
        basis = slice(basis_size)
        next_block = slice(basis_size, basis_size + width)
        coeffs = _projection_coefficients(values, coupling, result.sweeps)[
            : next_block.stop, basis
        ]

        # The basis is only approximately orthonormal, and is rank-deficient once the Krylov subspace is exhausted.
        gram_values, gram_vectors = truncated_eigendecompose(gram[basis, basis], 0.25)
        whitening = gram_vectors / np.sqrt(gram_values)
        projection = whitening.T @ gram[basis, : next_block.stop] @ coeffs @ whitening
        values, vectors = eigendecompose((projection + projection.T) / 2)
        vectors = whitening @ vectors
        overlap = whitening @ (whitening.T @ gram[basis, next_block])
        coupling = coeffs[next_block] @ vectors
        next_gram = gram[next_block, next_block] - gram[next_block, basis] @ overlap

        residuals = np.sqrt(np.abs((coupling * (next_gram @ coupling)).sum(axis=0)))
        thresholds = np.maximum(
            tolerance * values, max(1e-13 * values[0], np.finfo(float).tiny)
        )
        if (error_ratio := (residuals / thresholds)[:count].max()) <= 1:
            padding = max(0, count - len(values))
            singular_vectors = result.panel.only(basis).times(
                np.pad(vectors[:, :count], [(0, 0), (0, padding)])
            )
            return (
                np.pad(np.sqrt(np.maximum(values[:count], 0)), (0, padding)),
                singular_vectors,
            )

        if num_blocks >= MAX_BASIS_BLOCKS:
            values = values[: 2 * width]
            vectors = vectors[:, : 2 * width]
            coupling = coupling[:, : 2 * width]
            num_blocks = 0
        transform = np.block(
            [
                [vectors, vectors @ coupling.T, -overlap],
                [np.zeros((width, len(values) + width)), np.eye(width)],
            ]
        )
        panel = result.panel.only(slice(next_block.stop)).times(transform)
        # Limit the next chain to the sweeps expected to stay orthogonal, or needed to converge at the current rate.
        accepted = (basis_size - frozen) // width
        gain = log_error - math.log(error_ratio)
        log_error = math.log(error_ratio)
        remaining_sweeps = (
            math.ceil(accepted * log_error / gain)
            if accepted and gain > 0
            else math.inf
        )
        sweeps = min(SWEEPS_PER_CHECKPOINT, accepted + 1, remaining_sweeps)
    raise ConvergenceError(f"the SVD has not converged after {MAX_SWEEPS} sweeps")


def _orthonormalise(gram: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return _multiply_by_gram_power(rows, gram, -0.5)


def _lanczos_step(
    grams: Sequence[SweepGrams], rows: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Orthonormalise the last block and append its Lanczos residual. The block preceding a chain's first is dropped."""
    (input_gram, user_gram), width = grams[-1], products.shape[1]
    basis = rows[:, : (len(grams) - 1) * width]
    block = _orthonormalise(input_gram, rows[:, -width:])
    projection = block @ user_gram + _multiply_by_gram_power(
        rows[:, -2 * width : -width], input_gram, 0.5
    )
    return np.hstack([basis, block, products - projection])


def _projection_coefficients(
    values: np.ndarray, coupling: np.ndarray, sweeps: Sequence[SweepGrams]
) -> np.ndarray:
    """Express ``A.T @ A`` times a chain's output panel, excluding its last block, as coefficients of the whole panel."""
    width, frozen = coupling.shape
    coeffs = np.zeros(
        (frozen + (len(sweeps) + 1) * width, frozen + len(sweeps) * width)
    )
    previous = slice(0, frozen)
    coeffs[previous, previous] = np.diag(values)
    for input_gram, user_gram in sweeps:
        current = slice(previous.stop, previous.stop + width)
        off_diagonal = _multiply_by_gram_power(coupling.T, input_gram, 0.5)
        (
            coeffs[current, previous],
            coeffs[previous, current],
            coeffs[current, current],
        ) = (off_diagonal.T, off_diagonal, user_gram)
        previous, coupling = current, np.eye(width)
    coeffs[-width:, previous] = coupling
    return coeffs


def _count_orthogonal_columns(gram: np.ndarray, resting: int, width: int) -> int:
    """Count the panel columns before the first block that is not orthonormal within tolerance, or else the last block."""
    for start in range(resting, len(gram) - width, width):
        block = slice(start, start + width)
        eigenvalues = truncated_eigendecompose(gram[block, block], 1e-14)[0]
        if (
            np.linalg.norm(gram[:start, block]) > _MAX_DRIFT
            or (eigenvalues < 0.5).any()
        ):
            return start
    return len(gram) - width


def _multiply_by_gram_power(
    rows: np.ndarray, gram: np.ndarray, exponent: float
) -> np.ndarray:
    """Multiply rows by a power of a Gram matrix. Unlike the eigenvectors, the power is consistent across machines.

    Eigenvalues too small to resolve are clamped to a lower bound, so normalisation does not drop any direction.
    """
    values, vectors = eigendecompose(gram)
    scales = np.maximum(values, 1e-10 * values[0]) ** exponent if values[0] else 0
    return (rows @ vectors * scales) @ vectors.T
