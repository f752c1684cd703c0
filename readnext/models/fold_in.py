"""Fold users into a frozen factor model by projecting their ratings onto it (Sarwar et al., 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col

from readnext.models.factors import FactorModel
from readnext.numeric.arrow import vectors_to_matrix, matrix_to_vectors
from readnext.numeric.blocks import Summary, sum_batches
from readnext.numeric.dense import truncated_eigendecompose


def fold_in(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Replace an unclustered model's users with those in ``(user_id, item_id, rating)``, keeping its item factors.

    A user's scores are the orthogonal projection of their ratings onto the model's row space. For an SVD and a user's
    training ratings, these equal the fitted scores. Unknown items are ignored, and users who rated only unknown items
    are dropped. Ratings are aggregated before the shuffle, so a hot key such as a crawler costs no more than its rows.
    """
    if len(model.clusters) > 1:
        raise ValueError("users can be folded only into a model without clusters")
    grams = sum_batches(
        model.table.select(col("side") == "user", "factors"), _compute_side_grams
    )
    if not grams:
        return FactorModel.empty(ratings.sparkSession)
    projection = _compute_projection(*grams)

    @arrow_udf("array<double>")
    def project_to_factors(weighted_sums: pa.Array) -> pa.Array:
        return matrix_to_vectors(vectors_to_matrix(weighted_sums) @ projection)

    items = model.items.drop("cluster")
    weighted_sums = array(
        *(
            F.sum(col("rating") * col("vector")[factor])
            for factor in range(len(projection))
        )
    )
    users = (
        ratings.join(items, "item_id")
        .groupBy("user_id")
        .agg(weighted_sums.alias("sums"))
    )
    return FactorModel.of(users.select("user_id", project_to_factors("sums")), items)


def _compute_side_grams(batch: pa.RecordBatch) -> Summary:
    is_user = batch[0].to_numpy(zero_copy_only=False)
    factors = vectors_to_matrix(batch["factors"])
    return tuple(factors[mask].T @ factors[mask] for mask in (is_user, ~is_user))


def _compute_projection(user_gram: np.ndarray, item_gram: np.ndarray) -> np.ndarray:
    """Compute the matrix that maps a rating-weighted sum of item factors to user factors.

    A rank-deficient model has item directions that the user factors do not span. These are arbitrary and lie outside
    the model's row space.
    """
    _, user_basis = truncated_eigendecompose(user_gram)
    return (
        user_basis
        @ np.linalg.pinv(user_basis.T @ item_gram @ user_basis, hermitian=True)
        @ user_basis.T
    )
