"""Sparse matrices for sparse-dense multiplication within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Above this fraction of non-zero entries, a dense BLAS product is faster than a sparse one.
DENSITY_THRESHOLD = 0.15
# Up to this many columns, multiplying column by column is fastest.
_NARROW_COLUMNS = 32
# Elements gathered per chunk of a product, sized to fit in the CPU cache.
_CHUNK_ELEMENTS = 1 << 17


class SparseRows:
    """A compressed sparse row (CSR) matrix that supports ``sparse @ dense``, ``dense @ sparse`` and row indexing."""

    __array_ufunc__ = None

    def __init__(
        self,
        offsets: np.ndarray,
        col_indices: np.ndarray,
        weights: np.ndarray,
        width: int,
    ) -> None:
        self.offsets = offsets
        self.slots = col_indices
        self.weights = weights
        self.shape = (len(offsets) - 1, width)
        self._rectangles: list[tuple[np.ndarray, np.ndarray, np.ndarray]] | None = None

    @classmethod
    def from_cells(
        cls,
        rows: np.ndarray,
        cols: np.ndarray,
        weights: np.ndarray,
        shape: tuple[int, int],
    ) -> SparseRows:
        """Build from the coordinates and values of the non-zero entries (COO format)."""
        order = np.argsort(rows, kind="stable")
        offsets = np.r_[0, np.bincount(rows, minlength=shape[0]).cumsum()]
        return cls(offsets, cols[order].astype(np.int32), weights[order], shape[1])

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseRows:
        """Build from a dense matrix."""
        rows, cols = np.nonzero(matrix)
        return cls.from_cells(rows, cols, matrix[rows, cols], matrix.shape)

    def cell_rows(self) -> np.ndarray:
        """Return the row index of every stored entry."""
        return np.repeat(np.arange(self.shape[0]), np.diff(self.offsets))

    def transposed(self) -> SparseRows:
        """Return the transpose in CSR format."""
        return self.from_cells(
            self.slots, self.cell_rows(), self.weights, self.shape[::-1]
        )

    def __getitem__(self, rows: slice | np.ndarray) -> SparseRows:
        starts = self.offsets[:-1][rows]
        lengths = self.offsets[1:][rows] - starts
        offsets = np.r_[0, lengths.cumsum()]
        entry_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return SparseRows(
            offsets,
            self.slots[entry_indices],
            self.weights[entry_indices],
            self.shape[1],
        )

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        return (
            self._times_narrow(other)
            if other.shape[1] <= _NARROW_COLUMNS
            else self._times_wide(other)
        )

    def __rmatmul__(self, other: np.ndarray) -> np.ndarray:
        if len(other) > _NARROW_COLUMNS:
            return (self.transposed() @ other.T).T
        rows = self.cell_rows()
        cols = self.slots.astype(np.intp)
        product = np.zeros((len(other), self.shape[1]))
        for i, other_row in enumerate(np.ascontiguousarray(other)):
            product[i] = np.bincount(
                cols, other_row.take(rows) * self.weights, self.shape[1]
            )
        return product

    def _times_narrow(self, other: np.ndarray) -> np.ndarray:
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        cols = self.slots.astype(np.intp)
        product = np.zeros((self.shape[0], other.shape[1]))
        for j, column in enumerate(np.ascontiguousarray(other.T)):
            product[nonempty_rows, j] = np.add.reduceat(
                column.take(cols) * self.weights, self.offsets[nonempty_rows]
            )
        return product

    def _times_wide(self, other: np.ndarray) -> np.ndarray:
        if self._rectangles is None:
            self._rectangles = list(self._rows_by_length())
        other = np.ascontiguousarray(other)
        product = np.zeros(
            (self.shape[0], other.shape[1]),
            np.result_type(self.weights, other, np.float32),
        )
        for rows, cols, weights in self._rectangles:
            for chunk in steps(
                len(rows), _CHUNK_ELEMENTS // (cols.shape[1] * other.shape[1])
            ):
                product[rows[chunk]] = (
                    weights[chunk] @ other.take(cols[chunk], axis=0)
                )[:, 0]
        return product

    def _rows_by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(rows, cols, weights)`` grouped by row length, so NumPy can multiply a group in one call."""
        lengths = np.diff(self.offsets)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            entry_indices = self.offsets[rows, None] + np.arange(length)
            yield rows, self.slots[entry_indices].astype(np.intp), self.weights[
                entry_indices
            ][:, None]


Rows = np.ndarray | SparseRows


def steps(count: int, chunk_size: int) -> list[slice]:
    """Split ``range(count)`` into slices of up to ``chunk_size`` elements, using a chunk size of at least 1."""
    chunk_size = max(1, chunk_size)
    return [
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    ]


def to_dense(rows: Rows) -> np.ndarray:
    """Convert the rows to a dense matrix."""
    if isinstance(rows, np.ndarray):
        return rows
    matrix = np.zeros(rows.shape)
    matrix[rows.cell_rows(), rows.slots] = rows.weights
    return matrix


def to_fastest_layout(rows: Rows) -> Rows:
    """Convert the rows to the dense or sparse layout, whichever multiplies faster at their density."""
    is_dense = isinstance(rows, np.ndarray)
    nnz = np.count_nonzero(rows) if is_dense else len(rows.weights)
    if nnz > DENSITY_THRESHOLD * rows.shape[0] * rows.shape[1]:
        return to_dense(rows)
    return SparseRows.from_dense(rows) if is_dense else rows


def sum_by_group(
    rows: Rows, groups: np.ndarray, num_groups: int, row_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of each group's rows as a dense matrix with ``num_groups`` rows."""
    rows = SparseRows.from_dense(rows) if isinstance(rows, np.ndarray) else rows
    row_indices = rows.cell_rows()
    width = rows.shape[1]
    sums = np.bincount(
        (groups * width)[row_indices] + rows.slots,
        row_weights[row_indices] * rows.weights,
        num_groups * width,
    )
    return sums.astype(np.float64, copy=False).reshape(num_groups, width)


def squared_norms(rows: Rows) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    if isinstance(rows, np.ndarray):
        return np.einsum("ij,ij->i", rows, rows)
    return np.bincount(rows.cell_rows(), rows.weights**2, minlength=rows.shape[0])


def normalise_rows(rows: Rows) -> Rows:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    norms = np.sqrt(squared_norms(rows))
    norms[norms == 0] = 1
    if isinstance(rows, np.ndarray):
        return rows / norms[:, None]
    return SparseRows(
        rows.offsets, rows.slots, rows.weights / norms[rows.cell_rows()], rows.shape[1]
    )
