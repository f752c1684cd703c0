"""Scoring and top-k selection for one tile of a blocked query-candidate matrix product."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readnext.numeric.arrow import to_list_array, vectors_to_matrix
from readnext.numeric.sparse import (
    Rows,
    SparseRows,
    to_dense,
    to_fastest_layout,
    squared_norms,
    steps,
    normalise_rows,
)

# Compare scores at nine decimal places so that floating-point summation order cannot affect tie-breaking.
SCORE_SCALE = 1e9
_SCORES_PER_CHUNK = 1 << 19
_MIN_QUERIES_PER_CHUNK = 64
# If more than this fraction of a chunk's approximate scores need exact rescoring, it is faster to rescore them all.
_MAX_RESCORE_FRACTION = 0.05
# Fraction of a tile's candidates, those nearest to a centroid, used to initialise its queries' score thresholds.
_INITIAL_FRACTION = 1 / 64
# Safety margin that exceeds the rounding error in a sum of angles.
_ANGLE_TOLERANCE = 1e-6


class Matches(NamedTuple):
    """Scored query-candidate pairs, stored as parallel arrays."""

    queries: np.ndarray
    matches: np.ndarray
    scores: np.ndarray

    @classmethod
    def best_of(
        cls, batches: Iterable[Matches], k: int, query_ids: np.ndarray
    ) -> Matches:
        """Return the top ``k`` matches per query across batches whose queries are indices into ``query_ids``.

        At most ``2 * k * len(query_ids)`` pairs stay buffered between batches.
        """
        buffered = [cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        num_pending = 0
        thresholds = np.full(len(query_ids), -np.inf)
        for batch in batches:
            buffered.append(
                batch.where(np.flatnonzero(batch.scores >= thresholds[batch.queries]))
            )
            if (num_pending := num_pending + len(buffered[-1].scores)) > k * len(
                query_ids
            ):
                best = cls(*map(np.concatenate, zip(*buffered))).best(k)
                kth = best.where(
                    np.arange(len(best.queries))
                    - np.searchsorted(best.queries, best.queries)
                    == k - 1
                )
                buffered, num_pending, thresholds[kth.queries] = (
                    [best],
                    0,
                    kth.scores - 2 / SCORE_SCALE,
                )
        best = cls(*map(np.concatenate, zip(*buffered)))
        return best._replace(queries=query_ids[best.queries]).best(k)

    def where(self, selector: np.ndarray) -> Matches:
        """Select pairs by index array or boolean mask."""
        return Matches(*(column[selector] for column in self))

    def named(self, query_ids: np.ndarray, match_ids: np.ndarray) -> Matches:
        """Map query and match indices to their ids."""
        return Matches(query_ids[self.queries], match_ids[self.matches], self.scores)

    def best(self, k: int) -> Matches:
        """Return the top ``k`` pairs per query in rank order, breaking ties by ascending match."""
        order = np.lexsort(
            (self.matches, -np.rint(self.scores * SCORE_SCALE), self.queries)
        )
        queries = self.queries[order]
        return self.where(
            order[np.arange(len(order)) - np.searchsorted(queries, queries) < k]
        )

    def lists(self, query_key: str, match_key: str) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row of ``picks`` per query. The pairs must already be sorted."""
        ids, starts = np.unique(self.queries, return_index=True)
        picks = pa.StructArray.from_arrays(
            [self.matches, self.scores], [match_key, "score"]
        )
        yield from pa.table(
            {query_key: ids, "picks": to_list_array(np.r_[starts, len(picks)], picks)}
        ).to_batches(4_096)


class TopKAccumulator:
    """Tracks each query's top ``k`` matches that score above ``threshold``. Queries are addressed by index."""

    def __init__(
        self,
        query_ids: np.ndarray,
        k: int,
        threshold: float = -np.inf,
        larger_id_first: bool = False,
    ) -> None:
        self.k = k
        self._query_ids = query_ids
        self._above = threshold
        # Flipping all bits of the ids reverses their order.
        self._flip = -1 if larger_id_first else 0
        self._matches = np.zeros((len(query_ids), k), np.int64)
        self._scores = np.full((len(query_ids), k), -np.inf)

    def floors(self, query_indices: slice | np.ndarray) -> np.ndarray:
        """Return the threshold a score must exceed to be considered for each given query's top ``k``."""
        return np.maximum(
            self._scores[query_indices, -1] - 2 / SCORE_SCALE, self._above
        )

    def admit(self, batch: Matches) -> None:
        """Merge (query index, match id) pairs into the top ``k``. The pairs must not have been added before."""
        batch = batch.where(np.flatnonzero(batch.scores > self.floors(batch.queries)))
        combined = zip(
            self._held(np.unique(batch.queries)),
            batch._replace(matches=batch.matches ^ self._flip),
        )
        best = Matches(*map(np.concatenate, combined)).best(self.k)
        coords = best.queries, np.arange(len(best.queries)) - np.searchsorted(
            best.queries, best.queries
        )
        self._matches[coords], self._scores[coords] = best.matches, best.scores

    def lists(self, query_key: str, match_key: str) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row of ``picks`` for each query that has matches."""
        id_order = np.argsort(self._query_ids)
        for chunk in steps(len(id_order), _SCORES_PER_CHUNK // self.k):
            query_indices, matches, scores = self._held(id_order[chunk])
            yield from Matches(
                self._query_ids[query_indices], matches ^ self._flip, scores
            ).lists(query_key, match_key)

    def _held(self, query_indices: np.ndarray) -> Matches:
        rows, ranks = np.nonzero(self._scores[query_indices] > -np.inf)
        coords = query_indices[rows], ranks
        return Matches(coords[0], self._matches[coords], self._scores[coords])


class Tile:
    """A block of queries, a block of candidates, and explicit query-candidate pairs to exclude, score or rank.

    The input is a single table of ``width``-dimensional vectors. Query rows have ``(query, vector)`` and candidate
    rows ``(match, vector)``. Pair rows have ``(query, match)``, plus the match's ``vector`` for ``pair_scores`` or the
    pair's ``score`` for ``standings``.
    """

    def __init__(self, table: pa.Table, width: int, cosine: bool = True) -> None:
        self._width, self._cosine = width, cosine
        queries, self._queries = self._vectors(
            table.filter(table["match"].is_null()).sort_by("query")
        )
        matches, candidates = self._vectors(
            table.filter(table["query"].is_null()).sort_by("match")
        )
        self._candidates = to_fastest_layout(candidates)
        self.query_ids = queries["query"].to_numpy()
        self._match_ids = matches["match"].to_numpy()
        is_pair = pc.and_(
            table["match"].is_valid(), pc.is_in(table["query"], queries["query"])
        )
        self._pairs = table.filter(is_pair).sort_by("query")

    def offer(self, accumulator: TopKAccumulator) -> int:
        """Score all candidates into the accumulator, excluding the explicit pairs. Return the number of scores.

        Sparse cosine similarities are approximated in float32, and those that may reach the top k are rescored exactly.
        """
        match_indices = pc.index_in(self._pairs["match"], pa.array(self._match_ids))
        excluded_rows = np.searchsorted(
            self.query_ids,
            self._pairs["query"].filter(match_indices.is_valid()).to_numpy(),
        )
        excluded_cols = match_indices.drop_null().to_numpy()
        exact = approx = self._candidates
        max_error = 0.0
        if self._cosine and isinstance(exact, SparseRows):
            approx = SparseRows(
                exact.offsets,
                exact.slots,
                exact.weights.astype(np.float32),
                self._width,
            )
            max_error = (np.diff(exact.offsets).max(initial=0) + 4) * float(
                np.finfo(np.float32).eps
            )

        def select_candidates(
            chunk: slice, scores: np.ndarray, max_error: float
        ) -> tuple[np.ndarray, np.ndarray]:
            excluded = slice(*np.searchsorted(excluded_rows, [chunk.start, chunk.stop]))
            scores[excluded_rows[excluded] - chunk.start, excluded_cols[excluded]] = (
                -np.inf
            )
            return select_top_k_candidates(
                scores, accumulator.k, accumulator.floors(chunk), max_error
            )

        for chunk, queries in self._query_steps():
            scores = _dot_products(
                queries.astype(np.float32) if max_error else queries, approx
            )
            rows, cols = select_candidates(chunk, scores, max_error)
            if max_error and len(rows) > _MAX_RESCORE_FRACTION * scores.size:
                rows, cols = select_candidates(
                    chunk, scores := _dot_products(queries, exact), 0
                )
                exact_scores = scores[rows, cols]
            else:
                exact_scores = (
                    paired_dot_products(exact[cols], queries, rows)
                    if max_error
                    else scores[rows, cols]
                )
            accumulator.admit(
                Matches(rows + chunk.start, self._match_ids[cols], exact_scores)
            )
        return len(self.query_ids) * len(self._match_ids)

    def offer_around(self, centroids: np.ndarray, accumulator: TopKAccumulator) -> int:
        """Like ``offer``, but prune candidates that are too far from each query's nearest centroid.

        Supports cosine similarity only and does not exclude explicit pairs.
        """
        queries = to_dense(self._queries)
        candidates = to_dense(self._candidates)
        num_scored = 0
        if not len(queries) or not len(candidates):
            return 0
        chunks = steps(len(queries), _SCORES_PER_CHUNK // len(centroids))
        assignments = np.concatenate(
            [(queries[chunk] @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        num_initial = min(
            len(candidates),
            max(accumulator.k, int(_INITIAL_FRACTION * len(candidates))),
        )

        def score_candidates(
            query_indices: np.ndarray, vectors: np.ndarray, ids: np.ndarray
        ) -> int:
            scores = queries[query_indices] @ vectors.T
            rows, cols = select_top_k_candidates(
                scores, accumulator.k, accumulator.floors(query_indices)
            )
            accumulator.admit(
                Matches(query_indices[rows], ids[cols], scores[rows, cols])
            )
            return scores.size

        for cluster in np.unique(assignments):
            members = np.flatnonzero(assignments == cluster)
            angles = _angles(candidates @ centroids[cluster])
            order = np.argsort(angles)
            vectors, ids = candidates.take(order, axis=0), self._match_ids[order]
            for chunk in steps(len(members), _SCORES_PER_CHUNK // num_initial):
                num_scored += score_candidates(
                    members[chunk], vectors[:num_initial], ids[:num_initial]
                )
            max_angles = (
                _angles(queries[members] @ centroids[cluster])
                + _angles(accumulator.floors(members))
                + _ANGLE_TOLERANCE
            )
            cutoffs = np.searchsorted(angles[order], max_angles, "right")
            pending = np.argsort(cutoffs)[np.count_nonzero(cutoffs <= num_initial) :]
            for chunk in steps(len(pending), _MIN_QUERIES_PER_CHUNK):
                remaining = slice(num_initial, cutoffs[pending[chunk]].max())
                num_scored += score_candidates(
                    members[pending[chunk]], vectors[remaining], ids[remaining]
                )
        return num_scored

    def pair_scores(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, match ids and scores for the explicit pairs. Candidate rows are not required."""
        pairs, vectors = self._vectors(self._pairs)
        pair_rows = np.searchsorted(self.query_ids, pairs["query"].to_numpy())
        pair_matches = pairs["match"].to_numpy()

        for chunk in steps(
            len(self.query_ids), _SCORES_PER_CHUNK // max(1, self._width)
        ):
            pair_slice = slice(*np.searchsorted(pair_rows, [chunk.start, chunk.stop]))
            scores = paired_dot_products(
                vectors[pair_slice],
                to_dense(self._queries[chunk]),
                pair_rows[pair_slice] - chunk.start,
            )
            yield self.query_ids[pair_rows[pair_slice]], pair_matches[
                pair_slice
            ], scores

    def standings(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the explicit pairs' query ids, match ids, scores and counts of higher-ranked candidates in the tile."""
        pair_queries, pair_matches, pair_scores = (
            self._pairs[name].to_numpy() for name in ("query", "match", "score")
        )
        pair_rows = np.searchsorted(self.query_ids, pair_queries)

        for chunk, queries in self._query_steps():
            scores = _dot_products(queries, self._candidates)
            pair_slice = slice(*np.searchsorted(pair_rows, [chunk.start, chunk.stop]))
            rows, matches, match_scores = (
                pair_rows[pair_slice] - chunk.start,
                pair_matches[pair_slice],
                pair_scores[pair_slice],
            )
            rounded, thresholds = np.rint(scores * SCORE_SCALE), np.rint(
                match_scores * SCORE_SCALE
            )
            smaller_end, larger_start = (
                np.searchsorted(self._match_ids, matches, side)
                for side in ("left", "right")
            )
            num_ranked_higher = [
                np.count_nonzero(rounded[row, :end] >= threshold)
                + np.count_nonzero(rounded[row, start:] > threshold)
                for row, threshold, end, start in zip(
                    rows, thresholds, smaller_end, larger_start
                )
            ]
            yield self.query_ids[chunk][rows], matches, match_scores, np.array(
                num_ranked_higher, np.int64
            )

    def _vectors(self, table: pa.Table) -> tuple[pa.Table, Rows]:
        ids = table.select(["query", "match"])
        rows = vectors_to_matrix(table["vector"], self._width)
        if not self._cosine:
            return ids, rows
        nonzero = np.flatnonzero(squared_norms(rows))
        return ids.take(nonzero), normalise_rows(
            rows if len(nonzero) == len(ids) else rows[nonzero]
        )

    def _query_steps(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice and dense vectors of each chunk of queries, or nothing if there are no candidates."""
        if len(self._match_ids):
            chunk_size = max(
                _MIN_QUERIES_PER_CHUNK, _SCORES_PER_CHUNK // max(self._candidates.shape)
            )
            for chunk in steps(len(self.query_ids), chunk_size):
                yield chunk, to_dense(self._queries[chunk])


def select_top_k_candidates(
    scores: np.ndarray,
    k: int,
    threshold: float | np.ndarray = -np.inf,
    max_error: float = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices for a superset of each row's top ``k`` scores above ``threshold``, ties included.

    There are no false negatives as long as every score is within ``max_error`` of its true value.
    """
    cutoffs = (
        np.maximum(
            _kth_score_lower_bound(k, scores) - max_error - 2 / SCORE_SCALE, threshold
        )
        - max_error
    )
    return np.divmod(
        np.flatnonzero(scores > cutoffs.astype(scores.dtype)[:, None]), scores.shape[1]
    )


def paired_dot_products(
    vectors: Rows, queries: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``vectors[i]`` and ``queries[query_indices[i]]`` for each ``i``."""
    if isinstance(vectors, np.ndarray):
        return (vectors * queries[query_indices]).sum(axis=1)
    row_indices = vectors.cell_rows()
    return np.bincount(
        row_indices,
        vectors.weights * queries[query_indices[row_indices], vectors.slots],
        len(query_indices),
    ).astype(np.float64)


def _dot_products(queries: np.ndarray, candidates: Rows) -> np.ndarray:
    if isinstance(candidates, np.ndarray):
        return queries @ candidates.T
    by_candidate = candidates @ queries.T
    scores = np.empty(by_candidate.shape[::-1], by_candidate.dtype)
    # Transposing is several times faster in chunks that fit in the CPU cache.
    for chunk in steps(len(by_candidate), 512):
        scores[:, chunk] = by_candidate[chunk].T
    return scores


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _kth_score_lower_bound(k: int, scores: np.ndarray) -> np.ndarray:
    """Return a cheap, close lower bound on each row's ``k``-th best score: the ``k``-th largest group maximum."""
    num_columns = scores.shape[1]
    num_groups = min(num_columns, 5 * k)
    maxima = (
        scores[:, : num_columns - num_columns % num_groups]
        .reshape(len(scores), -1, num_groups)
        .max(axis=1)
    )
    kth_index = max(0, num_groups - k)
    return np.partition(maxima, kth_index, axis=1)[:, kth_index].astype(np.float64)
