"""Approximate dot-product indexes that partition a task's candidates into cells, so each query scores a subset."""

import math

import numpy as np
import pyarrow as pa

from ridgeloom.functions.arrays import slabs, sum_by_label, top_k_indices, unit_rows
from ridgeloom.operators.top_matches import CandidateIndex, SearchSettings


def _first_places(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return each row's top-scoring column indices, padded with -1. Ties go to the lower index."""
    order = np.lexsort((columns, -scores, rows))
    rows, columns = rows[order], columns[order]
    ranks = np.arange(len(rows)) - rows.searchsorted(rows)
    top_k = np.full(shape, -1)
    top_k[rows[ranks < shape[1]], ranks[ranks < shape[1]]] = columns[ranks < shape[1]]
    return top_k


def _leaves(vectors: np.ndarray, members: np.ndarray, size: int) -> list[np.ndarray]:
    """Recursively split `members` on the highest-variance axis into leaves of `size`. At most one needs -1 padding."""
    if len(members) <= size:
        return (
            [np.pad(members, (0, size - len(members)), constant_values=-1)]
            if len(members)
            else []
        )
    order = vectors[members, vectors[members].var(axis=0).argmax()].argsort(
        kind="stable"
    )
    lower, upper = np.split(
        members[order], [math.ceil(len(members) / size) // 2 * size]
    )
    return _leaves(vectors, lower, size) + _leaves(vectors, upper, size)


class TreeIndex(CandidateIndex):
    """A k-d tree on the principal axes for low-dimensional vectors, with each leaf summarized by mean and variance.

    A query first probes the leaves with the highest estimated scores, then any leaf where a member REACH standard
    deviations above the mean would still make the top k. The candidate set therefore adapts to each query, even an
    atypical one. The most extreme outliers are always searched, since a leaf's variance would not reflect them.
    """

    MIN_LEAF = 16
    FIRST_VISITS = 4
    REACH = 3.0
    OUTER_SHARE = 1 / 32

    def __init__(self, candidates: pa.Table, search: SearchSettings):
        super().__init__(candidates, search)
        leaf_size = max(self.MIN_LEAF, search.k, math.isqrt(len(self.vectors)) // 2)
        centered = self.vectors - self.vectors.mean(axis=0)
        eigenvalues, self.axes = np.linalg.eigh(centered.T @ centered)
        rotated = centered @ self.axes
        outliers_first = np.argsort(
            -(rotated**2) @ (1 / eigenvalues.clip(1e-12)), kind="stable"
        )
        self.outer_leaves = int(self.OUTER_SHARE * len(rotated)) // leaf_size
        groups = np.split(outliers_first, [self.outer_leaves * leaf_size])
        self.members = np.array(
            [leaf for group in groups for leaf in _leaves(rotated, group, leaf_size)]
        )
        self.leaves = self.vectors[
            np.where(self.members >= 0, self.members, self.members[:, :1])
        ]
        self.means, self.variances = (
            self.leaves.mean(axis=1).T,
            (self.leaves @ self.axes).var(axis=1).T,
        )

    def _leaf_scores(self, vectors: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        scores = np.empty((len(leaves), self.members.shape[1]))
        for chunk in slabs(len(leaves), self.leaves[0].size):
            scores[chunk] = np.einsum(
                "ijk,ik->ij", self.leaves[leaves[chunk]], vectors[chunk]
            )
        return np.where(self.members[leaves] >= 0, scores, -np.inf)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a lower bound on each query's k-th best score, and a mask of the leaves to probe."""
        estimates = vectors @ self.means + self.REACH * np.sqrt(
            (vectors @ self.axes) ** 2 @ self.variances
        )
        top_leaves = top_k_indices(estimates, min(self.FIRST_VISITS, len(self.leaves)))
        initial_scores = np.hstack(
            [self._leaf_scores(vectors, leaves) for leaves in top_leaves.T]
        )
        thresholds = np.partition(initial_scores, -self.search.k, axis=1)[
            :, -self.search.k
        ]
        np.put_along_axis(estimates, top_leaves, np.inf, axis=1)
        estimates[:, : self.outer_leaves] = np.inf
        return thresholds, estimates >= thresholds[:, None]

    def _winners(self, queries: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        if self.search.metric != "dot" or self._barred(queries):
            raise ValueError(
                "A tree index searches by dot product, without barred pairs"
            )
        top_k = np.empty((len(vectors), self.search.k), np.int64)
        for chunk in slabs(len(vectors), len(self.leaves)):
            thresholds, probe_mask = self.visits(vectors[chunk])
            rows, leaves = np.nonzero(probe_mask)
            scores = self._leaf_scores(vectors[chunk][rows], leaves)
            probes, slots = np.nonzero(
                (scores >= thresholds[rows, None]) & (scores > -np.inf)
            )
            columns = self.members[leaves[probes], slots]
            top_k[chunk] = _first_places(
                rows[probes], columns, scores[probes, slots], top_k[chunk].shape
            )
        return top_k


class InvertedIndex(CandidateIndex):
    """An inverted file (IVF) index for high-dimensional unit vectors. Queries probe the nearest small k-means cells.

    The number of cells to probe is calibrated to reach RECALL against exact search, using a sample of the
    candidates as queries.
    """

    RECALL = 0.97
    CELL_SIZE = 512
    ITERATIONS = 3
    PROBES = 256

    def __init__(self, candidates: pa.Table, search: SearchSettings):
        super().__init__(candidates, search)
        points = np.ascontiguousarray(self.columns.T)
        self.centers = points[:: self.CELL_SIZE]
        for _ in range(self.ITERATIONS):
            self.homes = (points @ self.centers.T).argmax(axis=1)
            self.centers = unit_rows(
                sum_by_label(self.homes, points, len(self.centers))
            ).astype(points.dtype)

        sample = np.arange(0, len(points), math.ceil(len(points) / self.PROBES))
        exact_top_k = super()._winners(
            pa.record_batch({"query_id": self.ids.take(sample)}), points[sample]
        )
        cell_ranks = (-points[sample] @ self.centers.T).argsort(axis=1).argsort(axis=1)
        match_cell_ranks = np.take_along_axis(
            cell_ranks, self.homes[exact_top_k], axis=1
        ) * (exact_top_k >= 0)
        self.visit_count = 1 + int(
            np.quantile(match_cell_ranks, self.RECALL, method="higher")
        )

    def _winners(self, queries: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        if self.search.metric != "dot" or "excluded" in queries.schema.names:
            raise ValueError(
                "An inverted index searches by dot product, without lists of barred candidates"
            )
        vectors, k, self_matches = (
            vectors.astype(self.columns.dtype),
            self.search.k,
            np.full(len(vectors), -1),
        )
        for rows, columns in self._barred(queries):
            self_matches[rows] = columns
        probed_cells = top_k_indices(vectors @ self.centers.T, self.visit_count).ravel()
        scores = np.full((len(probed_cells), k), -np.inf, vectors.dtype)
        matches = np.zeros((len(probed_cells), k), np.int32)
        for cell in np.unique(self.homes):
            members, probes = np.flatnonzero(self.homes == cell), np.flatnonzero(
                probed_cells == cell
            )
            columns = self.columns[:, members]
            for batch in (
                probes[chunk] for chunk in slabs(len(probes), *columns.T.shape)
            ):
                cell_scores = vectors[batch // self.visit_count] @ columns
                excluded = self_matches[batch // self.visit_count]
                rows_to_mask = np.flatnonzero(
                    (excluded >= 0) & (self.homes[excluded] == cell)
                )
                cell_scores[
                    rows_to_mask, members.searchsorted(excluded[rows_to_mask])
                ] = -np.inf
                top_k = top_k_indices(cell_scores.copy(), k)
                scores[batch] = np.where(
                    top_k < 0, -np.inf, np.take_along_axis(cell_scores, top_k, axis=1)
                )
                matches[batch] = members[top_k]
        top_k = top_k_indices(scores.reshape(len(vectors), -1), k)
        return np.where(
            top_k < 0,
            -1,
            np.take_along_axis(matches.reshape(len(vectors), -1), top_k, axis=1),
        )
