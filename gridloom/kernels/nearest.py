"""Cosine nearest-neighbour search within a block of vectors, and inverted file (IVF) list assignment and probing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridloom.constants import BAND_COUNT
from gridloom.kernels import arrays, clustering

_MAX_SCORES_PER_BATCH = 2**21
_MIN_PROBED_LISTS = 4


def top_k_matches(
    queries: np.ndarray, items: np.ndarray, k: int, dot_table=arrays.dot_table
):
    """Return the query indices, item indices and cosine similarities of the top ``k`` matches between unit vectors.

    Of the items tied at the cutoff only the first ``k`` are kept, so a query gets fewer than ``2 * k`` matches.
    """
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = _MAX_SCORES_PER_BATCH // max(len(items), 1) + 1
    for start in range(0, len(queries) if len(items) else 0, batch_size):
        scores = dot_table(queries[start : start + batch_size], items)
        cutoff_idx = max(len(items) - k, 0)
        threshold = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx]
        query_idx, item_idx = np.nonzero(scores >= threshold[:, None])
        ties = np.flatnonzero(scores[query_idx, item_idx] == threshold[query_idx])
        excess_ties = ties[
            np.arange(len(ties)) - np.searchsorted(query_idx[ties], query_idx[ties])
            >= k
        ]
        query_idx = np.delete(query_idx, excess_ties)
        item_idx = np.delete(item_idx, excess_ties)
        matches.append((start + query_idx, item_idx, scores[query_idx, item_idx]))
    return tuple(map(np.concatenate, zip(*matches)))


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors, or rows of raw bands, to unit length."""
    return arrays.normalise_rows(
        arrays.to_fixed_point(vectors) if vectors.dtype == np.int8 else vectors
    )


class CoarseQuantiser(NamedTuple):
    """Two-level IVF quantiser that assigns a unit vector to the nearest group, then to that group's nearest list.

    Single precision is twice as fast, and rounding errors only move a vector to an equally suitable list.
    """

    group_centres: np.ndarray
    centres: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(
        cls,
        group_centres: np.ndarray,
        centres: np.ndarray,
        groups: np.ndarray | None = None,
    ) -> CoarseQuantiser:
        """Build a quantiser with lists ordered by group (by default their nearest), dropping empty groups."""
        groups = (
            clustering.find_nearest_centroids(centres, group_centres)
            if groups is None
            else groups
        )
        used_groups, groups = np.unique(groups, return_inverse=True)
        order = np.argsort(groups, kind="stable")
        return cls(
            group_centres[used_groups].astype(np.float32),
            centres[order].astype(np.float32),
            groups[order],
        )

    def list_of(self, vectors: np.ndarray) -> np.ndarray:
        vectors_f32 = vectors.astype(np.float32)
        list_ids = np.empty(len(vectors), np.int32)
        groups = clustering.find_nearest_centroids(vectors_f32, self.group_centres)
        for group in np.unique(groups):
            (start, stop), mask = (
                np.searchsorted(self.groups, [group, group + 1]),
                groups == group,
            )
            list_ids[mask] = start + clustering.find_nearest_centroids(
                vectors_f32[mask], self.centres[start:stop]
            )
        return list_ids


class IvfListStats(NamedTuple):
    """Statistics for each IVF list of unit vectors: centroid, mean squared distance to the centroid, and size."""

    centres: np.ndarray
    spreads: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, means: np.ndarray, sizes: np.ndarray) -> IvfListStats:
        """Build the statistics from means and sizes. The total variance of unit vectors is ``1 - |mean|**2``.

        The few vectors in a small list may all vary along a query's direction, so its variance is inflated.
        """
        errors = sizes * np.maximum(1 - arrays.row_dot_products(means, means), 0)
        return cls(
            means,
            (errors + 2 * errors.sum() / max(sizes.sum(), 1)) / (sizes + 1),
            sizes,
        )

    def visits(
        self, queries: np.ndarray, k: int, max_z_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, list) index pairs selected by :meth:`worth_visiting`, ordered by query."""
        batch_size = _MAX_SCORES_PER_BATCH // len(self.sizes) + 1
        pairs = [
            np.argwhere(
                self.worth_visiting(queries[start : start + batch_size], k, max_z_score)
            )
            + (start, 0)
            for start in range(0, max(len(queries), 1), batch_size)
        ]
        return tuple(np.vstack(pairs).T)

    def worth_visiting(
        self, queries: np.ndarray, k: int, max_z_score: float
    ) -> np.ndarray:
        """Return a (queries, lists) mask of the lists that may contain one of a query's top ``k`` matches.

        The nearest lists, enough to cover ``2 * k`` vectors, are always probed and set the threshold. Any other
        list is probed if its mean cosine similarity is within ``max_z_score`` standard deviations of that
        threshold. The probe count is therefore adaptive: a query with no close matches probes many lists.
        """
        mean_scores = queries @ self.centres.T
        order = np.argsort(
            arrays.row_dot_products(self.centres, self.centres) / 2 - mean_scores,
            axis=1,
        )
        required = np.cumsum(self.sizes[order], axis=1) - self.sizes[order] < 2 * k
        threshold = np.where(
            required, np.take_along_axis(mean_scores, order, axis=1), np.inf
        ).min(axis=1, keepdims=True)
        std_devs = (
            np.sqrt(self.spreads / BAND_COUNT * np.maximum(1 - mean_scores**2, 0))
            + 1e-9
        )
        probe_mask = mean_scores + max_z_score * std_devs >= threshold
        np.put_along_axis(probe_mask, order[:, :_MIN_PROBED_LISTS], True, axis=1)
        return probe_mask
