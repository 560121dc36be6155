"""Partition vectors into inverted file (IVF) lists using two-level k-means over all rows.

The number of *groups* is about the number of lists per group, so assigning a vector takes two small centroid
searches even with many lists. The centroids are serialised with each task: with the list count set to the square
root of the row count, one year of the full grid needs 95,000 centroids, or 25 MB.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from gridloom.constants import BAND_COUNT
from gridloom.kernels import arrays
from gridloom.kernels.nearest import IvfListStats, CoarseQuantiser, to_unit_vectors
from gridloom.learning.tallies import aggregate_by_centroid

PASSES_PER_LEVEL = 2
_FIXED_POINT_SCALE = 2**24


def _compute_list_means(
    df: DataFrame, vector_col: str, quantiser: CoarseQuantiser
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the unit vectors that the quantiser assigns to each list."""

    def assign(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        normalised = to_unit_vectors(vectors)
        return quantiser.list_of(normalised), np.column_stack(
            [np.rint(normalised * _FIXED_POINT_SCALE), np.ones(len(normalised))]
        )

    totals = aggregate_by_centroid(
        df, vector_col, assign, (len(quantiser.groups), BAND_COUNT + 1)
    )
    return (
        totals[:, :-1] / np.maximum(totals[:, -1:], 1) / _FIXED_POINT_SCALE,
        totals[:, -1],
    )


def _refine_quantiser(
    df: DataFrame, vector_col: str, quantiser: CoarseQuantiser
) -> CoarseQuantiser:
    """Refine the list centroids with Lloyd iterations, dropping empty lists."""
    for _ in range(PASSES_PER_LEVEL):
        means, sizes = _compute_list_means(df, vector_col, quantiser)
        quantiser = CoarseQuantiser.of(
            quantiser.group_centres, means[sizes > 0], quantiser.groups[sizes > 0]
        )
    return quantiser


def train_ivf_lists(
    df: DataFrame, row_count: int, key_cols: list[str], vector_col: str, list_count: int
) -> tuple[CoarseQuantiser, IvfListStats]:
    """Train about ``list_count`` IVF lists on a materialised DataFrame and return the quantiser and list statistics.

    Initial centroids are rows sampled by a hash of their key. They are then refined over all rows, and a final
    pass computes each list's mean, variance and size.
    """
    sample = df.selectExpr(
        vector_col, f"xxhash64({', '.join(key_cols)}) / {2.0**64}D + 0.5D AS lot"
    )
    sample = (
        sample.where(f"lot <= {list_count / max(row_count, 1)}D")
        .toArrow()
        .sort_by("lot")
    )
    origin = np.zeros((1, BAND_COUNT))
    seeds = (
        to_unit_vectors(arrays.matrix(sample[vector_col])) if len(sample) else origin
    )

    quantiser = CoarseQuantiser.of(origin, seeds[: math.isqrt(len(seeds))])
    if row_count:
        group_centres = _refine_quantiser(df, vector_col, quantiser).centres
        quantiser = _refine_quantiser(
            df,
            vector_col,
            CoarseQuantiser.of(group_centres, np.vstack([seeds, group_centres])),
        )
    return quantiser, IvfListStats.of(*_compute_list_means(df, vector_col, quantiser))
