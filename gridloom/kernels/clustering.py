"""Nearest-centroid assignment, and k-means over a small set of weighted points that summarise a table."""

from __future__ import annotations

import numpy as np

from gridloom.kernels import arrays

_MAX_SCORES_PER_BATCH = 2**19


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each vector to its own centroid, or to one shared centroid."""
    differences = vectors - centroids
    return arrays.row_dot_products(differences, differences)


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    bias = arrays.row_dot_products(centroids, centroids) / 2
    batches = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [(batch @ centroids.T - bias).argmax(axis=1) for batch in batches]
    ).astype(np.int32)


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run Lloyd's algorithm until convergence or ``max_iter`` iterations, dropping empty clusters."""
    for _ in range(max_iter):
        memberships = (
            np.eye(len(centroids))[find_nearest_centroids(points, centroids)].T
            * weights
        )
        memberships = memberships[memberships.any(axis=1)]
        centroids, previous_centroids = (
            memberships @ points / memberships.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return centroids


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centroids with greedy k-means++, picking each from a few candidates sampled by squared distance."""
    centroids = [points[rng.choice(len(points), p=weights / weights.sum())]]
    errors = weights * squared_distances(points, centroids[0])
    while len(centroids) < k and errors.any():
        candidates = points[rng.choice(len(points), 3, p=errors / errors.sum())]
        trial_errors = np.array(
            [
                np.minimum(errors, weights * squared_distances(points, c))
                for c in candidates
            ]
        )
        best = trial_errors.sum(axis=1).argmin()
        centroids.append(candidates[best])
        errors = trial_errors[best]
    return np.array(centroids)


def fit_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_init: int = 20,
    max_iter: int = 50,
):
    """Return the best of ``n_init`` weighted k-means runs: ``k`` centroids, unless there are fewer distinct points."""
    rng = np.random.default_rng(0)

    def compute_inertia(centroids: np.ndarray) -> float:
        return weights @ squared_distances(
            points, centroids[find_nearest_centroids(points, centroids)]
        )

    runs = (
        _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng), max_iter
        )
        for _ in range(n_init)
    )
    return min(runs, key=compute_inertia)
