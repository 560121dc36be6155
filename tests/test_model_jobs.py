"""Test the ML and vector search jobs against NumPy reference implementations on the full vector matrix."""

from collections import Counter

import numpy as np
import pytest

from gridloom.kernels.arrays import normalise_rows
from gridloom.learning import search
from gridloom.plans import models
from tests.support.compare import assert_rows, collect_rows
from tests.support.dataset import cosine, group_by_key
from tests.support.geodesy import grid_ref


def keys_and_matrix(data):
    """Return the (bng_ref, year) keys in ascending order and a matrix of the corresponding vectors."""
    by_key = {
        (grid_ref(x, y), year): vector for (year, x, y), vector in data.vectors.items()
    }
    return sorted(by_key), np.array([by_key[key] for key in sorted(by_key)])


def principal_axes(matrix):
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    oriented_axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    return singular_values**2 / (len(matrix) - 1), oriented_axes


def nearest_mean_classifier(data, points):
    vectors_by_label = group_by_key(
        (point.label, data.vectors[point.cell]) for point in points if point.label
    )
    centroids = {
        label: np.mean(vectors_by_label[label], axis=0)
        for label in sorted(vectors_by_label)
    }
    return lambda cell: max(
        centroids, key=lambda label: cosine(centroids[label], data.vectors[cell])
    )


def test_principal_components(spark, data, tmp_path):
    _, matrix = keys_and_matrix(data)
    variances, axes = principal_axes(matrix)
    expected = [
        (i + 1, variances[i], variances[i] / variances.sum(), axes[i]) for i in range(8)
    ]
    assert_rows(models.pca_components(spark, data.folder, f"{tmp_path}/pca"), expected)
    assert spark.read.parquet(f"{tmp_path}/pca").first().band_means == pytest.approx(
        matrix.mean(axis=0)
    )


def test_rgb_channels_increase_monotonically_with_pca_scores(spark, data):
    keys, matrix = keys_and_matrix(data)
    rows = sorted(collect_rows(models.pca_rgb_composite(spark, data.folder)))
    scores = np.array([row[2:5] for row in rows])
    colours = np.array([row[5:] for row in rows])
    assert [row[:2] for row in rows] == keys
    assert (
        np.abs(
            scores - (matrix - matrix.mean(axis=0)) @ principal_axes(matrix)[1][:3].T
        ).max()
        < 1e-9
    )
    sorted_rgb = np.take_along_axis(colours, scores.argsort(axis=0), axis=0)
    assert (
        (sorted_rgb[0] == 0).all()
        and (sorted_rgb[-1] == 255).all()
        and (np.diff(sorted_rgb, axis=0) >= 0).all()
    )


def test_outliers_have_the_greatest_mahalanobis_distance(spark, data):
    keys, matrix = keys_and_matrix(data)
    precision = np.linalg.inv(np.cov(matrix.T) + 1e-6 * np.eye(64))
    scores = [
        deviation @ precision @ deviation for deviation in matrix - matrix.mean(axis=0)
    ]
    by_year = group_by_key(
        (year, (-score, ref)) for (ref, year), score in zip(keys, scores)
    )
    expected = [
        (year, rank, ref, -neg_score)
        for year, candidates in by_year.items()
        for rank, (neg_score, ref) in enumerate(sorted(candidates)[:100], start=1)
    ]
    assert_rows(models.cell_outliers(spark, data.folder), expected, tolerance=1e-6)


def squared_distances(matrix, centroids):
    return np.array(
        [np.square(matrix - centroid).sum(axis=1) for centroid in centroids]
    ).T


def k_means_error(matrix, seed):
    centroids = np.random.default_rng(seed).choice(matrix, 8, replace=False)
    for _ in range(15):
        assignments = squared_distances(matrix, centroids).argmin(axis=1)
        centroids = [
            matrix[assignments == cluster].mean(axis=0) for cluster in set(assignments)
        ]
    return squared_distances(matrix, centroids).min(axis=1).sum()


def test_k_means_converges_with_low_squared_error(spark, data, tmp_path):
    keys, matrix = keys_and_matrix(data)
    rows = sorted(
        collect_rows(models.land_clusters(spark, data.folder, f"{tmp_path}/clusters"))
    )
    cluster_ids = np.array([row[2] for row in rows])
    errors = np.array([row[3] for row in rows])
    assert [row[:2] for row in rows] == keys and set(cluster_ids) == set(range(8))
    centroids = [matrix[cluster_ids == cluster].mean(axis=0) for cluster in range(8)]
    sq_distances = squared_distances(matrix, centroids)
    assert np.abs(errors - sq_distances[np.arange(len(rows)), cluster_ids]).max() < 1e-9
    assert np.mean(sq_distances.argmin(axis=1) == cluster_ids) >= 0.97
    assert errors.sum() <= 1.3 * min(k_means_error(matrix, seed) for seed in range(10))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/clusters").select("cluster_id", "mean_vector"),
        enumerate(centroids),
    )


def test_land_cover_is_accurate_on_holdout_set(spark, data, tmp_path):
    def is_holdout(cell):
        return (cell[1] // 100 + cell[2] // 100) % 5 == 0

    predictions_df = models.land_cover_map(spark, data.folder, str(tmp_path))
    expected = [
        (grid_ref(*cell[1:]), cell[0], is_holdout(cell), True) for cell in data.vectors
    ]
    assert_rows(
        predictions_df.selectExpr(
            "bng_ref", "year", "held_out", "confidence BETWEEN 0 AND 1"
        ),
        expected,
    )

    labels = {(row.bng_ref, row.year): row.label for row in predictions_df.collect()}
    test_points = [
        point for point in data.matched_points if point.label and is_holdout(point.cell)
    ]
    label_pairs = [
        (point.label, labels[grid_ref(*point.cell[1:]), point.cell[0]])
        for point in test_points
    ]
    baseline = nearest_mean_classifier(
        data, [point for point in data.matched_points if not is_holdout(point.cell)]
    )
    baseline_accuracy = np.mean(
        [baseline(point.cell) == point.label for point in test_points]
    )
    assert (
        np.mean([observed == predicted for observed, predicted in label_pairs])
        >= baseline_accuracy - 0.05
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/confusion"),
        [(*pair, n) for pair, n in Counter(label_pairs).items()],
    )


def test_land_cover_transitions_are_counted_by_year_and_class_pair(spark, data):
    classify = nearest_mean_classifier(data, data.matched_points)
    labels = {cell: classify(cell) for cell in data.vectors}
    transitions = [
        (year, labels.get((year - 1, x, y)), label)
        for (year, x, y), label in labels.items()
    ]
    source_totals = Counter(transition[:2] for transition in transitions)
    expected = [
        (*key, n, n / 100, n / source_totals[key[:2]])
        for key, n in Counter(transitions).items()
        if key[1]
    ]
    assert_rows(models.land_cover_transitions(spark, data.folder), expected)


def test_canopy_model_matches_ridge_regression(spark, data, tmp_path):
    examples = [
        point
        for point in data.matched_points
        if np.isfinite(np.float64(point.canopy_height))
    ]
    design_matrix = np.array([[1, *data.vectors[point.cell]] for point in examples])
    heights = [point.canopy_height for point in examples]
    weights = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(65)[1:]]), [*heights, *np.zeros(64)]
    )[0]
    measured = {
        cell: np.mean(group)
        for cell, group in group_by_key(
            zip((p.cell for p in examples), heights)
        ).items()
    }
    expected = [
        (
            grid_ref(*cell[1:]),
            cell[0],
            weights[0] + weights[1:] @ vector,
            measured.get(cell),
        )
        for cell, vector in data.vectors.items()
    ]
    assert_rows(
        models.canopy_height_map(spark, data.folder, f"{tmp_path}/model"),
        expected,
        tolerance=1e-7,
    )
    training_rmse = np.sqrt(np.mean((design_matrix @ weights - heights) ** 2))
    assert spark.read.parquet(
        f"{tmp_path}/model"
    ).first().training_rmse == pytest.approx(training_rmse)


def test_approximate_search_has_high_recall(spark, data, tmp_path):
    vectors = dict(zip(*keys_and_matrix(data)))
    probes = {probe.probe_id: probe.embedding for probe in data.rows("probe_vectors")}
    thresholds = {
        row[0]: row[-1]
        for row in sorted(collect_rows(models.similar_cells_exact(spark, data.folder)))
    }
    approx_df = models.similar_cells_approx(spark, data.folder, str(tmp_path))
    results = group_by_key((row[0], row[1:]) for row in sorted(collect_rows(approx_df)))
    assert results.keys() == thresholds.keys()
    hits = []
    for probe_id, matches in results.items():
        assert [match[0] for match in matches] == list(range(1, 21)) and len(
            {match[1:3] for match in matches}
        ) == 20
        assert matches == sorted(matches, key=lambda match: (-match[3], *match[1:3]))
        for _, ref, year, similarity in matches:
            assert similarity == pytest.approx(
                cosine(np.array(probes[probe_id]), vectors[ref, year]), abs=1e-9
            )
            hits.append(similarity >= thresholds[probe_id] - 1e-6)
    assert np.mean(hits) >= 0.95

    ivf, _ = search.SearchIndex(spark, str(tmp_path)).lists()
    members = group_by_key(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/members").selectExpr(
                "list_id", "struct(bng_ref, year)"
            )
        )
    )
    assert ivf.sizes.sum() == len(vectors)
    for list_id, keys in members.items():
        normed = normalise_rows(
            np.array([vectors[tuple(key.values())] for key in keys])
        )
        assert len(normed) == ivf.sizes[list_id] and normed.mean(
            axis=0
        ) == pytest.approx(ivf.centres[list_id], abs=1e-6)
    _, visited = ivf.visits(
        normalise_rows(np.array([probes[probe_id] for probe_id in results])),
        20,
        search.DEFAULT_SEARCH_EFFORT,
    )
    assert ivf.sizes[visited].sum() < 0.5 * len(results) * len(vectors)
