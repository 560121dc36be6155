"""K-means over all vectors. Sums are exact, so the clusters do not depend on partitioning or row order."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, FIXED_POINT_SCALE
from gridloom.kernels import arrays, clustering
from gridloom.learning.tallies import aggregate_by_centroid
from gridloom.operators.cells import CELL_KEY

SEEDING_PASSES = 3
CANDIDATES_PER_CLUSTER = 8
# Fitting has converged when at most this fraction of rows would be reassigned to another cluster.
CONVERGENCE_FRACTION = 0.01

_CENTROID_ROUNDING_SCALE = 2**16


class Clusters(NamedTuple):
    """The ``centres`` used for assignment, and the resulting ``means`` and ``sizes``. Vectors are fixed-point."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster, with its row count, centroid and mean vector."""
        columns = {
            "cluster_id": np.arange(len(self.sizes), dtype=np.int32),
            "row_count": self.sizes,
            "centre": arrays.to_list_column(self.centres / FIXED_POINT_SCALE),
            "mean_vector": arrays.to_list_column(self.means / FIXED_POINT_SCALE),
        }
        return spark.createDataFrame(pa.table(columns))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster_id`` and its squared distance to that cluster's mean."""
        centroids, means = self.centres, self.means

        @F.arrow_udf("cluster_id int, squared_error double")
        def find_nearest_cluster(bands: pa.Array) -> pa.Array:
            vectors = arrays.to_fixed_point(arrays.matrix(bands))
            labels = _assign_centroids(vectors, centroids)
            errors = (
                clustering.squared_distances(vectors, means[labels])
                / FIXED_POINT_SCALE**2
            )
            return arrays.to_struct_column(cluster_id=labels, squared_error=errors)

        return df.withColumn("nearest", find_nearest_cluster("bands")).selectExpr(
            "* EXCEPT (nearest)", "nearest.*"
        )


def _assign_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Find nearest centroids, rounded to binary fractions so products are exact and equal vectors share a cluster."""
    return clustering.find_nearest_centroids(
        vectors,
        np.round(centroids * _CENTROID_ROUNDING_SCALE) / _CENTROID_ROUNDING_SCALE,
    )


def _run_lloyd_step(
    df: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[Clusters, int]:
    """Run one Lloyd iteration and return the non-empty clusters and the number of reassigned rows."""

    def assign(bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = arrays.to_fixed_point(bands)
        labels = _assign_centroids(vectors, centroids)
        return labels, np.column_stack(
            [
                vectors,
                labels != _assign_centroids(vectors, previous_centroids),
                np.ones(len(vectors)),
            ]
        )

    totals = aggregate_by_centroid(
        df, "bands", assign, (len(centroids), BAND_COUNT + 2)
    )
    sums = totals[:, :BAND_COUNT]
    reassigned = totals[:, -2]
    sizes = totals[:, -1]
    nonempty = sizes > 0
    return Clusters(
        centroids[nonempty], sums[nonempty] / sizes[nonempty, None], sizes[nonempty]
    ), int(reassigned.sum())


def _with_squared_errors(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    return Clusters(centroids, centroids, np.zeros(len(centroids))).assign(df)


def _find_farthest_row(df: DataFrame, centroids: np.ndarray) -> Row:
    return (
        _with_squared_errors(df, centroids)
        .selectExpr("max(struct(squared_error, bands))")
        .first()[0]
    )


def _sample_candidate_centroids(df: DataFrame, samples_per_pass: int) -> np.ndarray:
    """Sample well-separated candidate centroids, as in k-means|| (Bahmani et al., 2012).

    Each pass samples from all rows, weighted by squared distance to the nearest existing candidate. A row's sort
    key is an exponential variate, derived from a hash of its key, divided by that weight. The smallest are kept.
    """
    candidates = np.empty((0, BAND_COUNT))
    for pass_idx in range(SEEDING_PASSES):
        weighted_df = (
            _with_squared_errors(df, candidates)
            if pass_idx
            else df.withColumn("squared_error", F.lit(1.0))
        )
        variate = (
            f"-ln(xxhash64({pass_idx}, {', '.join(CELL_KEY)}) / {2.0**64}D + 0.5D)"
        )
        ranked_df = weighted_df.orderBy(
            F.expr(f"try_divide({variate}, squared_error)").asc_nulls_last(), *CELL_KEY
        )
        samples = np.array(
            [row.bands for row in ranked_df.select("bands").take(samples_per_pass)]
        )
        candidates = np.unique(
            np.vstack([candidates, arrays.to_fixed_point(samples)]), axis=0
        )
    return candidates


def fit_clusters(df: DataFrame, row_count: int, cluster_count: int = 8) -> Clusters:
    """Fit k-means clusters to a materialised DataFrame.

    Rows are aggregated by nearest sampled candidate, and weighted k-means on those means gives the initial
    centroids. Lloyd iterations then run over all rows, at least once, until convergence. If fewer than
    ``cluster_count`` clusters remain, the row farthest from its nearest centroid seeds a new one.
    """
    if not row_count:
        return Clusters(
            np.empty((0, BAND_COUNT)), np.empty((0, BAND_COUNT)), np.empty(0, np.int64)
        )

    def build_clusters(centroids: np.ndarray) -> Clusters:
        return _run_lloyd_step(df, centroids, centroids)[0]

    summary = build_clusters(
        _sample_candidate_centroids(df, CANDIDATES_PER_CLUSTER * cluster_count)
    )
    clusters = build_clusters(
        build_clusters(
            clustering.fit_kmeans(summary.means, summary.sizes, cluster_count)
        ).means
    )
    while True:
        if (
            len(clusters.sizes) < cluster_count
            and (farthest := _find_farthest_row(df, clusters.means)).squared_error > 0
        ):
            clusters = build_clusters(
                np.vstack(
                    [clusters.means, arrays.to_fixed_point(np.array(farthest.bands))]
                )
            )
            continue
        next_clusters, reassigned_count = _run_lloyd_step(
            df, clusters.means, clusters.centres
        )
        if reassigned_count <= CONVERGENCE_FRACTION * row_count:
            return clusters
        clusters = next_clusters
