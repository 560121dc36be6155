"""Vector means and covariances, and the analyses built on them: correlation, PCA and outlier detection."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, FIXED_POINT_SCALE
from gridloom.functions.vectors import linear_transform
from gridloom.kernels import arrays
from gridloom.operators.groups import top_n_per_group
from gridloom.workspace import materialise_with_metrics

_UPPER_TRIANGLE = np.triu_indices(BAND_COUNT + 1)
# Colours saturate this many standard deviations from the mean, so that outliers do not reduce map contrast.
STRETCH_DEVIATIONS = 2.5
OUTLIER_RIDGE = 1e-6


class Moments(NamedTuple):
    """Vector count, mean and scatter matrix (the sum of outer products of deviations from the mean)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count - 1, 1)

    def principal_axes(self, n_components: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leading variances and unit axes, each axis signed so its largest-magnitude element is positive."""
        variances, axes = np.linalg.eigh(self.covariance)
        leading_axes = axes.T[::-1][:n_components]
        signs = np.sign(
            leading_axes[np.arange(n_components), np.abs(leading_axes).argmax(axis=1)]
        )
        return (
            np.maximum(variances[::-1][:n_components], 0),
            leading_axes * signs[:, None],
        )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(_UPPER_TRIANGLE[0]), np.int64)
    for batch in batches:
        augmented = np.column_stack(
            [
                np.ones(batch.num_rows),
                arrays.to_fixed_point(arrays.matrix(batch["bands"])),
            ]
        )
        weighted = (
            augmented * batch[1].to_numpy()[:, None]
            if batch.num_columns > 1
            else augmented
        )
        totals += (weighted.T @ augmented)[_UPPER_TRIANGLE].astype(np.int64)
    yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})


def compute_moments(df: DataFrame, weight_col: str | None = None) -> Moments:
    """Compute the moments of the vectors in ``bands``, with optional frequency weights from ``weight_col``.

    Tasks sum products of fixed-point integers, and mean centring is applied only to the 2,145 exact totals.
    This avoids catastrophic cancellation and gives a constant band a variance of exactly 0.
    """
    partial_sums = df.select("bands", *filter(None, [weight_col])).mapInArrow(
        _sum_products, "place long, total long"
    )
    totals = dict(
        partial_sums.groupBy("place")
        .agg(F.expr("string(sum(cast(total AS decimal(28))))"))
        .collect()
    )
    products = np.zeros((BAND_COUNT + 1, BAND_COUNT + 1), object)
    values = [int(totals.get(i, 0)) for i in range(len(_UPPER_TRIANGLE[0]))]
    products[_UPPER_TRIANGLE] = products.T[_UPPER_TRIANGLE] = np.array(values, object)
    count, sums = products[0, 0], products[0, 1:]
    scatter = (count * products[1:, 1:] - np.outer(sums, sums)).astype(float) / max(
        count, 1
    )
    return Moments(
        count,
        sums.astype(float) / max(count, 1) / FIXED_POINT_SCALE,
        scatter / FIXED_POINT_SCALE**2,
    )


def _build_result_table(
    spark: SparkSession, moments: Moments, columns: dict
) -> DataFrame:
    """Build a small result DataFrame, which is empty if there were fewer than two vectors."""
    return spark.createDataFrame(pa.table(columns)).where(F.lit(moments.count >= 2))


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    return pa.array(
        numerators / np.where(denominators > 0, denominators, 1), mask=denominators <= 0
    )


def correlation_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return each band pair's sample covariance and Pearson correlation (null if either band is constant)."""
    band_a, band_b = np.array(np.triu_indices(BAND_COUNT), np.int32)
    covariance = moments.covariance[band_a, band_b]
    variance = np.diag(moments.covariance)
    columns = {
        "band_a": band_a,
        "band_b": band_b,
        "row_count": np.full(len(band_a), moments.count),
        "covariance": covariance,
        "correlation": _safe_divide(
            covariance, np.sqrt(variance[band_a] * variance[band_b])
        ),
    }
    return _build_result_table(spark, moments, columns)


def component_table(
    spark: SparkSession, moments: Moments, n_components: int = 8
) -> DataFrame:
    """Return the leading principal components, each with the band_means used to centre vectors before projection."""
    variances, axes = moments.principal_axes(n_components)
    columns = {
        "component": np.arange(1, n_components + 1, dtype=np.int32),
        "variance": variances,
        "explained_share": _safe_divide(
            variances, np.full(n_components, np.trace(moments.covariance))
        ),
        "loadings": arrays.to_list_column(axes),
        "band_means": arrays.to_list_column(np.tile(moments.mean, (n_components, 1))),
    }
    return _build_result_table(spark, moments, columns)


def compute_false_colours(complete_df: DataFrame, moments: Moments) -> DataFrame:
    """Return each row's scores on the first three principal components, and their RGB values from 0 to 255."""
    _, axes = moments.principal_axes(3)
    channels = {"pc1": "red", "pc2": "green", "pc3": "blue"}
    projected_df = complete_df.withColumn(
        "scores", linear_transform("bands", axes, -axes @ moments.mean)
    )
    range_exprs = {
        score_col: f"""array(greatest(min({score_col}), avg({score_col}) - {STRETCH_DEVIATIONS} * stddev_pop({score_col})),
            least(max({score_col}), avg({score_col}) + {STRETCH_DEVIATIONS} * stddev_pop({score_col})))"""
        for score_col in channels
    }
    scores, metrics = materialise_with_metrics(
        projected_df.selectExpr(
            "bng_ref",
            "year",
            "scores[0] AS pc1",
            "scores[1] AS pc2",
            "scores[2] AS pc3",
        ),
        **range_exprs,
    )

    def build_stretch_expr(score_col: str) -> str:
        low, high = metrics[score_col]
        return (
            "128"
            if low == high
            else f"int(rint(255 * least(greatest(({score_col} - {low}D) / {high - low}D, 0), 1)))"
        )

    return scores.selectExpr(
        "*",
        *(
            f"{build_stretch_expr(score_col)} AS {colour}"
            for score_col, colour in channels.items()
        ),
    )


def find_outliers(
    complete_df: DataFrame, moments: Moments, outliers_per_year: int = 100
) -> DataFrame:
    """Return each year's rows with the greatest squared Mahalanobis distance from the mean."""
    whitening = np.linalg.inv(
        np.linalg.cholesky(moments.covariance + OUTLIER_RIDGE * np.eye(BAND_COUNT))
    )
    mean = moments.mean

    @F.arrow_udf("double")
    def compute_outlier_score(bands: pa.Array) -> pa.Array:
        whitened = arrays.dot_table(
            arrays.dequantise(arrays.matrix(bands)) - mean, whitening
        )
        return pa.array(arrays.row_dot_products(whitened, whitened))

    scored_df = complete_df.where(F.lit(moments.count >= 2)).select(
        "year", "bng_ref", compute_outlier_score("bands").alias("score")
    )
    ranked_df = top_n_per_group(
        scored_df,
        outliers_per_year,
        "outlier_rank",
        ["year"],
        [F.desc("score"), "bng_ref"],
    )
    return ranked_df.select("year", "outlier_rank", "bng_ref", "score")
