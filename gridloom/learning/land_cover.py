"""Land-cover classifiers trained on field observations.

A model is a table with one row per label: 64 ``weights`` and an ``intercept``. Each input row's unit
vector is scored against every label, and the highest-scoring label is predicted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, CELL_M
from gridloom.functions.vectors import normalise_bands
from gridloom.kernels import arrays
from gridloom.learning.moments import compute_moments
from gridloom.operators.cells import CELL_KEY
from gridloom.operators.change import pair_consecutive_years
from gridloom.operators.groups import pages
from gridloom.operators.points import prepare_observations
from gridloom.operators.sums import compute_vector_means
from gridloom.workspace import run_concurrently, materialise

LABELS_PER_PASS = 1_024
CELLS_PER_HECTARE = 10_000 // CELL_M**2
# Hold out one in five 100 m squares for testing. Using whole squares keeps nearby cells in the same split.
HOLDOUT_CONDITION = "(easting div 100 + northing div 100) % 5 = 0"


def count_labels(points: DataFrame) -> DataFrame:
    """Count the labelled ``points`` by cell, year and label, keeping the cell's coordinates."""
    labelled_df = prepare_observations(points).where("label IS NOT NULL")
    return labelled_df.groupBy(*CELL_KEY, "easting", "northing", "label").agg(
        F.expr("count(1) AS points")
    )


def majority_labels(points: DataFrame) -> DataFrame:
    """Return the most frequent label for each cell and year, breaking ties by the smallest label."""
    by_cell = count_labels(points).groupBy("year", "easting", "northing")
    return by_cell.agg(F.expr("min(struct(-points, label)).label AS label"))


def class_means(examples: DataFrame) -> DataFrame:
    """Compute each label's point count and mean vector from label counts with bands."""
    means = compute_vector_means(
        examples.withColumnRenamed("points", "weight"), ["label"]
    )
    return means.selectExpr("label", "count AS points", "mean_vector AS mean")


def fit_nearest_centroid_model(examples: DataFrame) -> DataFrame:
    """Fit a model that predicts the label whose mean vector has the highest cosine similarity."""
    return (
        class_means(examples)
        .where("exists(mean, x -> x != 0)")
        .selectExpr(
            "*", "sqrt(aggregate(mean, 0D, (total, x) -> total + x * x)) AS length"
        )
        .selectExpr(
            "label", "transform(mean, x -> x / length) AS weights", "0D AS intercept"
        )
    )


def fit_lda_model(examples: DataFrame) -> DataFrame:
    """Fit linear discriminant analysis to the normalised examples in closed form, using two aggregations.

    The within-class covariance is shrunk towards a scaled identity matrix, more strongly for fewer examples.
    """
    normalised_df = materialise(
        examples.select("label", "points", normalise_bands("bands").alias("bands"))
    )
    moments, means = run_concurrently(
        examples.sparkSession,
        lambda: compute_moments(normalised_df, "points"),
        lambda: materialise(class_means(normalised_df)),
    )
    within_cov = moments.scatter.copy()
    for page in pages(means, "label", LABELS_PER_PASS):
        deviations = arrays.matrix(page["mean"]) - moments.mean
        within_cov -= (deviations.T * page["points"].to_numpy()) @ deviations
    within_cov /= max(moments.count, 1)
    shrinkage = max(0.1, 4 * BAND_COUNT / (4 * BAND_COUNT + moments.count))
    shrinkage_target = max(np.trace(within_cov) / BAND_COUNT, 1e-6) * np.eye(BAND_COUNT)
    precision = np.linalg.inv(
        (1 - shrinkage) * within_cov + shrinkage * shrinkage_target
    )

    @F.arrow_udf("weights array<double>, intercept double")
    def compute_discriminant(mean: pa.Array, points: pa.Array) -> pa.Array:
        weights = arrays.matrix(mean) @ precision
        intercept = (
            np.log(points.to_numpy())
            - arrays.row_dot_products(weights, arrays.matrix(mean)) / 2
        )
        return arrays.to_struct_column(
            weights=arrays.to_list_column(weights), intercept=intercept
        )

    return means.withColumn("fitted", compute_discriminant("mean", "points")).select(
        "label", "fitted.*"
    )


def _update_best_label(page: pa.Table) -> Column:
    """Score one page of labels and return the updated ``best`` struct."""
    labels = page["label"].combine_chunks()
    weights = arrays.matrix(page["weights"])
    intercepts = page["intercept"].to_numpy()

    @F.arrow_udf("label string, score double, log_total double")
    def update_best(
        bands: pa.Array, label: pa.Array, score: pa.Array, log_total: pa.Array
    ) -> pa.Array:
        scores = (
            arrays.dot_table(
                arrays.normalise_rows(arrays.to_fixed_point(arrays.matrix(bands))),
                weights,
            )
            + intercepts
        )
        max_score = scores.max(axis=1)
        return arrays.to_struct_column(
            label=pc.if_else(
                max_score > score.to_numpy(), labels.take(scores.argmax(axis=1)), label
            ),
            score=np.maximum(max_score, score.to_numpy()),
            log_total=np.logaddexp(
                log_total.to_numpy(),
                max_score + np.log(np.exp(scores - max_score[:, None]).sum(axis=1)),
            ),
        )

    return update_best("bands", "best.label", "best.score", "best.log_total")


def classify(complete_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted label (the smallest on ties) and its softmax ``confidence``. An empty model gives no rows."""
    initial_best = "struct(string(NULL) AS label, double('-Infinity') AS score, double('-Infinity') AS log_total)"
    df = complete_df.selectExpr("*", f"{initial_best} AS best")
    pass_count = 0
    for pass_count, page in enumerate(pages(model, "label", LABELS_PER_PASS), start=1):
        df = (materialise(df) if pass_count > 1 else df).withColumn(
            "best", _update_best_label(page)
        )
    confidence = "exp(best.score - best.log_total)"
    return df.where(F.lit(pass_count > 0)).selectExpr(
        "* EXCEPT (best)", "best.label", f"{confidence} AS confidence"
    )


def compute_confusion_matrix(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Count the points for each pair of observed and predicted labels."""
    predictions = classify(examples.withColumnRenamed("label", "observed"), model)
    return predictions.groupBy("observed", F.expr("label AS predicted")).agg(
        F.expr("sum(points) AS points")
    )


def count_transitions(labelled_df: DataFrame) -> DataFrame:
    """Return the cell count, hectares and share of the source label for each year-on-year label transition."""
    return (
        pair_consecutive_years(labelled_df.select(*CELL_KEY, "label"), "label")
        .groupBy(
            "year", F.expr("label_before AS from_label"), F.expr("label AS to_label")
        )
        .agg(F.expr("count(1) AS cell_count"))
        .selectExpr(
            "*",
            f"cell_count / {CELLS_PER_HECTARE} AS hectares",
            "cell_count / sum(cell_count) OVER (PARTITION BY year, from_label) AS from_share",
        )
    )
