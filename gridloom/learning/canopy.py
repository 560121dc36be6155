"""Canopy height prediction using ridge regression trained on field measurements."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, FIXED_POINT_SCALE
from gridloom.functions.vectors import linear_transform
from gridloom.learning.moments import compute_moments
from gridloom.operators.cells import CELL_KEY
from gridloom.operators.points import prepare_observations
from gridloom.operators.sums import compute_vector_sums
from gridloom.workspace import run_concurrently

_MODEL_SCHEMA = pa.schema(
    {
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
        "points": pa.int64(),
        "training_rmse": pa.float64(),
    }
)


def aggregate_heights(points: DataFrame) -> DataFrame:
    """Return the count, mean and variance of the finite height measurements for each cell and year."""
    measurements = prepare_observations(points).where(
        "abs(canopy_height) < double('Infinity')"
    )
    return measurements.groupBy(*CELL_KEY).agg(
        F.count("*").alias("points"),
        F.avg("canopy_height").alias("height"),
        F.var_pop("canopy_height").alias("variance"),
    )


def fit_height_model(examples: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit a ridge model to materialised height aggregates with bands. Return one row, or none for empty input.

    Solves the normal equations to minimise the squared error over all points plus ``l2_penalty`` times
    the squared weights. Centring leaves the intercept unpenalised.
    """
    spark = examples.sparkSession
    moments, (sum_y, sum_y2), sum_xy = run_concurrently(
        spark,
        lambda: compute_moments(examples, "points"),
        examples.selectExpr(
            "sum(points * height)", "sum(points * (variance + height * height))"
        ).first,
        compute_vector_sums(
            examples.selectExpr(
                "0 AS everything", "points * height AS weight", "bands"
            ),
            ["everything"],
        ).first,
    )
    if not moments.count:
        return spark.createDataFrame(_MODEL_SCHEMA.empty_table())
    centred_xy = np.array(sum_xy.sums) / FIXED_POINT_SCALE - sum_y * moments.mean
    weights = np.linalg.solve(
        moments.scatter + l2_penalty * np.eye(BAND_COUNT), centred_xy
    )
    sse = (
        sum_y2
        - sum_y * sum_y / moments.count
        - 2 * weights @ centred_xy
        + weights @ moments.scatter @ weights
    )
    model = {
        "intercept": sum_y / moments.count - weights @ moments.mean,
        "weights": weights,
        "points": moments.count,
        "training_rmse": np.sqrt(max(sse, 0) / moments.count),
    }
    return spark.createDataFrame(pa.Table.from_pylist([model], _MODEL_SCHEMA))


def predict_heights(complete_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted_height`` column. Return no rows if the model is empty."""
    model_row = model.first()
    if model_row is None:
        return complete_df.where("false").withColumn("predicted_height", F.lit(0.0))
    prediction = linear_transform(
        "bands", np.array([model_row.weights]), np.array([model_row.intercept])
    )
    return complete_df.withColumn("predicted_height", prediction[0])
