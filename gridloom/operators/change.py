"""Change detection on cell embeddings over time. All inputs are complete rows, ideally from ``complete_by_cell``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridloom.constants import CHANGE_DISTANCE_THRESHOLD
from gridloom.functions.grid import grid_ref
from gridloom.functions.vectors import (
    TIE_TOLERANCE,
    interpolate_bands,
    distance_with_top_band,
    distance,
)
from gridloom.kernels import arrays
from gridloom.workspace import materialise

HOTSPOT_SQUARE_M = 100
HOTSPOT_Z_THRESHOLD = 1.96
# A standard deviation this small is just floating-point rounding error.
ROUNDING_TOLERANCE = 1e-14
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_YEAR_WINDOW_SQL = "OVER (PARTITION BY bng_ref ORDER BY year)"


def with_previous_year(df: DataFrame, *columns: str) -> DataFrame:
    """Add year_before, the cell's previous available year, and that row's ``columns`` suffixed with ``_before``."""
    return df.selectExpr(
        "*",
        *(
            f"lag({name}) {_YEAR_WINDOW_SQL} AS {name}_before"
            for name in ("year", *columns)
        ),
    )


def pair_consecutive_years(df: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`with_previous_year`, but keep only rows whose cell has the immediately preceding year."""
    return with_previous_year(df, *columns).where("year_before = year - 1")


def compute_yearly_distances(cells: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`pair_consecutive_years` and add the ``distance`` between the two vectors."""
    return pair_consecutive_years(cells, "bands", *columns).withColumn(
        "distance", distance("bands", "bands_before")
    )


def detect_yearly_change(cells: DataFrame) -> DataFrame:
    """Return each cell's year-over-year distance, a change flag and the band that changed most."""
    distances = pair_consecutive_years(cells, "bands").withColumn(
        "moved", distance_with_top_band("bands", "bands_before")
    )
    return distances.selectExpr(
        "bng_ref",
        "year",
        "moved.distance",
        f"moved.distance > {CHANGE_DISTANCE_THRESHOLD}D AS changed",
        "moved.top_band",
    )


def compute_change_quantiles(cells: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each year's distances, using a bounded-size sketch."""
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    return (
        compute_yearly_distances(cells)
        .groupBy("year")
        .agg(
            F.expr("count(1) AS pair_count"),
            F.expr(
                f"percentile_approx(distance, array({quantiles_sql}), {PERCENTILE_ACCURACY}) AS distances"
            ),
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{PERCENTILES}, distances)) AS (percent, distance)",
        )
        .select("year", "percent", "pair_count", "distance")
    )


def score_hotspots(cells: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* score of the mean change over each 100 m square and its eight neighbours."""
    square_size = HOTSPOT_SQUARE_M
    squares = materialise(
        compute_yearly_distances(cells)
        .groupBy(
            "year",
            F.expr(f"easting div {square_size} AS x"),
            F.expr(f"northing div {square_size} AS y"),
        )
        .agg(F.avg("distance").alias("change"))
    )
    yearly_stats = squares.groupBy("year").agg(
        F.count("*").alias("n"),
        F.avg("change").alias("mean"),
        F.stddev_pop("change").alias("deviation"),
    )
    offsets_sql = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    neighbourhoods = (
        squares.selectExpr("*", f"inline(array({offsets_sql}))")
        .groupBy(
            "year",
            F.expr(f"(x + dx) * {square_size} AS minx"),
            F.expr(f"(y + dy) * {square_size} AS miny"),
        )
        .agg(
            F.expr("max(if(dx = 0 AND dy = 0, change, NULL)) AS mean_change"),
            F.count("*").alias("w"),
            F.sum("change").alias("total"),
        )
        .where("mean_change IS NOT NULL")
    )
    z_score = F.expr("(total - w * mean) / (deviation * sqrt(w * (n - w) / (n - 1)))")
    return (
        neighbourhoods.join(F.broadcast(yearly_stats), "year")
        .select(
            grid_ref("minx", "miny", square_size).alias("square_ref"),
            "year",
            "mean_change",
            F.when(
                F.expr(f"deviation > {ROUNDING_TOLERANCE} AND w < n"), z_score
            ).alias("z_score"),
        )
        .selectExpr("*", f"coalesce(z_score > {HOTSPOT_Z_THRESHOLD}D, false) AS hot")
    )


def fill_year_gaps(cells: DataFrame) -> DataFrame:
    """Interpolate each missing year of a cell between the nearest years on both sides."""
    weight_sql = "(int(year) - year_before) / (int(year_after) - year_before)"
    return (
        with_previous_year(cells, "bands")
        .where("year_before < year - 1")
        .withColumnRenamed("year", "year_after")
        .selectExpr("*", "explode(sequence(year_before + 1S, year_after - 1S)) AS year")
        .withColumn("embedding", interpolate_bands("bands_before", "bands", weight_sql))
        .select("bng_ref", "year", "year_before", "year_after", "embedding")
    )


def _select_year_per_cell(
    cells: DataFrame,
    selector: Callable[[np.ndarray], dict],
    metric_names: list[str],
    min_years: int,
) -> DataFrame:
    """Select one year per cell, returning its row as ``picked`` and the selector's output as ``choice``.

    ``selector`` receives a batch of equal-length time series with shape (cells, years, 64). It returns
    the index of each cell's selected year as ``place``, along with the named metrics.
    """
    result_type = pa.struct(
        {"place": pa.int32(), **dict.fromkeys(metric_names, pa.float64())}
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def apply_selector(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        bands = arrays.matrix(series.flatten())
        offsets = np.cumsum(lengths) - lengths
        results = {
            field.name: np.zeros(len(series), field.type.to_pandas_dtype())
            for field in result_type
        }
        for length in np.unique(lengths):
            series_indices = np.flatnonzero(lengths == length)
            for batch_indices in np.array_split(
                series_indices, len(series_indices) // 256 + 1
            ):
                for name, values in selector(
                    arrays.dequantise(
                        bands[offsets[batch_indices, None] + np.arange(length)]
                    )
                ).items():
                    results[name][batch_indices] = values
        return arrays.to_struct_column(**results)

    return (
        cells.select("bng_ref", "year", "bands")
        .groupBy("bng_ref")
        .agg(F.expr("sort_array(collect_list(struct(year, bands))) AS series"))
        .where(f"size(series) >= {min_years}")
        .withColumn("choice", apply_selector("series.bands"))
        .selectExpr(
            "bng_ref",
            "size(series) AS year_count",
            "series[choice.place] AS picked",
            "choice",
        )
    )


def _find_best_split(vectors: np.ndarray) -> dict:
    num_years = vectors.shape[1]
    centred = vectors - vectors.mean(axis=1, keepdims=True)
    prefix_sums = np.cumsum(centred[:, :-1], axis=1)
    prefix_lengths = np.arange(1, num_years)
    gains = (
        arrays.row_dot_products(prefix_sums, prefix_sums)
        * num_years
        / (prefix_lengths * (num_years - prefix_lengths))
    )
    split_index = np.argmax(
        gains >= gains.max(axis=1, keepdims=True) - TIE_TOLERANCE, axis=1
    )
    gain = gains[np.arange(len(gains)), split_index]
    residual = np.maximum(
        arrays.row_dot_products(centred, centred).sum(axis=1) - gain, 0
    )
    return {"place": split_index + 1, "gain": gain, "residual": residual}


def find_breakpoints(cells: DataFrame, min_years: int = 4) -> DataFrame:
    """Find the year at which splitting each cell's time series in two explains the most variance."""
    return _select_year_per_cell(
        cells, _find_best_split, ["gain", "residual"], min_years
    ).selectExpr(
        "bng_ref",
        "year_count",
        "picked.year AS break_year",
        "choice.gain",
        "choice.residual",
    )


def _select_medoid(vectors: np.ndarray) -> dict:
    num_other_years = vectors.shape[1] - 1
    unit_vectors = arrays.normalise_rows(vectors)
    costs = num_other_years - arrays.row_dot_products(
        unit_vectors, unit_vectors.sum(axis=1, keepdims=True) - unit_vectors
    )
    medoid_index = num_other_years - np.argmax(
        costs[:, ::-1] <= costs.min(axis=1, keepdims=True) + TIE_TOLERANCE, axis=1
    )
    return {
        "place": medoid_index,
        "cost": np.maximum(costs[np.arange(len(costs)), medoid_index], 0),
    }


def find_medoids(cells: DataFrame) -> DataFrame:
    """Find each cell's medoid year (lowest total cosine distance to its other years), with its bands unchanged."""
    return _select_year_per_cell(cells, _select_medoid, ["cost"], 1).selectExpr(
        "bng_ref", "picked.year", "year_count", "picked.bands", "choice.cost"
    )
