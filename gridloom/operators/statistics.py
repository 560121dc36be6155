"""Per-band summary statistics and HyperLogLog sketches of the loaded cells."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import BAND_COUNT, NODATA, FIXED_POINT_SCALE
from gridloom.functions.bands import dequantised_sql
from gridloom.kernels import arrays

# 2^14 registers: 8 kB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
TOTAL_LABEL = "ALL"

_BAND_VALUE_COUNT = 256


def _compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a value histogram for each year and band over all rows in a partition."""
    counts = defaultdict(int)
    bin_offsets = np.arange(BAND_COUNT) * _BAND_VALUE_COUNT - NODATA
    for batch in batches:
        years = batch["year"].to_numpy()
        bands = arrays.matrix(batch["bands"])
        for year in np.unique(years):
            bins = bands[years == year] + bin_offsets
            counts[year] += np.bincount(
                bins.ravel(), minlength=BAND_COUNT * _BAND_VALUE_COUNT
            )
    for year, band_counts in counts.items():
        yield pa.record_batch(
            {
                "year": np.full(BAND_COUNT, year),
                "band": np.arange(BAND_COUNT, dtype=np.int32),
                "counts": arrays.to_list_column(band_counts.reshape(BAND_COUNT, -1)),
            }
        )


def profile_bands(current_cells: DataFrame) -> DataFrame:
    """Compute the counts, range, mean, standard deviation and exact median for each year and band.

    A band has only 256 possible values, so all statistics are derived from per-partition histograms.
    """
    histogram = (
        current_cells.select("year", "bands")
        .mapInArrow(_compute_histograms, "year smallint, band int, counts array<long>")
        .repartition("year", "band")
        .selectExpr("year", "band", "posexplode(counts) AS (place, count)")
        .groupBy("year", "band", F.expr(f"place + {NODATA} AS raw"))
        .agg(F.sum("count").alias("count"))
        .where("count > 0")
    )
    weighted = histogram.selectExpr(
        "*",
        f"if(raw = {NODATA}, 0, count) AS n",
        "cast(raw * abs(raw) AS decimal(5)) AS steps",
        f"{dequantised_sql('raw')} AS value",
    )
    partition_clause = "PARTITION BY year, band"
    in_upper_half = f"2 * sum(n) OVER ({partition_clause} ORDER BY raw) >= sum(n) OVER ({partition_clause})"
    variance_numerator = (
        "sum(n) * sum(n * steps * steps) - sum(n * steps) * sum(n * steps)"
    )
    denominator = f"sum(n) * {FIXED_POINT_SCALE}D"
    return (
        weighted.selectExpr("*", f"{in_upper_half} AS upper_half")
        .groupBy("year", "band")
        .agg(
            F.expr("sum(n) AS value_count"),
            F.expr("sum(count - n) AS nodata_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(f"try_divide(sum(n * steps), {denominator}) AS mean_value"),
            F.expr(
                f"try_divide(sqrt({variance_numerator}), {denominator}) AS stddev_value"
            ),
            F.expr("min(if(upper_half, value, NULL)) AS median_value"),
        )
    )


def build_cell_sketches(cells: DataFrame) -> DataFrame:
    """Build a row_count and an HLL sketch of the cells per 100 km square and year. Later loads just append rows."""
    return cells.groupBy(F.expr("left(bng_ref, 2) AS square_ref"), "year").agg(
        F.expr("count(1) AS row_count"),
        F.expr(f"hll_sketch_agg(bng_ref, {SKETCH_PRECISION}) AS sketch"),
    )


def estimate_distinct_cells(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cell counts by square and year, by square, by year and overall, using only the sketches."""
    agg_exprs = (
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_cells"),
    )
    grouped = sketches.groupingSets(
        [["square_ref", "year"], ["square_ref"], ["year"]], "square_ref", "year"
    )
    return (
        grouped.agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
        .selectExpr(
            f"coalesce(square_ref, '{TOTAL_LABEL}') AS square_ref",
            f"coalesce(string(year), '{TOTAL_LABEL}') AS period",
            "row_count",
            "distinct_cells",
        )
    )
