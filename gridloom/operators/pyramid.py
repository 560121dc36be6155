"""Aggregate cell embeddings into coarser overview levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.constants import CHUNK_M, FIXED_POINT_SCALE
from gridloom.functions.grid import parent_ref, grid_ref
from gridloom.functions.vectors import normalise_and_quantise
from gridloom.operators.current import partition_by_neighbourhood, pack_and_reduce_skew
from gridloom.operators.sums import compute_partial_sums, compute_vector_sums

OVERVIEW_SIDES = (100, 1_000, 10_000, 100_000)


def sum_by_square(
    cells: DataFrame, side_lengths: Sequence[int] = OVERVIEW_SIDES
) -> DataFrame:
    """Compute cell_count and exact vector ``sums`` over complete rows, per square_ref, year and side_m.

    Cells are pre-aggregated once within each partition, at the finest level. Only those partial sums are
    then shuffled by chunk and rolled up to every level.
    """
    corner_exprs = (
        f"{axis} - {axis} % {min(side_lengths)} AS {axis}"
        for axis in ("easting", "northing")
    )
    rows = partition_by_neighbourhood(pack_and_reduce_skew(cells)).selectExpr(
        *corner_exprs, "year", "bands"
    )
    partial_sums = compute_partial_sums(
        rows, ["easting", "northing", "year"]
    ).withColumn("ref", grid_ref("easting", "northing"))
    squares = (
        F.struct(
            parent_ref("ref", side).alias("square_ref"), F.lit(side).alias("side_m")
        )
        for side in side_lengths
    )
    exploded_levels = partial_sums.repartition(
        parent_ref("ref", CHUNK_M), "year"
    ).select("*", F.inline(F.array(*squares)))
    sums = compute_vector_sums(exploded_levels, ["square_ref", "year", "side_m"])
    return sums.drop("energy").withColumnRenamed("count", "cell_count")


def overviews(
    cells: DataFrame, side_lengths: Sequence[int] = OVERVIEW_SIDES
) -> DataFrame:
    """Return each square's normalised mean vector as quantised bands. mean_length decreases as its cell vectors diverge."""
    normalised = sum_by_square(cells, side_lengths).withColumn(
        "sums", normalise_and_quantise("sums")
    )
    mean_length = f"sums.length / (cell_count * {FIXED_POINT_SCALE}D)"
    return normalised.selectExpr(
        "* EXCEPT (sums)", "sums.bands", f"{mean_length} AS mean_length"
    )
