"""Generate DataFrames of grid squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridloom.config import EXTENT, Bounds, RegridConfig
from gridloom.constants import CELL_M, CHUNK_M, GRID_SRID, WGS84_SRID
from gridloom.functions.crs import BBOX_FIELDS, transform_box
from gridloom.functions.grid import DIGITS_BY_SIDE, QUADRANT_SIDES, grid_ref
from gridloom.workspace import slots

SQUARES_PER_TASK = 1_000


def with_square_bounds(squares: DataFrame, square_size: int | str) -> DataFrame:
    """Add maxx, maxy, pixels_per_side and the WGS84 envelope (west, south, east, north) of the
    four corners to squares defined by minx and miny."""
    boxes = squares.selectExpr(
        "*",
        f"minx + {square_size} AS maxx",
        f"miny + {square_size} AS maxy",
        f"int({square_size} div {CELL_M}) AS pixels_per_side",
    )
    return boxes.withColumn(
        "degrees", transform_box(BBOX_FIELDS, GRID_SRID, WGS84_SRID, "four_corners")
    ).selectExpr(
        "* EXCEPT (degrees)",
        "degrees.minx AS west",
        "degrees.miny AS south",
        "degrees.maxx AS east",
        "degrees.maxy AS north",
    )


def grid_squares(
    spark: SparkSession, bounds: Bounds = EXTENT, square_size: int = CHUNK_M
) -> DataFrame:
    """Generate the squares that overlap the bounds. square_ref is null for sizes that have no grid reference."""
    region = Bounds(*bounds).snapped(square_size)
    num_cols = len(range(region.minx, region.maxx, square_size))
    num_rows = len(range(region.miny, region.maxy, square_size))
    num_partitions = min(num_cols * num_rows // SQUARES_PER_TASK + 1, slots(spark))
    corners = spark.range(num_cols * num_rows, numPartitions=num_partitions).selectExpr(
        f"int({region.minx} + id % {max(num_cols, 1)} * {square_size}) AS minx",
        f"int({region.miny} + id div {max(num_cols, 1)} * {square_size}) AS miny",
    )
    square_ref = (
        grid_ref("minx", "miny", square_size)
        if square_size in (*DIGITS_BY_SIDE, *QUADRANT_SIDES)
        else F.expr("string(NULL)")
    )
    return with_square_bounds(
        corners.select(square_ref.alias("square_ref"), "*"), square_size
    )


def work_units(spark: SparkSession, config: RegridConfig) -> DataFrame:
    """Preview a run's work units: one row per square and year, whether or not a raster covers it."""
    years = F.explode(F.lit(list(config.years)))
    return grid_squares(spark, config.bounds, config.chunk_size).withColumn(
        "year", years
    )


def estimate_work(spark: SparkSession, config: RegridConfig) -> Row:
    """Estimate a run's size: ``squares``, ``units`` (square-year pairs) and ``most_rows`` (maximum row count)."""
    return (
        work_units(spark, config)
        .selectExpr(
            "count(DISTINCT minx, miny) AS squares",
            "count(1) AS units",
            "coalesce(sum(bigint(pixels_per_side) * pixels_per_side), 0) AS most_rows",
        )
        .first()
    )
