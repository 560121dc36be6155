"""Change detection and time series jobs over yearly cell embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import change
from gridloom.operators.current import complete_by_cell
from gridloom.sources.tables import open_tables
from gridloom.spatial import segments


def year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change of each cell."""
    return change.detect_yearly_change(
        complete_by_cell(open_tables(spark, data_dir).cells)
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each year's change, for choosing alert thresholds."""
    return change.compute_change_quantiles(
        complete_by_cell(open_tables(spark, data_dir).cells)
    )


def change_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhoods with a statistically significant concentration of change."""
    return change.score_hotspots(complete_by_cell(open_tables(spark, data_dir).cells))


def change_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group changed cells into connected components, such as new roads or felled woods."""
    return segments.change_patches(open_tables(spark, data_dir).cells)


def change_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year in which each cell's embedding shifted permanently."""
    return change.find_breakpoints(complete_by_cell(open_tables(spark, data_dir).cells))


def year_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each cell's missing years from the years before and after."""
    return change.fill_year_gaps(complete_by_cell(open_tables(spark, data_dir).cells))


def medoid_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a multi-year composite from each cell's medoid (most representative) year."""
    return change.find_medoids(complete_by_cell(open_tables(spark, data_dir).cells))
