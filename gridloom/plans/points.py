"""Jobs that process field observations and user-entered grid references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import lookups, points
from gridloom.sources.tables import open_tables


def points_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject points from mixed CRSs to national grid, WGS84 and UTM coordinates."""
    return points.project_to_all_systems(open_tables(spark, data_dir)["survey_points"])


def points_grid_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's grid references from 100 km down to 10 m, and its position in its chunk's raster."""
    return points.with_grid_refs(open_tables(spark, data_dir)["survey_points"])


def points_attach_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its cell's embedding as of the observation year."""
    tables = open_tables(spark, data_dir)
    return points.attach_vectors(tables["survey_points"], tables.cells)


def points_buffer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding within a 30 m buffer of each observation."""
    tables = open_tables(spark, data_dir)
    return points.compute_buffer_means(tables["survey_points"], tables.cells)


def refs_to_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-entered grid references of any resolution into bounding boxes and polygons."""
    return lookups.build_boxes(open_tables(spark, data_dir)["ref_lookups"])


def refs_lookup_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean embedding of each referenced grid square, at any resolution."""
    tables = open_tables(spark, data_dir)
    return lookups.compute_mean_vectors(tables["ref_lookups"], tables.cells)
