"""Jobs that analyse each cell's spatial neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.learning.land_cover import majority_labels
from gridloom.sources.tables import open_tables
from gridloom.spatial import holes, outlines, segments, spread, texture


def focal_texture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each cell over its neighbourhood and compute its local contrast, which reveals field boundaries."""
    return texture.focal_texture(open_tables(spark, data_dir).cells)


def spatial_variogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chunk's variogram: embedding dissimilarity as a function of ground distance."""
    return texture.variogram(open_tables(spark, data_dir).cells)


def segment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the landscape into fields: connected components of cells with similar embeddings."""
    return segments.segment(open_tables(spark, data_dir).cells)


def coverage_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the loaded cells of each chunk and year into polygons for a coverage map."""
    return outlines.coverage_outlines(open_tables(spark, data_dir).cells)


def hole_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute vectors for small holes and streaks, filling inwards from the surrounding cells."""
    return holes.fill_holes(open_tables(spark, data_dir).cells)


def label_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate surveyed land-cover labels through similar neighbouring cells."""
    tables = open_tables(spark, data_dir)
    seed_labels = majority_labels(tables["survey_points"])
    return spread.propagate_labels(seed_labels, tables.cells)
