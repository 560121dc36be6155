"""Jobs that process user-supplied polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.config import WESTMINSTER
from gridloom.constants import PUBLISHED_YEARS, WGS84_SRID
from gridloom.learning.lookalikes import find_similar_areas
from gridloom.operators import areas, zonal
from gridloom.operators.cells import CELL_KEY, pack_bands
from gridloom.sources.tables import open_tables, write_and_read
from gridloom.workspace import run_concurrently, materialise, make_scratch_path


def areas_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import polygons into a geometry table, quarantining those with an unknown CRS or unparseable geometry."""
    output_dir = output_dir or make_scratch_path(spark, "areas")
    validated = materialise(
        areas.validate_areas(open_tables(spark, data_dir)["study_areas"])
    )
    rejected = validated.where("status != 'ok'").select(
        "area_id", "name", "kind", "status"
    )
    run_concurrently(
        spark,
        lambda: validated.where("status = 'ok'")
        .drop("status")
        .write.parquet(f"{output_dir}/accepted"),
        lambda: rejected.write.parquet(f"{output_dir}/quarantine"),
    )
    return validated.drop("name", "kind")


def areas_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject polygons from WGS84 and UTM to the national grid."""
    return areas.reproject(
        open_tables(spark, data_dir)["study_areas"]
    ).withColumnRenamed("area", "area_m2")


def areas_export_wgs84(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export polygons from any supported CRS to WGS84, with names, kinds and envelopes, for mapping tools."""
    reprojected = areas.reproject(
        open_tables(spark, data_dir)["study_areas"], WGS84_SRID, keep=["name", "kind"]
    )
    export = reprojected.selectExpr("* EXCEPT (area)", f"{WGS84_SRID} AS srid")
    return write_and_read(export, output_dir or make_scratch_path(spark, "area_export"))


def cells_in_polygon(
    spark: SparkSession, data_dir: str, wkt: str = WESTMINSTER
) -> DataFrame:
    """Return the cell table rows whose cells intersect the given WKT polygon."""
    matched = zonal.rows_in_polygon(pack_bands(open_tables(spark, data_dir).cells), wkt)
    return matched.select(*CELL_KEY, "easting", "northing", "written_at", "bands")


def cells_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all polygons to the loaded cells they intersect."""
    tables = open_tables(spark, data_dir)
    return zonal.find_cells_in_areas(tables.cells, tables["study_areas"])


def area_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding and the spread around it for each polygon and year."""
    tables = open_tables(spark, data_dir)
    return zonal.compute_mean_vectors(tables.cells, tables["study_areas"])


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact coverage of each polygon by loaded cells, per year."""
    tables = open_tables(spark, data_dir)
    return zonal.compute_coverage(tables.cells, tables["study_areas"])


def area_change_ranking(
    spark: SparkSession, data_dir: str, year: int = PUBLISHED_YEARS[-1]
) -> DataFrame:
    """Rank polygons within each kind by the number of cells that changed since the previous year."""
    tables = open_tables(spark, data_dir)
    return zonal.rank_areas_by_change(tables.cells, tables["study_areas"], year)


def area_lookalikes(
    spark: SparkSession, data_dir: str, year: int = PUBLISHED_YEARS[-1]
) -> DataFrame:
    """Find each polygon's five nearest neighbours by mean embedding."""
    tables = open_tables(spark, data_dir)
    cells = tables.cells.where(f"year = {year}")
    return find_similar_areas(zonal.compute_mean_vectors(cells, tables["study_areas"]))
